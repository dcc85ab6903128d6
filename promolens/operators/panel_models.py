"""Two-way fixed-effects least squares: entity (SKU) effects absorbed, time (week) effects kept.

The panel is unbalanced, so demeaning by SKU and by week once is not enough. The
SKU effects are absorbed exactly: within each SKU the rows are demeaned, and the
week indicators become d - v_g / n_g, where v_g marks the SKU's weeks. Rows are
partitioned and sorted by SKU; each task goes through its SKUs a few at a time and adds
up the cross-product matrix of [week indicators, regressors, y] with NumPy (the week
block is diag(counts) - V' diag(1/n_g) V), and Spark sums the tasks' matrices. The
driver solves a (weeks + regressors) system, dropping terms that are linear in
earlier ones (weeks first, then regressors in order), so an exactly collinear
regressor is reported as aliased with a null coefficient.

A regressor may have a slope of its own for each level of an attribute with very many
levels, such as the brand. An entity has one level, so the slopes of two levels share no
rows, and each is eliminated with one vector of sums: its products with the weeks, the
other regressors and y. These vectors and the slopes stay in Spark tables, and the system
to solve does not grow with the levels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from promolens.functions.distributions import t_two_sided_p
from promolens.operators.joins import join_bounded
from promolens.operators.regression import _term, solve_in_order
from promolens.session import keep


@dataclass(frozen=True)
class SplitTerm:
    """`value` with a coefficient of its own for each level of `by` but the first.

    Without a list of `levels`, `by` is an attribute of the entity with any number of levels.
    """

    name: str
    value: Column
    by: str
    levels: list[str] | None = None

    @property
    def terms(self) -> list[str]:
        return [f"{self.name}:{self.by}={level}" for level in self.levels[1:]]


def expanded(pdf: pd.DataFrame, widths: list[int | None]) -> np.ndarray:
    """The regressors of some design rows, one column per coefficient; a width of None is a plain term."""
    parts = [np.zeros((len(pdf), 0))]
    for i, width in enumerate(widths):
        values = pdf[f"_x{i}"].to_numpy(dtype=float)
        if width is None:
            parts.append(values[:, None])
            continue
        level = pdf[f"_l{i}"].to_numpy(dtype=int)
        rows = np.flatnonzero(level)
        parts.append(np.zeros((len(pdf), width)))
        parts[-1][rows, level[rows] - 1] = values[rows]
    return np.hstack(parts)


def whole_entities(batches):
    """Frames that hold all rows of their entities, from batches sorted by entity."""
    rest = None
    for batch in batches:
        part = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if part.empty:
            continue
        last = part["_g"] == part["_g"].iloc[-1]
        rest = part[last]
        if not last.all():
            yield part[~last].reset_index(drop=True)
    if rest is not None:
        yield rest.reset_index(drop=True)


@dataclass
class TwoWayFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    times: list
    time_effects: np.ndarray
    n_obs: int
    n_entities: int
    rank: int
    rss: float
    tss: float
    entity: str
    time: str
    design: DataFrame
    widths: list[int | None]
    kept_cols: list[int] = field(default_factory=list)
    inverse: np.ndarray | None = None
    slopes: DataFrame | None = None

    @property
    def df_resid(self) -> int:
        return self.n_obs - self.rank

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def p_values(self):
        out = []
        for c, s in zip(self.coef, self.std_err):
            out.append(t_two_sided_p(float(c / s), float(self.df_resid)) if np.isfinite(c) and s and np.isfinite(s) and s > 0 else None)
        return out

    def coef_of(self, term):
        c = self.coef[self.terms.index(term)]
        return float(c) if np.isfinite(c) else None

    def rows(self):
        return [
            (t, float(c) if np.isfinite(c) else None, float(s) if np.isfinite(s) else None, p)
            for t, c, s, p in zip(self.terms, self.coef, self.std_err, self.p_values())
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """term, coef, std_err and p_value of every regressor, those of each level included."""
        rows = spark.createDataFrame(self.rows(), "term string, coef double, std_err double, p_value double")
        return rows if self.slopes is None else rows.union(self.slopes.select("term", "coef", "std_err", "p_value"))

    def fitted(self) -> DataFrame:
        """Design rows with `fitted` = SKU effect + week effect + x'beta and `residual`.

        The SKU effect is the mean of what the other terms leave, one window average over
        the SKU-partitioned design (no shuffle).
        """
        shared = F.get(F.array(*(F.lit(float(g)) for g in self.time_effects)), F.col("_t"))
        slopes = iter(np.nan_to_num(self.coef).tolist())
        for i, width in enumerate(self.widths):
            own = F.lit(next(slopes)) if width is None else F.get(F.array(F.lit(0.0), *(F.lit(next(slopes)) for _ in range(width))), F.col(f"_l{i}"))
            shared = shared + own * F.col(f"_x{i}")
        scored = self.design
        if self.slopes is not None:
            scored = join_bounded(scored, self.slopes.select(F.col("level").alias("_level"), F.col("coef").alias("_slope")), "_level", "left")
            shared = shared + F.coalesce("_slope", F.lit(0.0)) * F.col("_split")
        scored = scored.withColumn("_shared", shared)
        effect = F.avg(F.col("_y") - F.col("_shared")).over(Window.partitionBy(self.entity))
        scored = scored.withColumn("fitted", F.col("_shared") + effect).drop("_shared")
        return scored.withColumn("residual", F.col("_y") - F.col("fitted"))


def _time_index(times) -> Column:
    return F.create_map(*[x for i, t in enumerate(times) for x in (F.lit(t), F.lit(i))])


def level_slopes(vectors: DataFrame, name: str, beta: np.ndarray, inverse: np.ndarray, kept: list[int], s2: float, df_resid: int) -> DataFrame:
    """level, term, coef, std_err and p_value of the eliminated slopes, from the solution for the others.

    Coefficient and error are null where the value does not vary within the entities.
    """

    def solve(batches):
        for batch in batches:
            v = np.array(batch["sums"].tolist()).reshape(len(batch), -1)
            across, y, square = v[:, :-3], v[:, -3], v[:, -2]
            coef = (y - across @ beta) / square
            std_err = np.sqrt(s2 * (1 / square + ((across[:, kept] @ inverse) * across[:, kept]).sum(1) / square**2))
            p = [t_two_sided_p(c / e, float(df_resid)) if e > 0 else None for c, e in zip(coef, std_err)]
            yield pd.DataFrame({"level": batch["level"], "term": name + batch["level"], "coef": coef, "std_err": std_err, "p_value": p})

    schema = "level string, term string, coef double, std_err double, p_value double"
    aliased = vectors.where(f"not {VARIES}").select("level", F.concat(F.lit(name), "level").alias("term"), *(F.lit(None).cast("double").alias(c) for c in ("coef", "std_err", "p_value")))
    return vectors.where(VARIES).mapInPandas(solve, schema).union(aliased)


#: Whether a level's value varies within its entities: the last two sums are of squares after and before centring.
VARIES = "(element_at(sums, -2) > 1e-12 * element_at(sums, -1))"


def eliminated(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """What the slopes of all levels explain of the cross products of the other columns, and how many slopes there are."""

    def add_up(batches):
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            v = np.array(batch["sums"].tolist()).reshape(len(batch), -1)
            total += v[:, :width].T @ (v[:, :width] / v[:, width:-1])
            n += len(batch)
        yield pd.DataFrame({"sums": [[*total.ravel().tolist(), float(n)]]})

    cells = vectors.where(VARIES).select("sums").mapInPandas(add_up, "sums array<double>").select(F.posexplode("sums").alias("i", "v"))
    sums = np.zeros(width * width + 1)
    for i, value in cells.groupBy("i").agg(F.sum("v")).collect():
        sums[i] = value
    return sums[:-1].reshape(width, width), int(sums[-1])


def two_way_ols(df: DataFrame, y, xs, entity: str = "upc", time: str = "week_ending") -> TwoWayFit:
    """Least squares of y on entity effects, time effects and `xs` (see module notes).

    `xs` are column names, (name, column) pairs or SplitTerms, of which one may have no list
    of levels. An entity whose level changes counts to the first of its levels in text
    order. Rows without a value in any regressor or y are left out.
    """
    names, cols, widths, split = [], [], [], None
    for i, x in enumerate(xs):
        if isinstance(x, SplitTerm) and x.levels is None:
            split = x
        elif isinstance(x, SplitTerm):
            level = F.array_position(F.array(*map(F.lit, x.levels)), F.col(x.by)) - 1
            cols += [x.value.cast("double").alias(f"_x{len(widths)}"), level.cast("int").alias(f"_l{len(widths)}")]
            names += x.terms
            widths.append(len(x.terms))
        else:
            name, expr = _term(x)
            cols.append(expr.cast("double").alias(f"_x{len(widths)}"))
            names.append(name)
            widths.append(None)
    if split:
        cols += [split.value.cast("double").alias("_split"), F.col(split.by).cast("string").alias("_level")]
    y_name, y_expr = _term(y)
    raw = df.select(F.col(entity).cast("string").alias("_g"), F.col(time).alias("_time"), y_expr.cast("double").alias("_y"), *cols).dropna()
    # The distinct times form a small table (one row per week).
    times = [r[0] for r in raw.select("_time").distinct().orderBy("_time").collect()]
    design = raw.withColumn("_t", F.element_at(_time_index(times), F.col("_time"))).repartition("_g")
    if split:
        design = design.withColumn("_level", F.min("_level").over(Window.partitionBy("_g")))
    design = keep(design.sortWithinPartitions("_g"))
    first = design.agg(F.min("_level")).first()[0] if split else None
    p, T = len(names), len(times)
    width, by_level = T + p + 1, split is not None

    def gram(batches):
        m = np.zeros((width, width))
        n, g, sy, syy = 0, 0, 0.0, 0.0
        vectors = {}
        for pdf in whole_entities(batches):
            g_codes, g_index = pd.factorize(pdf["_g"])
            n_g = np.bincount(g_codes).astype(float)
            yv = pdf["_y"].to_numpy(dtype=float)
            value = pdf["_split"].to_numpy(dtype=float) if by_level else np.zeros(len(pdf))
            num = np.column_stack([expanded(pdf, widths), yv, value])
            sums = np.zeros((len(g_index), p + 2))
            np.add.at(sums, g_codes, num)
            centered = num - (sums / n_g[:, None])[g_codes]
            centered, own = centered[:, :-1], centered[:, -1]
            t_idx = pdf["_t"].to_numpy(dtype=int)
            v = np.zeros((len(g_index), T))
            v[g_codes, t_idx] = 1.0
            m[:T, :T] += np.diag(np.bincount(t_idx, minlength=T).astype(float)) - (v / n_g[:, None]).T @ v
            dx = np.zeros((T, p + 1))
            np.add.at(dx, t_idx, centered)
            m[:T, T:] += dx
            m[T:, :T] += dx.T
            m[T:, T:] += centered.T @ centered
            n, g, sy, syy = n + len(pdf), g + len(g_index), sy + float(yv.sum()), syy + float(yv @ yv)
            if by_level:
                codes, levels = pd.factorize(pdf["_level"])
                block = np.zeros((len(levels), width + 2))
                np.add.at(block, (codes, t_idx), own)
                np.add.at(block[:, T:], codes, np.column_stack([centered * own[:, None], own**2, value**2]))
                for level, row in zip(levels, block):
                    vectors[level] = vectors.get(level, 0) + row
        vectors.pop(first, None)
        yield pd.DataFrame({"level": [None, *vectors], "sums": [[*m.ravel().tolist(), n, g, sy, syy], *(v.tolist() for v in vectors.values())]})

    cells = design.drop("_time").mapInPandas(gram, "level string, sums array<double>").select("level", F.posexplode("sums").alias("i", "v"))
    cells = cells.groupBy("level", "i").agg(F.sum("v").alias("v"))
    summed = keep(cells.groupBy("level").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda c: c["v"]).alias("sums")))
    m = np.array(summed.where("level is null").first()["sums"])
    m, (n, g, sy, syy) = m[:-4].reshape(width, width), m[-4:]
    n, g = int(n), int(g)
    size, n_slopes = m.diagonal(), 0
    vectors = summed.where("level is not null")
    if split:
        explained, n_slopes = eliminated(vectors, width)
        m = m - explained
    # Unknowns: week effects 2..T (first week is the reference), then the regressors.
    idx = list(range(1, T)) + list(range(T, T + p))
    b = m[idx, T + p]
    beta, inv, kept = solve_in_order(m[np.ix_(idx, idx)], b, size=size[idx])
    bz = np.nan_to_num(beta)
    rss = max(m[T + p, T + p] - bz @ b, 0.0)
    tss = syy - sy**2 / n if n else float("nan")
    rank = g + len(kept) + n_slopes
    df_resid = n - rank
    s2 = rss / df_resid if df_resid > 0 else float("nan")
    se_all = np.full(len(idx), np.nan)
    se_all[kept] = np.sqrt(np.clip(np.diag(inv) * s2, 0, None))
    gamma = np.concatenate([[0.0], bz[: T - 1]])
    slopes = None
    if split:
        solution = np.insert(bz, 0, 0.0) if T else bz
        slopes = keep(level_slopes(vectors, f"{split.name}:{split.by}=", solution, inv, [k + 1 for k in kept], s2, df_resid))
    return TwoWayFit(
        terms=names, coef=beta[T - 1:], std_err=se_all[T - 1:], times=times, time_effects=gamma, n_obs=n, n_entities=g,
        rank=rank, rss=float(rss), tss=float(tss), entity="_g", time="_t", design=design, widths=widths, kept_cols=kept, inverse=inv,
        slopes=slopes,
    )


def leverage_and_cooks(fit: TwoWayFit) -> DataFrame:
    """Leverage and Cook's distance of every row of a two-way fit.

    h = 1/n_g + z'(Z'Z)^-1 z over the kept week and regressor columns of the
    demeaned design; D = e^2 h / (rank * s^2 * (1 - h)^2). Computed per SKU-partition
    with NumPy against the small broadcast inverse. A fit with slopes for the levels of an
    attribute is not supported.
    """
    if fit.slopes is not None:
        raise ValueError("leverage needs a fit without slopes per level")
    T, p, widths = len(fit.times), len(fit.terms), fit.widths
    kept = fit.kept_cols
    inv = fit.inverse
    s2 = fit.rss / fit.df_resid if fit.df_resid > 0 else float("nan")
    rank = fit.rank
    scored = fit.fitted().drop("_y", "fitted")

    def lev(batches):
        for pdf in whole_entities(batches):
            g_codes, g_index = pd.factorize(pdf["_g"])
            n_g = np.bincount(g_codes).astype(float)
            t_idx = pdf["_t"].to_numpy(dtype=int)
            x = expanded(pdf, widths)
            sums = np.zeros((len(g_index), p))
            np.add.at(sums, g_codes, x)
            xc = x - (sums / n_g[:, None])[g_codes]
            v = np.zeros((len(g_index), T))
            v[g_codes, t_idx] = 1.0
            dmat = -(v / n_g[:, None])[g_codes]
            dmat[np.arange(len(pdf)), t_idx] += 1.0
            z = np.concatenate([dmat[:, 1:], xc], axis=1)[:, kept] if kept else np.zeros((len(pdf), 0))
            h = 1.0 / n_g[g_codes] + (((z @ inv) * z).sum(1) if kept else 0.0)
            e = pdf["residual"].to_numpy(dtype=float)
            cooks = e * e * h / (rank * s2 * (1.0 - h) ** 2)
            yield pd.DataFrame({"_g": pdf["_g"], "_time": pdf["_time"], "residual": e, "leverage": h, "cooks_d": cooks})

    schema = StructType([
        StructField("_g", StringType()), StructField("_time", scored.schema["_time"].dataType),
        StructField("residual", DoubleType()), StructField("leverage", DoubleType()), StructField("cooks_d", DoubleType()),
    ])
    return scored.mapInPandas(lev, schema)
