"""Linear models fitted by Spark aggregation.

Every pass over rows is one Spark aggregate; the Spark driver only solves k-by-k
systems. Entity (SKU) effects are absorbed rather than written as dummies: the
within-entity cross products come from per-entity `covar_pop` aggregates, which
Spark computes with a numerically stable merge, and the entity intercepts stay a
DataFrame. The Huber fit is iteratively reweighted least squares with one weighted
aggregate per round over a cached narrow frame.

Narrow designs use one SQL aggregate per cross-product cell, which stays in
whole-stage codegen. Wide designs (many indicator terms) would need hundreds of
aggregate expressions, which Spark plans and compiles slowly, so their cross
products are built per task with NumPy over Arrow batches and summed by Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from promolens.functions.distributions import normal_two_sided_p, t_two_sided_p
from promolens.operators.quantiles import exact_median
from promolens.session import keep

ALIAS_TOL = 1e-9


def _term(x) -> tuple[str, Column]:
    if isinstance(x, tuple):
        return x[0], x[1]
    return x, F.col(x)


def design_frame(df: DataFrame, y, xs, extra=()) -> tuple[DataFrame, list[str]]:
    """Narrow frame `_y, _x0.._xk` (plus `extra` columns) without rows missing a model column."""
    names, cols = [], []
    for i, x in enumerate(xs):
        name, expr = _term(x)
        names.append(name)
        cols.append(expr.cast("double").alias(f"_x{i}"))
    y_name, y_expr = _term(y)
    out = df.select(*[F.col(c) for c in extra], y_expr.cast("double").alias("_y"), *cols)
    return out.dropna(subset=["_y"] + [f"_x{i}" for i in range(len(xs))]), names


def solve_in_order(a: np.ndarray, b: np.ndarray, tol: float = ALIAS_TOL, size: np.ndarray | None = None):
    """Solve a x = b, dropping columns that are linear in earlier ones (term order).

    `size` holds the diagonal of `a` before anything was taken off it, if that was done.
    Returns (x with NaN for aliased columns, inverse of the kept block, kept indices).
    """
    k = a.shape[0]
    size = a.diagonal() if size is None else size
    kept: list[int] = []
    # Sweeping a column leaves what the kept ones don't explain of the others, and the inverse of the kept block.
    swept = np.array(a, dtype=float)
    for j in range(k):
        pivot = swept[j, j]
        if np.isfinite(size[j]) and size[j] > 0 and pivot > tol * size[j]:
            kept.append(j)
            row = swept[j] / pivot
            column = swept[:, j].copy()
            swept -= np.outer(column, row)
            swept[j], swept[:, j] = row, -column / pivot
            swept[j, j] = 1 / pivot
    x = np.full(k, np.nan)
    inv = swept[np.ix_(kept, kept)]
    x[kept] = inv @ b[kept]
    return x, inv, kept


@dataclass
class LinearFit:
    """Result of a least-squares or robust fit.

    `terms` lists the slope terms; `coef` and `std_err` follow them, with the intercept
    (when the model has one rather than absorbed effects) in `intercept`.
    """

    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    intercept: float | None = None
    intercept_se: float | None = None
    n_obs: int = 0
    n_params: int = 0
    rss: float = float("nan")
    tss: float = float("nan")
    df_resid: float = float("nan")
    p_dist: str = "t"
    p_df: float | None = None
    entity_effects: DataFrame | None = None
    entity: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    def p_values(self) -> np.ndarray:
        df = self.p_df if self.p_df is not None else self.df_resid
        out = []
        for c, s in zip(self.coef, self.std_err):
            stat = c / s if (s and np.isfinite(s) and s > 0 and np.isfinite(c)) else None
            out.append(_p(stat, df, self.p_dist))
        return np.array(out, dtype=float)

    def intercept_p(self):
        df = self.p_df if self.p_df is not None else self.df_resid
        if self.intercept is None or not self.intercept_se:
            return None
        return _p(self.intercept / self.intercept_se, df, self.p_dist)

    def rows(self, with_intercept: bool = True):
        """(term, coef, std_err, p_value) tuples, intercept first when present."""
        out = []
        if with_intercept and self.intercept is not None:
            out.append(("Intercept", _f(self.intercept), _f(self.intercept_se), _f(self.intercept_p())))
        for t, c, s, p in zip(self.terms, self.coef, self.std_err, self.p_values()):
            out.append((t, _f(c), _f(s), _f(p)))
        return out

    def coef_of(self, term: str):
        if term == "Intercept":
            return _f(self.intercept)
        return _f(self.coef[self.terms.index(term)])

    def table(self, spark: SparkSession, with_intercept: bool = True) -> DataFrame:
        schema = StructType(
            [
                StructField("term", StringType()),
                StructField("coef", DoubleType()),
                StructField("std_err", DoubleType()),
                StructField("p_value", DoubleType()),
            ]
        )
        return spark.createDataFrame(self.rows(with_intercept), schema)

    def predict(self, df: DataFrame, xs) -> Column:
        """Linear predictor for rows of `df` (entity effect joined separately when absorbed)."""
        acc = F.lit(self.intercept if self.intercept is not None else 0.0)
        for x, c in zip(xs, self.coef):
            _, expr = _term(x)
            if np.isfinite(c):
                acc = acc + F.lit(float(c)) * expr.cast("double")
        return acc


def _f(v):
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None


def _p(stat, df, dist):
    if stat is None:
        return None
    if dist == "normal":
        return normal_two_sided_p(stat)
    return t_two_sided_p(stat, df)


# Above this many columns, cross products are built per task with NumPy.
SQL_CROSS_COLUMNS = 8


def cross_products(d: DataFrame, cols, weight: Column | None = None, center=None, extra=(), batch_fn=None):
    """Sums of w * a_i * a_j over all rows for the columns `cols`, plus sums of `extra`.

    `center` (optional) gives one value per column to subtract first, for centered
    cross products. `batch_fn` (optional) computes the weights in the task instead:
    given the (rows x k) block of `cols` it returns (weights, rows x m block of extra
    values to sum); iterative fits use it so that a round's weights are plain NumPy
    on the batch rather than a new Spark expression tree per round. Each task accumulates a (k x k) matrix over its Arrow batches
    with NumPy and emits the upper triangle once; Spark sums the triangles by cell
    (map-side partial aggregation), so the Spark driver receives k(k+1)/2 values.
    Returns (k x k symmetric matrix, list of extra sums).
    """
    cols = list(cols)
    k = len(cols)
    extra = list(extra)
    if batch_fn is not None:
        frame = d.select(*[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    else:
        wcol = (weight if weight is not None else F.lit(1.0)).cast("double").alias("_cw")
        frame = d.select(wcol, *[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)],
                         *[e.cast("double").alias(f"_e{j}") for j, e in enumerate(extra)])
    shift = np.zeros(k) if center is None else np.asarray(center, dtype=float)
    iu = np.triu_indices(k)
    n_extra = len(extra) if batch_fn is None else int(batch_fn(np.zeros((1, k)))[1].shape[1])
    x_names = [f"_c{i}" for i in range(k)]
    e_names = [f"_e{j}" for j in range(n_extra)]

    def partial(batches):
        acc = np.zeros((k, k))
        ext = None
        for b in batches:
            if b.empty:
                continue
            a = b[x_names].to_numpy(dtype=float) - shift
            if batch_fn is not None:
                w, e = batch_fn(a)
                e_sum = np.asarray(e, dtype=float).sum(axis=0)
            else:
                w = b["_cw"].to_numpy(dtype=float)
                e_sum = b[e_names].to_numpy(dtype=float).sum(axis=0)
            acc += (a * w[:, None]).T @ a
            ext = e_sum if ext is None else ext + e_sum
        if ext is not None:
            yield pd.DataFrame({"_cp": [np.concatenate([acc[iu], ext]).tolist()]})

    schema = StructType([StructField("_cp", ArrayType(DoubleType()))])
    cells = (
        frame.mapInPandas(partial, schema)
        .select(F.posexplode("_cp").alias("_i", "_v"))
        .groupBy("_i")
        .agg(F.sum("_v").alias("_v"))
        .collect()
    )
    flat = np.zeros(len(iu[0]) + n_extra)
    for r in cells:
        flat[int(r["_i"])] = r["_v"]
    m = np.zeros((k, k))
    m[iu] = flat[: len(iu[0])]
    m = m + np.triu(m, 1).T
    return m, list(flat[len(iu[0]):])


def _pair_aggs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def _sym(k: int, values: dict) -> np.ndarray:
    m = np.zeros((k, k))
    for (i, j), v in values.items():
        m[i, j] = m[j, i] = 0.0 if v is None else v
    return m


def ols(df: DataFrame, y, xs) -> LinearFit:
    """Least squares with an intercept, classical standard errors.

    One aggregate of counts, means and population covariances gives the centered
    cross-product matrix; the intercept's variance follows from the block inverse.
    """
    d, names = design_frame(df, y, xs)
    k = len(names)
    cols = [f"_x{i}" for i in range(k)] + ["_y"]
    if k + 1 > SQL_CROSS_COLUMNS:
        d = keep(d)
        row = d.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
        n = int(row["n"])
        means = np.array([row[f"m{i}"] or 0.0 for i in range(k + 1)])
        c, _ = cross_products(d, cols, center=means)
        d.unpersist()
        return _ols_from_moments(names, n, means, c)
    pairs = _pair_aggs(k + 1)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]
    row = d.agg(*aggs).collect()[0]
    n = int(row["n"])
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k + 1)])
    c = _sym(k + 1, {(i, j): (row[f"c{i}_{j}"] or 0.0) * n for i, j in pairs})
    return _ols_from_moments(names, n, means, c)


def _ols_from_moments(names, n, means, c) -> LinearFit:
    k = len(names)
    cxx, cxy, cyy = c[:k, :k], c[:k, k], c[k, k]
    beta, inv, kept = solve_in_order(cxx, cxy)
    b = np.nan_to_num(beta)
    rss = max(cyy - b @ cxy, 0.0)
    n_params = len(kept) + 1
    df_resid = n - n_params
    s2 = rss / df_resid if df_resid > 0 else float("nan")
    se = np.full(k, np.nan)
    xbar = means[:k]
    intercept = means[k] - b @ xbar
    icpt_var = 1.0 / n if n > 0 else float("nan")
    if kept:
        se[kept] = np.sqrt(np.clip(np.diag(inv) * s2, 0, None))
        xk = xbar[kept]
        icpt_var = icpt_var + xk @ inv @ xk
    fit = LinearFit(
        terms=list(names), coef=beta, std_err=se, intercept=float(intercept),
        intercept_se=math.sqrt(icpt_var * s2) if s2 == s2 else None,
        n_obs=n, n_params=n_params, rss=float(rss), tss=float(cyy), df_resid=df_resid,
    )
    fit.extra.update(means=means, cxx=cxx, inv=inv, kept=kept)
    return fit


def absorbed_ols(df: DataFrame, y, xs, entity: str) -> LinearFit:
    """Least squares with one intercept per `entity`, absorbed (within transformation).

    Per entity: row count, means and population covariances (map-side partial
    aggregation, then a shuffle of one small state per entity and partition). The
    within cross products are their count-weighted sums. Entity intercepts are
    mean(y) - mean(x)'beta and stay a DataFrame in `entity_effects`, next to the entity's mean(x).
    """
    d, names = design_frame(df, y, xs, extra=[entity])
    k = len(names)
    cols = [f"_x{i}" for i in range(k)] + ["_y"]
    pairs = _pair_aggs(k + 1)
    per = d.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in pairs],
    )
    per = keep(per)
    tot = per.agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("g"),
        F.sum(F.col("_n") * F.col(f"_m{k}")).alias("sy"),
        F.sum(F.col("_n") * F.col(f"_m{k}") * F.col(f"_m{k}")).alias("syy"),
        *[F.sum(F.col("_n") * F.col(f"_c{i}_{j}")).alias(f"w{i}_{j}") for i, j in pairs],
    ).collect()[0]
    n, g = int(tot["n"] or 0), int(tot["g"] or 0)
    w = _sym(k + 1, {(i, j): tot[f"w{i}_{j}"] for i, j in pairs})
    wxx, wxy, wyy = w[:k, :k], w[:k, k], w[k, k]
    beta, inv, kept = solve_in_order(wxx, wxy)
    b = np.nan_to_num(beta)
    rss = max(wyy - b @ wxy, 0.0)
    between = (tot["syy"] or 0.0) - (tot["sy"] or 0.0) ** 2 / n if n else float("nan")
    tss = wyy + between
    n_params = g + len(kept)
    df_resid = n - n_params
    s2 = rss / df_resid if df_resid > 0 else float("nan")
    se = np.full(k, np.nan)
    if kept:
        se[kept] = np.sqrt(np.clip(np.diag(inv) * s2, 0, None))
    alpha = F.col(f"_m{k}")
    for i in range(k):
        if np.isfinite(beta[i]):
            alpha = alpha - F.lit(float(beta[i])) * F.col(f"_m{i}")
    means = F.array(*(F.col(f"_m{i}") for i in range(k)))
    effects = per.select(F.col(entity), alpha.alias("entity_effect"), F.col("_n").alias("entity_rows"), means.alias("entity_means"))
    fit = LinearFit(
        terms=list(names), coef=beta, std_err=se, n_obs=n, n_params=n_params, rss=float(rss),
        tss=float(tss), df_resid=df_resid, entity_effects=effects, entity=entity,
    )
    fit.extra.update(inv=inv, kept=kept, n_entities=g, wxx=wxx)
    return fit


def clustered_ols(df: DataFrame, y, xs, cluster: str) -> LinearFit:
    """Least squares with cluster-robust (sandwich) standard errors.

    Scores u_c = sum of x * e within each cluster come from one grouped aggregate;
    their outer products are summed by a second aggregate over the cluster table.
    Small-sample factor G/(G-1) * (N-1)/(N-K); p-values from t with G-1 degrees.
    """
    d, names = design_frame(df, y, xs, extra=[cluster])
    d = keep(d)
    base = ols(d, "_y", [(n_, F.col(f"_x{i}")) for i, n_ in enumerate(names)])
    k = len(names)
    kept = base.extra["kept"]
    cols = ["_one"] + [f"_x{i}" for i in kept]
    coef_full = [base.intercept] + [base.coef[i] for i in kept]
    resid = F.col("_y") - F.lit(base.intercept)
    for i in kept:
        resid = resid - F.lit(float(base.coef[i])) * F.col(f"_x{i}")
    scored = d.withColumn("_one", F.lit(1.0)).withColumn("_e", resid)
    scores = scored.groupBy(cluster).agg(*[F.sum(F.col(c) * F.col("_e")).alias(f"_u{j}") for j, c in enumerate(cols)])
    kk = len(cols)
    if kk > SQL_CROSS_COLUMNS:
        meat, (g_count,) = cross_products(scores, [f"_u{j}" for j in range(kk)], extra=[F.lit(1.0)])
        n_clusters = int(round(g_count))
    else:
        pairs = _pair_aggs(kk)
        meat_row = scores.agg(
            F.count(F.lit(1)).alias("G"), *[F.sum(F.col(f"_u{i}") * F.col(f"_u{j}")).alias(f"s{i}_{j}") for i, j in pairs]
        ).collect()[0]
        n_clusters = int(meat_row["G"])
        meat = _sym(kk, {(i, j): meat_row[f"s{i}_{j}"] for i, j in pairs})
    # Inverse of the raw cross-product matrix (intercept first) from the centered one.
    inv_c = base.extra["inv"]
    xbar = base.extra["means"][kept]
    bread = np.zeros((kk, kk))
    n = base.n_obs
    bread[0, 0] = 1.0 / n + xbar @ inv_c @ xbar
    bread[0, 1:] = bread[1:, 0] = -(inv_c @ xbar)
    bread[1:, 1:] = inv_c
    factor = (n_clusters / (n_clusters - 1.0)) * ((n - 1.0) / (n - kk)) if n_clusters > 1 and n > kk else float("nan")
    cov = factor * bread @ meat @ bread
    se_all = np.sqrt(np.clip(np.diag(cov), 0, None))
    se = np.full(k, np.nan)
    for pos, i in enumerate(kept):
        se[i] = se_all[pos + 1]
    d.unpersist()
    fit = LinearFit(
        terms=list(names), coef=base.coef, std_err=se, intercept=coef_full[0], intercept_se=float(se_all[0]),
        n_obs=n, n_params=kk, rss=base.rss, tss=base.tss, df_resid=base.df_resid, p_dist="t",
        p_df=float(n_clusters - 1),
    )
    fit.extra.update(n_clusters=n_clusters)
    return fit


def _weighted_solve(d: DataFrame, k: int, weight: Column):
    """Weighted least squares on the narrow frame: one aggregate of weighted raw sums."""
    beta, raw, inv, kept, _ = _weighted_solve_with(d, k, weight)
    return beta, raw, inv, kept


def _residual(beta: np.ndarray, k: int) -> Column:
    e = F.col("_y") - F.lit(float(beta[0]))
    for i in range(k):
        e = e - F.lit(float(beta[i + 1])) * F.col(f"_x{i}")
    return e


HUBER_T = 1.345
MAD_NORMAL = 0.6744897501960817


def _huber_rho(z: Column, t: float) -> Column:
    az = F.abs(z)
    return F.when(az <= t, z * z / 2.0).otherwise(F.lit(t) * az - t * t / 2.0)


def _weighted_solve_with(d: DataFrame, k: int, weight: Column, extra=()):
    """Weighted normal equations plus extra sums computed in the same pass.

    `extra` maps a name to a per-row Column whose sum is returned under that name.
    """
    extra = dict(extra)
    cols = ["_one"] + [f"_x{i}" for i in range(k)] + ["_y"]
    dd = d.withColumn("_one", F.lit(1.0)).withColumn("_w", weight)
    if k + 2 > SQL_CROSS_COLUMNS:
        m, sums = cross_products(dd, cols, weight=F.col("_w"), extra=list(extra.values()))
        out = dict(zip(extra, sums))
    else:
        pairs = _pair_aggs(k + 2)
        row = dd.agg(
            *[F.sum(F.col("_w") * F.col(cols[i]) * F.col(cols[j])).alias(f"s{i}_{j}") for i, j in pairs],
            *[F.sum(e).alias(name) for name, e in extra.items()],
        ).collect()[0]
        m = _sym(k + 2, {(i, j): row[f"s{i}_{j}"] for i, j in pairs})
        out = {name: row[name] for name in extra}
    a, b = m[: k + 1, : k + 1], m[: k + 1, k + 1]
    beta, inv, kept = solve_in_order(a, b)
    return np.nan_to_num(beta), beta, inv, kept, out


def _huber_batch(beta: np.ndarray, scale: float, t: float):
    """NumPy weights and loss of one Huber round on a block [1, x..., y]."""

    def fn(a: np.ndarray):
        z = (a[:, -1] - a[:, :-1] @ beta) / scale
        az = np.abs(z)
        w = np.where(az <= t, 1.0, t / np.maximum(az, 1e-300))
        rho = np.where(az <= t, z * z / 2.0, t * az - t * t / 2.0)
        return w, rho[:, None]

    return fn


def _huber_round_wide(d: DataFrame, k: int, beta: np.ndarray, scale: float, t: float):
    """One Huber round for a wide design: weighted cross products and loss in one pass."""
    cols = ["_one"] + [f"_x{i}" for i in range(k)] + ["_y"]
    dd = d.withColumn("_one", F.lit(1.0))
    m, (dev,) = cross_products(dd, cols, batch_fn=_huber_batch(np.asarray(beta, dtype=float), float(scale), float(t)))
    a, b = m[: k + 1, : k + 1], m[: k + 1, k + 1]
    new, inv, kept = solve_in_order(a, b)
    return np.nan_to_num(new), new, inv, kept, dev


def huber(df: DataFrame, y, xs, t: float = HUBER_T, tol: float = 1e-8, max_iter: int = 50) -> LinearFit:
    """Huber M-estimate with scale = median |residual| / 0.6745, re-estimated each round.

    Starts from least squares; each round reweights by min(1, t / |r / scale|), solves
    the weighted normal equations and re-estimates the scale; it stops when the sum
    of the Huber loss changes by less than `tol` of itself. The loss of a round is computed in
    the same pass as the next round's weighted sums, and the scale is an exact
    median found by narrowing a histogram. Standard errors use Huber's sandwich form with his small-sample
    correction; p-values are normal.
    """
    d, names = design_frame(df, y, xs)
    d = keep(d)
    k = len(names)
    beta, raw, inv, kept, _ = _weighted_solve_with(d, k, F.lit(1.0))
    ols_inv, ols_kept = inv, kept
    scale = _mad_scale(d, beta, k)
    prev_dev = float("inf")
    iterations, converged = 0, False
    while iterations < max_iter and scale > 0.0:
        if k + 2 > SQL_CROSS_COLUMNS:
            new_beta, new_raw, _, _, dev = _huber_round_wide(d, k, beta, scale, t)
        else:
            z = _residual(beta, k) / F.lit(scale)
            weight = F.when(F.abs(z) <= t, F.lit(1.0)).otherwise(F.lit(t) / F.abs(z))
            new_beta, new_raw, _, _, sums = _weighted_solve_with(d, k, weight, extra={"_dev": _huber_rho(z, t)})
            dev = sums["_dev"]
        if iterations > 0 and abs(dev - prev_dev) <= tol * max(1.0, abs(dev)):
            converged = True
            break
        prev_dev = dev
        beta, raw = new_beta, new_raw
        scale = _mad_scale(d, beta, k, scale)
        iterations += 1
    z = _residual(beta, k) / F.lit(scale if scale else 1.0)
    psi = F.when(F.abs(z) <= t, z).otherwise(F.signum(z) * t)
    dpsi = F.when(F.abs(z) <= t, F.lit(1.0)).otherwise(F.lit(0.0))
    stats = d.agg(F.count(F.lit(1)).alias("n"), F.sum(psi * psi).alias("s2"), F.avg(dpsi).alias("m")).collect()[0]
    n = int(stats["n"])
    p = len(ols_kept)
    m = stats["m"] or 0.0
    se_full = np.full(k + 1, np.nan)
    if m > 0 and n > p:
        kappa = 1.0 + p / n * (1.0 - m) / m
        var_scale = kappa * kappa * (stats["s2"] / (n - p)) / (m * m) * scale * scale
        se_full[ols_kept] = np.sqrt(np.clip(np.diag(ols_inv) * var_scale, 0, None))
    d.unpersist()
    fit = LinearFit(
        terms=list(names), coef=raw[1:], std_err=se_full[1:], intercept=float(raw[0]),
        intercept_se=_f(se_full[0]), n_obs=n, n_params=p, p_dist="normal",
    )
    fit.extra.update(iterations=iterations, converged=converged, scale=scale)
    return fit


def _mad_scale(d: DataFrame, beta: np.ndarray, k: int, near: float | None = None) -> float:
    """Median absolute residual / 0.6745, exact; `near` is the scale of the round before."""
    median = exact_median(d, F.abs(_residual(beta, k)), near and near * MAD_NORMAL)
    return median / MAD_NORMAL if median is not None else 0.0
