"""Quantile regression (median by default), exact and with one method for every size.

The check loss is made smooth within a width around zero and minimised by Newton steps; the
width then shrinks. As soon as the rows within it can all be met exactly without moving any
other row to the other side, that fit is an exact solution (Madsen and Nielsen's finite
smoothing). Each step is one pass in which tasks add up small matrices of their rows, so no
rows reach the Spark driver. Rows far from the fit only count by their side of it, so they
are summed once and later passes read the near ones; a last pass over all rows proves the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.operators.quantiles import exact_quantile
from promolens.operators.regression import LinearFit, design_frame
from promolens.session import keep

#: Shares of a Newton step that one pass tries, and by how much the width shrinks each time.
SHARES = 10.0 ** -np.arange(0, 9, 0.5)
SHRINK = 10
#: Rows within this many widths of the fit are read again as the width shrinks.
BAND = 20
MOST_PASSES = 400


def summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of `measure`, a function of the regressors (one first) and y of some rows."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            block = batch.to_numpy(dtype=float)
            x = np.column_stack([np.ones(len(block)), block[:, 1:]])
            total = total + measure(x, block[:, 0])
        yield pd.DataFrame({"sums": [np.ravel(total).tolist()]})

    cells = rows.mapInPandas(add_up, "sums array<double>").select(F.posexplode("sums").alias("i", "v"))
    size = len(measure(np.zeros((1, len(rows.columns))), np.zeros(1)))
    total = np.zeros(size)
    for i, value in cells.groupBy("i").agg(F.sum("v")).collect():
        total[i] = value
    return total


def residual(beta: np.ndarray) -> Column:
    """What the coefficients (intercept first) leave of y."""
    rest = F.col("_y") - F.lit(float(beta[0]))
    for i, slope in enumerate(beta[1:]):
        rest = rest - F.lit(float(slope)) * F.col(f"_x{i}")
    return rest


def solved(square: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least solution of square x = right, for a square of cross products that may lack rank."""
    size = np.sqrt(square.diagonal().clip(1e-300))
    values, vectors = np.linalg.eigh(square / np.outer(size, size))
    held = values > 1e-9
    return vectors[:, held] @ ((vectors[:, held].T @ (right / size)) / values[held]) / size


class CheckLoss:
    """Sums over the rows that a quantile fit needs, each from one pass."""

    def __init__(self, rows: DataFrame, q: float):
        self.all_rows, self.lean, self.passes = rows, 2 * q - 1, 0
        self.width, self.band = len(rows.columns), BAND
        self.rows, self.aside = rows, np.zeros(self.width)

    def read_all(self) -> None:
        """Read all rows again."""
        if self.rows is not self.all_rows:
            self.rows.unpersist()
        self.rows, self.aside = self.all_rows, np.zeros(self.width)

    def set_aside(self, beta: np.ndarray, width: float) -> None:
        """Sum up the pull of the rows outside the band around `beta`, which later passes leave out."""
        rest = residual(beta)
        near = F.abs(rest) <= self.band * width
        side = F.signum(rest) + self.lean
        terms = [F.lit(1.0), *(F.col(f"_x{i}") for i in range(self.width - 1))]
        pull = self.rows.where(~near).agg(*(F.coalesce(F.sum(t * side), F.lit(0.0)).alias(f"s{i}") for i, t in enumerate(terms))).first()
        before, self.passes = self.rows, self.passes + 1
        self.rows, self.aside = keep(before.where(near)), self.aside + np.array(pull)
        self.rows.count()
        if before is not self.all_rows:
            before.unpersist()

    def sums(self, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        self.passes += 1
        return summed(self.rows, measure)

    def near(self, beta: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross products of the rows within `width`, with each other and with their residuals, and the pull of the others."""
        lean = self.lean

        def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            rest = y - x @ beta
            near = np.abs(rest) <= width
            inside = x[near]
            return np.concatenate([(inside.T @ inside).ravel(), inside.T @ rest[near], x.T @ (np.where(near, 0, np.sign(rest)) + lean)])

        k = self.width
        square, pull, far = np.split(self.sums(measure), [k * k, k * k + k])
        return square.reshape(k, k), pull, far + self.aside

    def slopes(self, beta: np.ndarray, step: np.ndarray, width: float) -> np.ndarray:
        """How steeply the smooth loss still falls along `step` after each of SHARES of it."""
        lean = self.lean

        def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            along = x @ step
            rest = (y - x @ beta)[:, None] - along[:, None] * SHARES
            return along @ (np.clip(rest / width, -1, 1) + lean)

        return self.sums(measure) + step @ self.aside

    def crossings(self, beta: np.ndarray, width: float, exact: np.ndarray, least: float) -> int:
        """Rows that contradict `exact` as a solution: near ones that it misses and far ones that it passes."""

        def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            before, after = y - x @ beta, y - x @ exact
            return np.array([np.where(np.abs(before) <= width, np.abs(after) > least, after * np.sign(before) < -least).sum()])

        return int(self.sums(measure)[0])


def check_loss_fit(loss: CheckLoss) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Coefficients (intercept first), cross products and number of all rows, and whether the fit is proven exact."""
    k = loss.width
    raw = loss.sums(lambda x, y: np.concatenate([(x.T @ x).ravel(), x.T @ y, [len(y), np.abs(y).sum()]]))
    whole, n = raw[: k * k].reshape(k, k), raw[-2]
    beta = solved(whole, raw[k * k : k * k + k])
    spread = loss.sums(lambda x, y: np.array([np.abs(y - x @ beta).sum()]))[0] / max(n, 1)
    least = 1e-11 * (raw[-1] / max(n, 1) + spread)
    if spread <= least:
        return beta, whole, int(n), True
    width = spread / 4
    while width > least and loss.passes < MOST_PASSES:
        square, pull, far = loss.near(beta, width)
        for _ in range(12):
            falls = pull / width + far
            if np.abs(falls).max() <= 1e-7 * np.sqrt(n * whole.diagonal().max()):
                break
            step = np.linalg.solve(square / width + 1e-3 * whole / spread + 1e-12 * np.diag(whole.diagonal() + 1e-300) / spread, falls)
            fine = loss.slopes(beta, step, width) >= -0.5 * (falls @ step)
            beta = beta + (SHARES[fine.argmax()] if fine.any() else 0.0) * step
            square, pull, far = loss.near(beta, width)
        exact = beta + solved(square, pull)
        move = exact - beta
        if move @ whole @ move <= n * (10 * width) ** 2:
            if loss.crossings(beta, width, exact, least) == 0:
                narrowed = loss.rows is not loss.all_rows
                loss.read_all()
                if not narrowed or loss.crossings(beta, width, exact, least) == 0:
                    return exact, whole, int(n), True
                loss.band *= SHRINK
                continue
            beta = exact - move / SHRINK
        loss.set_aside(beta, width)
        width /= SHRINK
    loss.read_all()
    return beta, whole, int(n), False


def quantile_regression(df: DataFrame, y, xs, q: float = 0.5) -> LinearFit:
    """Quantile regression of `y` on `xs` with an intercept; rows without a value in any of them are left out.

    Of several exact solutions it gives one; a regressor that others determine shares their
    effect. Standard errors use the sandwich form with an Epanechnikov density at zero and
    the Hall-Sheather bandwidth; p-values use t.
    """
    rows, names = design_frame(df, y, xs)
    rows = keep(rows)
    loss = CheckLoss(rows, q)
    beta, whole, n, exact = check_loss_fit(loss)
    errors = standard_errors(rows, beta, whole, n, q)
    rows.unpersist()
    fit = LinearFit(
        terms=names, coef=beta[1:], std_err=errors[1:], intercept=float(beta[0]), intercept_se=float(errors[0]),
        n_obs=n, n_params=len(beta), df_resid=n - len(beta), p_dist="t",
    )
    fit.extra.update(passes=loss.passes, exact=exact)
    return fit


def standard_errors(rows: DataFrame, beta: np.ndarray, whole: np.ndarray, n: int, q: float) -> np.ndarray:
    normal = NormalDist()
    at = normal.inv_cdf(q)
    none = np.full(len(beta), np.nan)
    rest = residual(beta)
    if n <= len(beta):
        return none
    share = n ** (-1 / 3) * normal.inv_cdf(0.975) ** (2 / 3) * (1.5 * normal.pdf(at) ** 2 / (2 * at**2 + 1)) ** (1 / 3)
    quartiles = {p: exact_quantile(rows, rest, p) for p in (0.25, 0.75)}
    deviation = rows.agg(F.stddev_samp(rest)).first()[0] or 0.0
    middle = (quartiles[0.75] - quartiles[0.25]) / 1.349
    spread = min(deviation, middle) if middle > 0 else deviation
    if not (0 < q - share and q + share < 1 and spread > 0):
        return none
    width = spread * (normal.inv_cdf(q + share) - normal.inv_cdf(q - share))
    scaled = rest / F.lit(width)
    density = rows.agg(F.avg(F.when(F.abs(scaled) <= 1, 0.75 * (1 - scaled * scaled)).otherwise(0.0))).first()[0] / width
    variances = np.array([solved(whole, row)[i] for i, row in enumerate(np.eye(len(beta)))])
    return np.sqrt(q * (1 - q) * variances.clip(0)) / density if density else none
