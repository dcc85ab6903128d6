"""Distributed regression engines against NumPy brute force on built rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promolens.operators import regression as reg
from promolens.operators.median_regression import CheckLoss, quantile_regression
from promolens.operators.quantiles import exact_median, exact_quantile


def _frame(spark, n=400, seed=3, groups=12):
    rng = np.random.default_rng(seed)
    g = rng.integers(0, groups, n)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) + 0.3 * x1
    effect = rng.normal(size=groups)[g]
    y = 1.5 + 2.0 * x1 - 0.7 * x2 + effect + rng.standard_t(3, size=n)
    pdf = pd.DataFrame({"g": [f"s{i:02d}" for i in g], "x1": x1, "x2": x2, "y": y})
    return spark.createDataFrame(pdf), pdf


def _lstsq(x, y):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, k = x.shape
    s2 = resid @ resid / (n - k)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    return beta, se, resid


def test_ols_matches_lstsq(spark):
    df, pdf = _frame(spark)
    fit = reg.ols(df, "y", ["x1", "x2"])
    x = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    beta, se, resid = _lstsq(x, pdf.y.to_numpy())
    assert fit.intercept == pytest.approx(beta[0], rel=1e-9)
    np.testing.assert_allclose(fit.coef, beta[1:], rtol=1e-9)
    np.testing.assert_allclose(fit.std_err, se[1:], rtol=1e-8)
    assert fit.intercept_se == pytest.approx(se[0], rel=1e-8)
    assert fit.rss == pytest.approx(resid @ resid, rel=1e-9)
    assert fit.n_obs == len(pdf)


def test_ols_drops_rows_with_nulls_and_aliased_terms(spark):
    df, pdf = _frame(spark, n=120)
    pdf = pdf.assign(x3=2.0 * pdf.x1)  # exact copy of x1, must be dropped as aliased
    pdf.loc[5, "x2"] = np.nan
    fit = reg.ols(spark.createDataFrame(pdf), "y", ["x1", "x2", "x3"])
    assert fit.n_obs == len(pdf) - 1
    assert np.isnan(fit.coef[2]) and np.isnan(fit.std_err[2])
    keep = pdf.dropna()
    x = np.column_stack([np.ones(len(keep)), keep.x1, keep.x2])
    beta, _, _ = _lstsq(x, keep.y.to_numpy())
    np.testing.assert_allclose(fit.coef[:2], beta[1:], rtol=1e-9)


def test_wide_ols_numpy_path_equals_sql_path(spark):
    rng = np.random.default_rng(11)
    n, k = 300, 10
    x = rng.normal(size=(n, k))
    y = x @ np.arange(1, k + 1) + rng.normal(size=n)
    pdf = pd.DataFrame(x, columns=[f"v{i}" for i in range(k)]).assign(y=y)
    wide = reg.ols(spark.createDataFrame(pdf), "y", [f"v{i}" for i in range(k)])
    beta, se, _ = _lstsq(np.column_stack([np.ones(n), x]), y)
    np.testing.assert_allclose(wide.coef, beta[1:], rtol=1e-8)
    np.testing.assert_allclose(wide.std_err, se[1:], rtol=1e-7)


def test_absorbed_ols_matches_dummy_regression(spark):
    df, pdf = _frame(spark)
    fit = reg.absorbed_ols(df, "y", ["x1", "x2"], "g")
    dummies = pd.get_dummies(pdf.g).to_numpy(dtype=float)
    x = np.column_stack([pdf.x1, pdf.x2, dummies])
    beta, se, resid = _lstsq(x, pdf.y.to_numpy())
    np.testing.assert_allclose(fit.coef, beta[:2], rtol=1e-8)
    np.testing.assert_allclose(fit.std_err, se[:2], rtol=1e-7)
    assert fit.rss == pytest.approx(resid @ resid, rel=1e-8)
    effects = {r["g"]: r["entity_effect"] for r in fit.entity_effects.collect()}
    for j, name in enumerate(sorted(pdf.g.unique())):
        assert effects[name] == pytest.approx(beta[2 + j], rel=1e-7, abs=1e-9)


def test_clustered_ols_matches_sandwich(spark):
    df, pdf = _frame(spark)
    fit = reg.clustered_ols(df, "y", ["x1", "x2"], "g")
    x = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    y = pdf.y.to_numpy()
    beta, _, resid = _lstsq(x, y)
    bread = np.linalg.inv(x.T @ x)
    meat = np.zeros((3, 3))
    for _, idx in pdf.groupby("g").indices.items():
        u = x[idx].T @ resid[idx]
        meat += np.outer(u, u)
    n, k, g = len(pdf), 3, pdf.g.nunique()
    cov = bread @ meat @ bread * (g / (g - 1)) * ((n - 1) / (n - k))
    np.testing.assert_allclose(fit.coef, beta[1:], rtol=1e-9)
    np.testing.assert_allclose(fit.std_err, np.sqrt(np.diag(cov))[1:], rtol=1e-7)


def test_huber_reaches_the_reweighting_fixed_point(spark):
    df, pdf = _frame(spark, n=500, seed=8)
    fit = reg.huber(df, "y", ["x1", "x2"])
    x = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    y = pdf.y.to_numpy()
    beta = np.concatenate([[fit.intercept], fit.coef])
    scale = fit.extra.get("scale") if fit.extra.get("scale") else None
    # Huber estimating equations: sum psi(r / s) x = 0 at the solution.
    r = y - x @ beta
    s = scale or np.median(np.abs(r - np.median(r))) / 0.6745
    z = r / s
    psi = np.clip(z, -reg.HUBER_T, reg.HUBER_T)
    score = x.T @ psi / len(y)
    assert np.max(np.abs(score)) < 1e-3


@pytest.mark.parametrize("q, rounded", [(0.5, False), (0.5, True), (0.25, False), (0.9, True)])
def test_quantile_regression_equals_the_best_line_through_three_rows(spark, q, rounded):
    rng = np.random.default_rng(7)
    x = np.column_stack([np.ones(45), rng.normal(size=(45, 2))])
    y = x @ [1.0, 2.0, -1.0] + rng.standard_t(2, size=45)
    if rounded:  # ties and rows that several solutions meet
        x, y = np.round(x), np.round(y)
    fit = quantile_regression(spark.createDataFrame([(float(a), float(b), float(c)) for (_, a, b), c in zip(x, y)], "a double, b double, y double"), "y", ["a", "b"], q)

    def loss(beta):
        rest = y - x @ beta
        return np.maximum(q * rest, (q - 1) * rest).sum()

    through = (x[list(rows)] for rows in combinations(range(45), 3))
    best = min(loss(np.linalg.solve(s, y[list(rows)])) for s, rows in zip(through, combinations(range(45), 3)) if abs(np.linalg.det(s)) > 1e-9)
    assert fit.extra["exact"]
    assert loss(np.array([fit.intercept, *fit.coef])) == pytest.approx(best, rel=1e-10)


def test_median_regression_on_few_or_equal_rows(spark):
    schema = "x double, y double"
    assert quantile_regression(spark.createDataFrame([(1.0, 3.0)] * 5, schema), "y", ["x"]).extra["exact"]
    line = quantile_regression(spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(9)] + [(4.0, 99.0), (None, 5.0)], schema), "y", ["x"])
    assert (line.intercept, line.coef[0], line.n_obs) == (pytest.approx(1), pytest.approx(2), 10)
    assert quantile_regression(spark.createDataFrame([], schema), "y", ["x"]).n_obs == 0


@pytest.mark.parametrize("near", [None, 1e-9, 0.7, 50.0])
def test_exact_median_by_narrowing(spark, near):
    rng = np.random.default_rng(2)
    for values in (rng.normal(size=501), np.round(rng.exponential(size=500), 1), np.array([3.0]), np.array([1.0, 2.0]), np.r_[np.zeros(9), 1e300]):
        rows = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
        assert exact_median(rows, F.col("v"), near, bins=7) == pytest.approx(np.median(values), rel=1e-15)
    assert exact_median(rows.where("v is null"), F.col("v"), near) is None


def test_cross_products_weighted_and_extra(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=(50, 3))
    w = rng.uniform(0.5, 2.0, size=50)
    pdf = pd.DataFrame(a, columns=["a", "b", "c"]).assign(w=w)
    m, (total,) = reg.cross_products(spark.createDataFrame(pdf), ["a", "b", "c"], weight=F.col("w"), extra=[F.col("w")])
    np.testing.assert_allclose(m, (a * w[:, None]).T @ a, rtol=1e-10)
    assert total == pytest.approx(w.sum())


def test_solve_in_order_drops_later_collinear_column():
    x = np.array([[1.0, 2.0, 2.0], [1.0, 3.0, 3.0], [1.0, 5.0, 5.0], [1.0, 1.0, 1.0]])
    beta, inv, kept = reg.solve_in_order(x.T @ x, x.T @ np.array([1.0, 2.0, 3.0, 4.0]))
    assert kept == [0, 1]
    assert np.isnan(beta[2])


def test_far_rows_are_set_aside_without_changing_the_sums(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000)
    rows = spark.createDataFrame(pd.DataFrame({"_y": 1 + 2 * x + rng.standard_t(2, 3000), "_x0": x}))
    loss, beta, step = CheckLoss(rows, 0.3), np.array([1.0, 2.0]), np.array([1e-3, -2e-3])
    before = [*loss.near(beta, 0.01), loss.slopes(beta, step, 0.01)]
    loss.set_aside(beta, 0.01)
    assert 0 < loss.rows.count() < 1000
    for old, new in zip(before, [*loss.near(beta, 0.01), loss.slopes(beta, step, 0.01)]):
        np.testing.assert_allclose(new, old, rtol=1e-9, atol=1e-9)
    loss.read_all()
    assert loss.rows.count() == 3000


def test_exact_quantile_lies_between_two_ranks(spark):
    values = np.random.default_rng(6).normal(size=1001) ** 3
    rows = spark.createDataFrame(pd.DataFrame({"v": values}))
    for prob in (0, 0.25, 0.333, 0.9, 1):
        assert exact_quantile(rows, F.col("v"), prob, bins=16) == pytest.approx(np.quantile(values, prob))
