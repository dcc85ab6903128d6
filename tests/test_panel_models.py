"""Two-way fixed effects against dense least squares with one column per SKU and week."""

from __future__ import annotations

import numpy as np
import pytest

from promolens.operators.panel_models import SplitTerm, leverage_and_cooks, two_way_ols
from promolens.operators.regression import solve_in_order
from promolens.plans import two_way


def test_two_way_fit_matches_dense_least_squares(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{s}", w, float(x), float(z), float(s + 0.3 * w + 2 * x - z + rng.normal()))
            for s in range(9) for w in range(7) if (s + w) % 4 for x, z in [rng.normal(size=2)]]
    frame = spark.createDataFrame(rows, "upc string, week int, x double, z double, y double")
    fit = two_way_ols(frame, "y", ["x", ("twice", frame.x * 2), "z"], "upc", "week")
    skus, weeks = (np.array([r[i] for r in rows]) for i in (0, 1))
    dense = np.column_stack([skus[:, None] == np.unique(skus), weeks[:, None] == np.arange(1, 7), [r[2:4] for r in rows]]).astype(float)
    y = np.array([r[4] for r in rows])
    beta = np.linalg.lstsq(dense, y, rcond=None)[0]
    assert fit.coef[[0, 2]] == pytest.approx(beta[-2:]) and np.isnan(fit.coef[1])
    fitted = {(r["_g"], r["_time"]): r.fitted for r in fit.fitted().collect()}
    assert [fitted[k] for k in zip(skus.tolist(), weeks.tolist())] == pytest.approx((dense @ beta).tolist())
    hat = np.diag(dense @ np.linalg.pinv(dense))
    found = {(r["_g"], r["_time"]): r.leverage for r in leverage_and_cooks(fit).collect()}
    assert [found[k] for k in zip(skus.tolist(), weeks.tolist())] == pytest.approx(hat.tolist())


def test_split_term_equals_indicator_columns(spark):
    rng = np.random.default_rng(6)
    rows = [(f"s{s}", w, "abc"[s % 3], float(rng.normal()), float(rng.normal())) for s in range(12) for w in range(6)] + [("s0", 9, None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "upc string, week int, kind string, x double, y double")
    split = two_way_ols(frame, "y", ["x", SplitTerm("x", frame.x, "kind", ["a", "b", "c"])], "upc", "week")
    plain = two_way_ols(frame.dropna(), "y", ["x", *((f"x:kind={k}", frame.x * (frame.kind == k).cast("int")) for k in "bc")], "upc", "week")
    assert split.terms == plain.terms and split.n_obs == 72
    assert split.coef == pytest.approx(plain.coef) and split.std_err == pytest.approx(plain.std_err)
    by_row = [{(r["_g"], r["_time"]): r.fitted for r in fit.fitted().collect()} for fit in (split, plain)]
    assert by_row[0] == pytest.approx(by_row[1])


def test_slopes_per_level_equal_indicator_columns(spark):
    rng = np.random.default_rng(9)
    rows = [(f"s{s}", w, f"b{s % 5}", float(rng.normal()), float(rng.normal() * (s % 5 != 3)), float(rng.normal())) for s in range(25) for w in range(8) if (s * w) % 7]
    frame = spark.createDataFrame(rows + [("s0", 9, None, 1.0, 1.0, 1.0)], "upc string, week int, brand string, x double, z double, y double")
    wide = two_way_ols(frame, "y", ["x", "z", SplitTerm("z", frame.z, "brand")], "upc", "week")
    plain = two_way_ols(frame.dropna(), "y", ["x", "z", *((f"z:brand=b{k}", frame.z * (frame.brand == f"b{k}").cast("int")) for k in range(1, 5))], "upc", "week")
    found, want = ({r[0]: tuple(r[1:]) for r in fit.table(spark).collect()} for fit in (wide, plain))
    assert found.keys() == want.keys() and found["z:brand=b3"] == (None, None, None)
    for term, values in want.items():
        assert found[term] == pytest.approx(values, abs=1e-9), term
    assert (wide.n_obs, wide.rank, wide.rss) == (plain.n_obs, plain.rank, pytest.approx(plain.rss))
    by_row = [{(r["_g"], r["_time"]): r.fitted for r in fit.fitted().collect()} for fit in (wide, plain)]
    assert by_row[0] == pytest.approx(by_row[1])


def test_inverse_of_a_wide_system():
    x = np.random.default_rng(4).normal(size=(600, 240)) * np.geomspace(1, 1e3, 240)
    beta, inverse, kept = solve_in_order(x.T @ x, x.T @ x[:, 0])
    want = np.linalg.inv(x.T @ x)
    assert kept == list(range(240)) and np.abs(inverse - want).max() <= 1e-9 * np.abs(want).max()
    assert beta == pytest.approx(np.eye(240)[0], abs=1e-9)


def test_collinear_columns_are_dropped_in_order():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 4))
    x = np.column_stack([x[:, :2], x[:, 0] - x[:, 1], x[:, 2:], np.zeros(50)])
    y = rng.normal(size=50)
    beta, inverse, kept = solve_in_order(x.T @ x, x.T @ y)
    assert kept == [0, 1, 3, 4] and np.isnan(beta[[2, 5]]).all()
    assert beta[kept] == pytest.approx(np.linalg.lstsq(x[:, kept], y, rcond=None)[0])
    assert inverse == pytest.approx(np.linalg.inv(x[:, kept].T @ x[:, kept]))


def test_category_rows_carry_only_what_the_models_read(spark, small_dir):
    columns = two_way._category_rows(spark, small_dir).columns
    assert {"units", "other_sku_units", "competitor_promo_count"} <= set(columns)
    assert not {"item", "markets", "sales", "src_file"} & set(columns)
