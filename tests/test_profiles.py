"""Brand spellings, box statistics and influential rows against pandas and dense least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from promolens.plans.profiling import brand_alias_audit, measure_box_stats
from promolens.plans.two_way import influential_rows
from promolens.sources.tables import read_sales_rows
from promolens.plans import profiling


@pytest.fixture(scope="module")
def panel(spark, odd_dir) -> pd.DataFrame:
    return read_sales_rows(spark, odd_dir).toPandas().drop_duplicates(["upc", "week_ending"])


def test_brand_spellings(spark, odd_dir, panel):
    panel = panel.assign(key=panel["brand"].str.rstrip(" ").str.upper())
    many = panel.groupby("key")["brand"].transform("nunique") > 1
    wanted = panel[many].groupby(["key", "brand"])["upc"].agg(["nunique", "size"])
    assert {(r[0], r[1]): (r[2], r[3]) for r in brand_alias_audit(spark, odd_dir).collect()} == {k: tuple(v) for k, v in zip(wanted.index, wanted.to_numpy())}


def test_box_statistics(spark, odd_dir, panel):
    found = {(r["measure"], r["by"], r["level"]): r for r in measure_box_stats(spark, odd_dir).collect()}
    water = panel[panel["category"] == "WATER"]
    cases = [("prc_acv", "category", c, g["prc_acv"].dropna()) for c, g in panel.groupby("category")]
    cases += [("units", "outer_pack_size", str(float(c)), g["units"]) for c, g in water.groupby("outer_pack_size")]
    cases += [("units", by, str(bool(c)).lower(), g["units"]) for by in ("seasonality_peak_flag", "Holiday_clubbed") for c, g in water.groupby(by)]
    for measure, by, level, values in cases:
        r = found[measure, by, level]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        assert [r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers] == pytest.approx([len(values), q1, median, q3, inside.min(), inside.max(), len(values) - len(inside)])


def test_influential_rows_match_dense_least_squares(spark, small_dir):
    water = read_sales_rows(spark, small_dir).toPandas().drop_duplicates(["upc", "week_ending"]).query("category == 'WATER'")
    promo = (water["price_decr_only_prc_acv"].fillna(0) > 0).astype(float)
    others = promo.groupby(water["week_ending"]).transform("sum") - promo
    frame = pd.concat([water["prc_acv"], promo.rename("p"), others.rename("o")], axis=1)
    use = frame.notna().all(axis=1) & water["units"].notna()
    effects = pd.get_dummies(water.loc[use, ["upc", "week_ending"]].astype(str), dtype=float)
    x = np.hstack([frame[use].to_numpy(float), effects.to_numpy()])
    y = np.log1p(water.loc[use, "units"].to_numpy(float))
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    u = u[:, s > s[0] * 1e-10]
    leverage, residual, rank = (u**2).sum(1), y - u @ (u.T @ y), u.shape[1]
    free = leverage < 1 - 1e-9
    variance = (residual**2).sum() / (len(y) - rank)
    distance = residual[free] ** 2 * leverage[free] / (rank * variance * (1 - leverage[free]) ** 2)
    assert tuple(influential_rows(spark, small_dir).first()) == (len(y), pytest.approx(4 / len(y)), (distance > 4 / len(y)).sum())


def test_profile_jobs_start_from_a_shared_panel(spark):
    panel = spark.createDataFrame([(2025, 1), (2025, 1), (2025, 2), (2026, 3)], "year int, week_ending int")
    found = profiling.time_coverage(spark, "unused", panel).collect()
    assert sorted(map(tuple, found)) == [(2025, 2, 3), (2026, 1, 1)]


def test_box_stats_remove_repeats_once(spark, odd_dir):
    plan = measure_box_stats(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "src_file" not in plan and "pos_week" not in plan and "load_ts" not in plan
