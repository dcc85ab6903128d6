"""Episodes, peers, holdout errors and restated events, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.operators.baseline import BASELINE_TERMS, holdout_errors
from promolens.operators.cannibalization import peer_lift_comparison, promo_revenue_effect
from promolens.operators.timeseries import promo_episodes
from promolens.plans import cannibalization as plans
from promolens.plans import profiling
from promolens.plans.frames import study_frames
from promolens.plans.models import demeaned_elasticity_frame

FIRST = dt.date(2025, 1, 4)


def week(n: int) -> dt.date:
    return FIRST + dt.timedelta(weeks=n)


def test_episodes_end_at_unpromoted_and_missing_weeks(spark):
    # (sku, week, promoted, discount, units, baseline)
    rows = [("a", 1, 1, 10.0, 8.0, 5.0), ("a", 2, 1, 20.0, 7.0, None), ("a", 3, 0, 0.0, 5.0, 5.0), ("a", 4, 1, None, 9.0, 6.0), ("a", 6, 1, 5.0, 9.0, 9.0),
            ("b", 4, 1, 5.0, 1.0, None), ("c", 1, 0, 0.0, 1.0, 1.0)]
    frame = spark.createDataFrame([(s, week(w), p, d, u, b) for s, w, p, d, u, b in rows], "upc string, week_ending date, pure_price_promo int, tpr_discount double, units double, baseline_units double")
    found = promo_episodes(frame.withColumn("lift_units", F.col("units") - F.col("baseline_units")))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", week(1), 2, 15.0, 3.0, 0.6), ("a", week(4), 1, None, 3.0, 0.5), ("a", week(6), 1, 5.0, 0.0, 0.0), ("b", week(4), 1, 5.0, None, None),
    ]


def test_a_sku_is_never_its_own_peer(spark):
    # (sku, group, week, promoted, lift)
    rows = [("a", "g", 1, 1, 9.0), ("a", "g", 2, 0, 1.0), ("a", "g", 3, 0, 3.0), ("a", "g", 4, 0, None), ("b", "g", 1, 0, 5.0), ("b", "g", 2, 1, None),
            ("b", "g", 3, 0, 7.0), ("c", "h", 1, 0, 4.0), ("c", "h", 2, 1, 4.0), ("d", "h", 2, 0, 4.0)]
    frame = spark.createDataFrame([(s, g, week(w), p, lift) for s, g, w, p, lift in rows], "upc string, sub_group string, week_ending date, pure_price_promo int, lift_pct double")
    found = sorted(map(tuple, peer_lift_comparison(frame).collect()))
    assert found == [("a", 1, 1, 1.0, 3.0, -2.0), ("b", 1, 1, 5.0, 7.0, -2.0)]


def test_revenue_of_promotion_weeks_counts_each_row_once(spark):
    # (sku, group, week, promoted, sales, regular price, usual units)
    rows = [("a", "g", 1, 1, 30.0, 2.0, 10.0), ("b", "g", 1, 1, 9.0, 3.0, 2.0), ("c", "g", 1, 0, 4.0, 1.0, 6.0), ("d", "g", 1, 0, 4.0, None, 6.0),
            ("a", "g", 2, 0, 99.0, 2.0, 10.0), ("a", "g", 3, 1, 5.0, 2.0, None), ("e", "h", 1, 1, 7.0, 1.0, 1.0)]
    frame = spark.createDataFrame([(s, g, week(w), *rest) for s, g, w, *rest in rows], "upc string, sub_group string, week_ending date, pure_price_promo int, sales double, no_promo_unit_price double, usual_units double")
    events = spark.createDataFrame([("g", week(1)), ("g", week(1)), ("g", week(3))], "sub_group string, week_ending date")
    assert [tuple(r) for r in promo_revenue_effect(frame, events).collect()] == [("g", 2, 13.0, -2.0, 11.0, 32.0, 11 / 32)]


def panel(rng: np.random.Generator, later_shift: float = 0.0) -> list[tuple]:
    rows = []
    for sku in range(6):
        for w in range(12) if sku < 5 else range(9, 12):
            season, discount = 1 + 0.1 * (w % 3), float(rng.integers(0, 5))
            fourth = w in (2, 11)
            # Thanksgiving coincides with the fourth of July until week 8, and stands alone in week 10.
            thanks = w in (2, 10, 11)
            log_units = sku + 2 * season + 0.1 * discount + 0.5 * fourth + rng.normal() * 0.01 + (later_shift if w > 8 else 0)
            rows.append((f"s{sku}", week(w), int(rng.random() < 0.1), log_units, season, discount if (sku, w) != (1, 9) else None, fourth, thanks, False, False))
    return rows


def test_holdout_errors_count_only_settled_rows(spark):
    schema = "upc string, week_ending date, pure_price_promo int, log_units double, " + ", ".join(f"{t} {'boolean' if t.startswith('Holiday') else 'double'}" for t in BASELINE_TERMS)
    rows = panel(np.random.default_rng(3))
    found = {r.week_ending: tuple(r)[1:] for r in holdout_errors(spark.createDataFrame(rows, schema), str(week(8))).collect()}
    used = [r for r in rows if r[2] == 0 and r[5] is not None]
    skus = sorted({r[0] for r in used if r[1] <= week(8)})
    design = lambda r: [float(r[0] == s) for s in skus] + [r[4], r[5], float(r[6])]
    train = [r for r in used if r[1] <= week(8)]
    beta = np.linalg.lstsq(np.array([design(r) for r in train]), np.array([r[3] for r in train]), rcond=None)[0]
    want = {}
    for w in (9, 11):  # in week 10 one holiday comes without the other
        errors = np.array([r[3] - design(r) @ beta for r in used if r[1] == week(w) and r[0] in skus])
        want[week(w)] = (len(errors), pytest.approx(errors.mean()), pytest.approx(np.abs(errors).mean()))
    assert found == want
    shifted = holdout_errors(spark.createDataFrame(panel(np.random.default_rng(3), 5.0), schema), str(week(8))).collect()
    assert {r.week_ending: r.mean_error for r in shifted} == {w: pytest.approx(5 + v[1], abs=1e-9) for w, v in found.items()}


def test_restated_events_stand_beside_the_original_ones(spark, small_dir, scratch):
    original = plans.cannibalization_events(spark, small_dir)
    both = plans.restated_cannibalization_events(spark, small_dir).cache()
    before = both.where("original_own_lift is not null")
    columns = ["upc", "week_ending", "sub_group"]
    assert original.count() == before.count() > 0
    want = {tuple(r)[:3]: tuple(r)[3:] for r in original.select(*columns, "own_lift", "peer_net_change", "cannibalization_rate").collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in before.select(*columns, "original_own_lift", "original_peer_net_change", "original_rate").collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)
    assert both.where("own_lift is distinct from original_own_lift").count() > 0
    for name in ("pos_week", "segment_map"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    orphans = spark.read.parquet(f"{small_dir}/pos_restate.parquet").withColumn("upc", F.lit("none"))
    orphans.write.parquet(f"{scratch}/pos_restate.parquet")
    same = plans.restated_cannibalization_events(spark, scratch)
    assert same.where("abs(own_lift - original_own_lift) <= 1e-9 * abs(own_lift)").count() == original.count() == same.count()


def test_scored_rows_are_stored_by_columns(spark, small_dir):
    scored = study_frames(spark, small_dir).scored
    assert all(f.endswith(".parquet") for f in scored.inputFiles()) and scored.inputFiles()


def test_market_summaries_start_from_the_rows_of_a_study(spark, small_dir, scratch):
    study = study_frames(spark, small_dir)
    for job in (profiling.sku_summary, profiling.brand_summary, profiling.segment_summary, demeaned_elasticity_frame):
        shared, own = job(spark, scratch, study), job(spark, small_dir)
        assert shared.columns == own.columns and shared.count() == own.count() > 0
