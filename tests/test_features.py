"""Row features, scoping and the model frame on small built rows with odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from promolens.operators import features as ft
from promolens.operators import frame as fr
from promolens.operators.timeseries import stockout_screen


def test_classify_promos_edges(spark):
    rows = [
        Row(id=1, promo_flag=1, tpr_discount=10.0, any_promo_prc_acv=50.0, price_decr_only_prc_acv=40.0),
        Row(id=2, promo_flag=1, tpr_discount=10.0, any_promo_prc_acv=50.0, price_decr_only_prc_acv=25.0),  # share 0.5 exactly
        Row(id=3, promo_flag=1, tpr_discount=0.0, any_promo_prc_acv=50.0, price_decr_only_prc_acv=50.0),
        Row(id=4, promo_flag=0, tpr_discount=10.0, any_promo_prc_acv=50.0, price_decr_only_prc_acv=50.0),
        Row(id=5, promo_flag=1, tpr_discount=None, any_promo_prc_acv=None, price_decr_only_prc_acv=None),
        Row(id=6, promo_flag=1, tpr_discount=5.0, any_promo_prc_acv=0.0, price_decr_only_prc_acv=0.0),
    ]
    out = {r["id"]: r for r in ft.classify_promos(spark.createDataFrame(rows)).collect()}
    assert [out[i]["pure_price_promo"] for i in range(1, 7)] == [1, 0, 0, 0, 0, 0]
    assert out[1]["price_promo_share"] == pytest.approx(0.8)
    assert out[6]["price_promo_share"] == 0.0


def test_log_features_floor_and_nulls(spark):
    df = spark.createDataFrame([Row(units=0.0, aup=2.0), Row(units=None, aup=None), Row(units=math.e, aup=1.0)])
    got = ft.log_features(df).collect()
    assert got[0]["log_units"] == pytest.approx(math.log(1e-6))
    assert got[0]["log1p_units"] == 0.0
    assert got[1]["log_units"] is None and got[1]["log_price"] is None
    assert got[2]["log_units"] == pytest.approx(1.0)


def test_substitute_group_key_writes_null_as_nan(spark):
    df = spark.createDataFrame(
        [Row(segment="SUW", brand="A & B, Co.", base_size=16.9, pack_type=None)],
        "segment string, brand string, base_size double, pack_type string",
    )
    assert ft.substitute_groups(df).first()["sub_group"] == "SUW|A & B, Co.|16.9|nan"


def test_calendar_features(spark):
    df = spark.createDataFrame([Row(week_ending=dt.date(2025, 3, 29)), Row(week_ending=dt.date(2025, 10, 4))])
    got = [(r["month"], r["quarter"]) for r in ft.calendar_features(df).orderBy("week_ending").collect()]
    assert got == [(3, "Q1"), (10, "Q4")]


def test_scope_segments_keeps_mapped_tags_only(spark):
    panel = spark.createDataFrame(
        [Row(upc="1", segment_tag="PC_Total SUW"), Row(upc="2", segment_tag=None), Row(upc="3", segment_tag="PC_Total X")]
    )
    mapping = spark.createDataFrame([Row(segment_tag="PC_Total SUW", segment="SUW", segment_name="Still")])
    got = [(r["upc"], r["segment"]) for r in ft.scope_segments(panel, mapping).collect()]
    assert got == [("1", "SUW")]


def test_eligibility_and_multi_sku_groups(spark):
    start = dt.date(2025, 1, 4)
    rows = []
    for upc, weeks, grp in [("a", 20, "g1"), ("b", 19, "g1"), ("c", 25, "g2"), ("d", 21, "g2"), ("e", 30, "g3")]:
        rows += [Row(upc=upc, week_ending=start + dt.timedelta(weeks=w), sub_group=grp) for w in range(weeks)]
    df = spark.createDataFrame(rows)
    eligible = {r["upc"]: r["n_weeks"] for r in fr.eligible_skus(df).collect()}
    assert eligible == {"a": 20, "c": 25, "d": 21, "e": 30}
    frame = fr.with_eligibility(df)
    groups = {r["sub_group"]: (r["n_skus"], r["n_rows"]) for r in fr.multi_sku_groups(frame).collect()}
    assert groups == {"g2": (2, 46)}
    assert fr.in_multi_sku_groups(frame).count() == 46


def test_stockout_screen_flags_drop_and_rebound(spark):
    start = dt.date(2025, 1, 4)
    units = [100.0, 110.0, 90.0, 100.0, 20.0, 95.0, 100.0]
    promo = [0, 0, 0, 0, 0, 0, 0]
    rows = [Row(upc="a", week_ending=start + dt.timedelta(weeks=i), units=u, pure_price_promo=p)
            for i, (u, p) in enumerate(zip(units, promo))]
    # Same drop, but during a price promotion: never a stockout.
    rows += [Row(upc="b", week_ending=start + dt.timedelta(weeks=i), units=u, pure_price_promo=int(i == 4))
             for i, u in enumerate(units)]
    got = stockout_screen(spark.createDataFrame(rows)).orderBy("upc", "week_ending").collect()
    flags = {(r["upc"], i % 7): r["possible_stockout_flag"] for i, r in enumerate(got)}
    assert [flags[("a", i)] for i in range(7)] == [False, False, False, False, True, False, False]
    assert not any(flags[("b", i)] for i in range(7))
    first = got[0]
    assert first["trailing_avg"] is None
    assert got[4]["trailing_avg"] == pytest.approx(100.0)
