"""Delivered shards, corrections, resumable loading, CSV export and the streaming job."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from promolens.plans.features import stockout_screen
from promolens.plans.profiling import sku_summary
from promolens.sources import csv_io, restatements, shards, tables
from promolens.sources.incremental import incremental_load
from promolens.sources.tables import POS_WEEK_SCHEMA, dedupe_panel, read_sales_rows, read_table
from promolens.streaming.weekly_sales import run_weekly_category_sales

W1, W2 = dt.date(2025, 1, 4), dt.date(2025, 1, 11)
T = dt.datetime


def test_winning_correction_and_quarantine(spark):
    panel = spark.createDataFrame(
        [Row(upc="1", week_ending=W1, units=10.0, sales=20.0, aup=2.0, tpr_discount=0.0, promo_flag=0),
         Row(upc="2", week_ending=W1, units=5.0, sales=10.0, aup=2.0, tpr_discount=0.0, promo_flag=0)]
    )
    schema = "restate_id long, upc string, week_ending date, restated_at timestamp, units double, sales double, aup double, tpr_discount double, promo_flag int, reason string"
    corr = spark.createDataFrame(
        [(1, "1", W1, T(2025, 2, 1), 12.0, 24.0, 2.0, 0.0, 0, "LATE"),
         (2, "1", W1, T(2025, 3, 1), 0.0, 0.0, None, None, 0, "ZERO"),   # latest wins, nulls included
         (3, "1", W1, T(2025, 3, 1), 1.0, 1.0, 1.0, 0.0, 0, "TIE"),      # same time, larger id wins
         (4, "9", W1, T(2025, 2, 1), 1.0, 1.0, 1.0, 0.0, 0, "LATE")],    # no panel row
        schema,
    )
    fixed, orphans = restatements.apply_restatements(panel, corr)
    got = {r["upc"]: r for r in fixed.collect()}
    assert got["1"]["restate_id"] == 3 and got["1"]["units"] == 1.0
    assert got["2"]["restate_id"] is None and got["2"]["units"] == 5.0
    assert [r["restate_id"] for r in orphans.collect()] == [4]
    again, _ = restatements.apply_restatements(fixed, corr)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fixed.collect()))
    audit = {r["reason"]: r for r in restatements.restatement_audit(panel, corr).collect()}
    assert audit["TIE"]["n_applied"] == 1 and audit["ZERO"]["n_superseded"] == 1
    assert audit["LATE"]["n_orphan"] == 1 and audit["LATE"]["n_superseded"] == 1
    assert audit["TIE"]["units_change"] == pytest.approx(-9.0)


def test_shard_header_check(spark):
    df = spark.createDataFrame(
        [Row(file_name="a.csv", header=["upc", "week_ending", "units"]),
         Row(file_name="b.csv", header=["upc", "units", "week_ending"]),
         Row(file_name="c.csv", header=["upc", "week_ending", "units"]),
         Row(file_name="d.csv", header=["upc", "week_ending"])]
    )
    got = {r["file_name"]: (r["matches"], r["n_misplaced"]) for r in shards.check_shard_headers(df).collect()}
    assert got == {"a.csv": (True, 0), "b.csv": (False, 2), "c.csv": (True, 0), "d.csv": (False, 1)}


def _sorted_rows(df):
    cols = sorted(df.columns)
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_incremental_load_restart_equals_full_load(spark, small_dir, scratch):
    rows = read_sales_rows(spark, small_dir)
    manifest = read_table(spark, small_dir, "src_shard")
    full = incremental_load(spark, rows, manifest, os.path.join(scratch, "full"))
    stepped_dir = os.path.join(scratch, "stepped")
    incremental_load(spark, rows, manifest, stepped_dir, shards_per_step=3, max_steps=2)  # a stopped run
    resumed = incremental_load(spark, rows, manifest, stepped_dir, shards_per_step=4)
    assert full.count() == dedupe_panel(rows).count()
    assert full.groupBy("upc", "week_ending").count().where("count > 1").count() == 0
    assert _sorted_rows(resumed) == _sorted_rows(full)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up text with commas, quotes, accents and empty strings.
    pdf = pd.DataFrame({
        "brand": ['SMITH\'S "BEST", INC.', "CAFÉ MOCHA", "", None, "A\nB"],
        "units": [1.5, None, 0.0, 2.0, 3.0],
    })
    df = spark.createDataFrame(pdf, "brand string, units double")
    path = os.path.join(scratch, "out")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_streaming_totals_equal_batch_totals(spark, small_dir, scratch):
    src = os.path.join(scratch, "incoming")
    rows = read_sales_rows(spark, small_dir)
    # Land the rows as files that each hold whole shards, in no particular order.
    rows.repartition(6, "src_file").write.parquet(src)
    table = run_weekly_category_sales(
        spark, src, POS_WEEK_SCHEMA, os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"), files_per_batch=2
    )
    batch = dedupe_panel(rows).groupBy("week_ending", "category").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("n_skus")
    )
    got = {(r["week_ending"], r["category"]): (r["units"], r["n_skus"]) for r in table.collect()}
    want = {(r["week_ending"], r["category"]): (r["units"], r["n_skus"]) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, (units, n) in want.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(units)


def test_repeats_in_later_files_and_after_a_restart_count_once(spark, scratch):
    def land(name, rows):
        spark.createDataFrame(rows, "upc string, week_ending date, category string, sales double, units double").coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def totals():
        table = run_weekly_category_sales(spark, f"{scratch}/in/*", spark.read.parquet(f"{scratch}/in/*").schema, f"{scratch}/out", f"{scratch}/ckpt", 1)
        return {(r.week_ending, r.category): (r.sales, r.units, r.n_skus) for r in table.collect()}

    land("a", [("1", W2, "TEA", 2.0, 1.0), ("1", W2, "TEA", 2.0, 1.0), ("2", W2, None, 5.0, 3.0)])
    land("b", [("1", W2, "TEA", 2.0, 1.0), ("3", W1, "TEA", 1.0, 1.0)])
    assert totals() == {(W2, "TEA"): (2.0, 1.0, 1), (W2, None): (5.0, 3.0, 1), (W1, "TEA"): (1.0, 1.0, 1)}
    land("c", [("2", W2, None, 5.0, 3.0), ("2", W1, "TEA", 4.0, 2.0)])
    assert totals() == {(W2, "TEA"): (2.0, 1.0, 1), (W2, None): (5.0, 3.0, 1), (W1, "TEA"): (5.0, 3.0, 2)}


def test_shards_are_united_by_column_name(spark, scratch):
    # Made-up files: columns swapped, missing, unknown and repeated, quotes and line breaks in values.
    files = {
        "a.csv": 'upc,brand,units\n007,"O\'NEIL, ""X""",1.5\n008,"two\nlines",\n',
        "b +2.csv": '"units","upc","brand","more"\r\n0.1,009," CAFÉ ",z\r\n,010,"",\r\n',
        "c.csv": "brand,brand\nNA,other\n",
        "d.csv": "units,upc,brand\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    schema = spark.createDataFrame([], "upc string, units double, brand string").schema
    found = csv_io.read_csv_shards(spark, scratch, schema)
    assert found.columns == ["upc", "units", "brand", "src_file"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("007", 1.5, 'O\'NEIL, "X"', "a.csv"), ("008", None, "two\nlines", "a.csv"), ("009", 0.1, " CAFÉ ", "b +2.csv"),
        ("010", None, "", "b +2.csv"), (None, None, "NA", "c.csv"),
    ], key=str)


def test_large_panels_get_more_partitions(spark, small_dir):
    rows = read_sales_rows(spark, small_dir).select("upc", "week_ending")
    assert dedupe_panel(rows, 20).rdd.getNumPartitions() == 20
    assert dedupe_panel(rows, 20).count() == dedupe_panel(rows).count()


@pytest.mark.parametrize("job", [sku_summary, stockout_screen])
def test_partitions_of_the_panel_are_not_merged(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(tables, "PARTITION_ROWS", read_table(spark, small_dir, "pos_week").count() // 7)
    assert job(spark, small_dir).rdd.getNumPartitions() >= 7


def test_first_of_repeated_weeks_is_kept(spark):
    day = dt.date(2025, 1, 4)
    rows = [("a", day, 1.0), ("a", day, 1.0), ("a", None, 2.0), ("a", None, 2.0), (None, day, 3.0), (None, day, 3.0), ("b", day, 4.0)]
    panel = dedupe_panel(spark.createDataFrame(rows, "upc string, week_ending date, units double"), 3)
    assert sorted(map(tuple, panel.collect()), key=str) == sorted(set(rows), key=str)
