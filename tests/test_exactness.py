"""Quantiles, tests, exports and the stream against plain results on small rows made up here."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.functions.distributions import sign_test_p
from promolens.operators.quantiles import exact_quantile_values, exact_quantiles
from promolens.plans.frames import scoped_rows
from promolens.plans.profiling import ranked_totals
from promolens.plans.sources import stream_weekly_category_sales
from promolens.sources.csv_io import read_csv, write_csv
from promolens.sources.tables import read_sales_rows, sales_panel


def test_quantiles_match_numpy_with_ties_and_null_groups(spark):
    rng = np.random.default_rng(4)
    rows = [(g, float(v)) for g in ("a", "b", None) for v in rng.integers(0, 30, 501) / 4] + [("one", 2.5), ("none", None), ("a", float("nan"))]
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    values = defaultdict(list)
    for g, v in rows:
        if v is not None and not math.isnan(v):
            values[g].append(v)
    df = spark.createDataFrame(rows, "g string, v double")
    found = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    assert found == pytest.approx({(g, p): np.quantile(v, p) for g, v in values.items() for p in probs})
    every = [v for vs in values.values() for v in vs]
    assert exact_quantile_values(df, "v", probs) == pytest.approx({p: np.quantile(every, p) for p in probs})
    assert exact_quantile_values(df.where("v is null"), "v", [0.5]) == {0.5: None}


def test_sign_test_is_exact_at_every_size():
    for k, n in [(0, 1), (3, 10), (5, 10), (60, 100), (480, 1000), (3100, 6000)]:
        tail = sum(math.comb(n, i) for i in range(min(k, n - k) + 1))
        assert sign_test_p(k, n) == pytest.approx(min(1.0, float(Fraction(2 * tail, 2**n))), rel=1e-8)


def test_csv_keeps_outer_blanks(spark, scratch):
    rows = [(" HARBOR CREST ", 1), ("HARBOR CREST", 2), ("", 3), (None, 4)]
    df = spark.createDataFrame(rows, "brand string, n int")
    write_csv(df, f"{scratch}/out")
    assert sorted(read_csv(spark, f"{scratch}/out", df.schema).collect(), key=lambda r: r.n) == [tuple(r) for r in rows]


def test_filters_reach_the_scan_before_repeats_are_removed(spark, small_dir):
    for df in (ranked_totals(spark, small_dir), scoped_rows(spark, small_dir)):
        assert df.count() > 0
    plan = sales_panel(spark, small_dir, lambda rows: rows.where("category = 'WATER'"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(category,WATER)" in plan


def test_stream_counts_repeats_once_over_part_files_and_restarts(spark, small_dir, scratch):
    rows = read_sales_rows(spark, small_dir)
    rows.union(rows.limit(500)).repartition(20).write.parquet(f"{scratch}/in/pos_week.parquet")
    before = spark.conf.get("spark.promolens.output.dir", None)
    spark.conf.set("spark.promolens.output.dir", f"{scratch}/out")
    stream_weekly_category_sales(spark, f"{scratch}/in")
    rows.limit(300).write.mode("append").parquet(f"{scratch}/in/pos_week.parquet")
    found = {(r.week_ending, r.category): (r.sales, r.units, r.n_skus) for r in stream_weekly_category_sales(spark, f"{scratch}/in").collect()}
    if before:
        spark.conf.set("spark.promolens.output.dir", before)
    else:
        spark.conf.unset("spark.promolens.output.dir")
    wanted = sales_panel(spark, small_dir).groupBy("week_ending", "category").agg(F.sum("sales"), F.sum("units"), F.count("*")).collect()
    assert {k: pytest.approx(v) for k, v in found.items()} == {(r[0], r[1]): tuple(r[2:]) for r in wanted}
