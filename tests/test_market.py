"""Market summaries against pandas, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from promolens.operators import market
from promolens.plans.cannibalization import cannibalization_summary, hierarchy_event_comparison
from promolens.plans.profiling import measure_histograms
from promolens.sources.tables import read_sales_rows

W = [dt.date(2025, 1, 4) + dt.timedelta(weeks=n) for n in range(10)]
ROWS = [(W[0], "DR. WATER", 0, "A.B", 2.0, 1.0), (W[0], "TEA", 1, "C", 3.0, None), (W[1], "TEA", 1, "C", 4.5, None), (W[2], None, 0, "C", 7.0, 1.0), (W[8], "TEA", 0, "A.B", 0.5, 1.2)]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, "week_ending date, category string, promo_flag int, pack_type string, sales double, seasonality_index double")


def test_every_week_and_category_has_a_row(panel):
    sales = market.weekly_by_category(panel, "sales", "sum", "sales", fill=0)
    want = {(w, c): sum(r[4] for r in ROWS if r[:2] == (w, c)) for w in {r[0] for r in ROWS} for c in ("DR. WATER", "TEA")}
    assert {(r.week_ending, r.category): r.sales for r in sales.collect()} == want
    index = market.weekly_by_category(panel, "seasonality_index", "avg", "mean_index")
    assert {tuple(r) for r in index.where("mean_index is not null").collect()} == {(W[0], "DR. WATER", 1.0), (W[8], "TEA", 1.2)}
    assert index.count() == len(want)
    thin = market.every_nth_week(sales, 3)
    assert {tuple(r) for r in thin.collect()} == {(w, c, float(round(want[w, c]))) for w in (W[0], W[8]) for c in ("DR. WATER", "TEA")}
    assert market.weekly_by_category(panel.where("false"), "sales", "sum", "sales", fill=0).count() == 0


def test_crosstab_fills_absent_cells(panel):
    rows = panel.where("category is not null")
    by_pack = {(r.category, r.col_value): (r.n_rows, r.pct_of_category) for r in market.crosstab_long(rows, "category", "pack_type", ["A.B", "C"], "pack_type").collect()}
    assert by_pack == {("DR. WATER", "A.B"): (1, 100.0), ("DR. WATER", "C"): (0, 0.0), ("TEA", "A.B"): (1, pytest.approx(100 / 3)), ("TEA", "C"): (2, pytest.approx(200 / 3))}
    by_flag = market.crosstab_long(rows, "category", "promo_flag", [0, 1], "promo_flag").collect()
    assert {(r.category, r.col_value): r.n_rows for r in by_flag} == {("DR. WATER", "0"): 1, ("DR. WATER", "1"): 0, ("TEA", "0"): 1, ("TEA", "1"): 2}


def test_histograms_match_numpy_per_series(spark, small_dir):
    panel = read_sales_rows(spark, small_dir).toPandas().drop_duplicates(["upc", "week_ending"])
    listed, sold = panel[panel.category.notna()], panel[(panel.sales > 0) & (panel.units > 0)]
    values = {
        "discount": (listed.tpr_discount[listed.tpr_discount > 0].clip(upper=60), 60),
        "price_promo": (listed.aup[listed.promo_flag == 1].dropna().clip(upper=30), 60),
        "price_no_promo": (listed.aup[listed.promo_flag == 0].dropna().clip(upper=30), 60),
        "distribution": (listed.prc_acv.dropna().clip(upper=95), 80),
        "log_sales": (np.log1p(sold.sales), 80),
        "log_units": (np.log1p(sold.units), 80),
    }
    found = measure_histograms(spark, small_dir).orderBy("series", "bin").toPandas()
    assert set(found.series) == set(values)
    for name, (series, bins) in values.items():
        counts, edges = np.histogram(series, bins)
        part = found[found.series == name]
        assert part.bin.tolist() == list(range(1, bins + 1)) and part.n.sum() == len(series)
        assert part.lower.tolist() == pytest.approx(edges[:-1].tolist()) and part.upper.tolist() == pytest.approx(edges[1:].tolist())
        assert np.abs(part.n.to_numpy() - counts).sum() <= 4  # values on an edge may count on either side
        assert part.density.tolist() == pytest.approx((part.n / (len(series) * (edges[1] - edges[0]))).tolist())


def test_a_histogram_of_equal_values_is_one_wide(spark):
    rows = market.histogram(spark.createDataFrame([(3.0,), (3.0,), (None,)], "v double"), "v", 4).orderBy("bin").collect()
    assert [(r.lower, r.n) for r in rows] == [(2.5, 0), (2.75, 0), (3.0, 2), (3.25, 0)]


def test_hierarchies_compared_by_their_events(spark, small_dir):
    found = {r.hierarchy: r for r in hierarchy_event_comparison(spark, small_dir).collect()}
    whole = cannibalization_summary(spark, small_dir).first()
    assert set(found) == {"primary", "cross_brand", "cross_size"}
    assert all(found["primary"][c] == pytest.approx(whole[c]) for c in ("n_events", "median_rate", "pct_halo", "aggregate_cannibalization_rate"))
    assert found["cross_brand"].n_events >= found["primary"].n_events
