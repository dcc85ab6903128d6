"""Row-level feature jobs over the clean panel and the model frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators import features as feat
from promolens.operators.frame import eligible_skus as _eligible
from promolens.operators.frame import multi_sku_groups as _multi
from promolens.operators.timeseries import stockout_screen as _stockout
from promolens.plans.frames import model_frame, scoped_rows
from promolens.sources.tables import sales_panel, segment_map


def scope_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the in-scope segments with their short segment code."""
    panel = sales_panel(spark, data_dir).select("upc", "week_ending", "segment_tag")
    return feat.scope_segments(panel, segment_map(spark, data_dir)).select("upc", "week_ending", "segment")


def classify_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its price-only promotion share and pure price promotion flag."""
    return feat.classify_promos(sales_panel(spark, data_dir)).select(
        "upc", "week_ending", "price_promo_share", "pure_price_promo"
    )


def flag_price_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with the looser price-promotion flag of the two-way models."""
    return feat.flag_price_promo(sales_panel(spark, data_dir)).select("upc", "week_ending", "price_promo")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with floored log units and price and log(1 + units)."""
    return feat.log_features(sales_panel(spark, data_dir)).select(
        "upc", "week_ending", "log_units", "log_price", "log1p_units"
    )


def substitute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoped row with its substitute group label."""
    cols = ["upc", "week_ending", "segment_tag", "brand", "base_size", "pack_type"]
    panel = sales_panel(spark, data_dir).select(*cols)
    scoped = feat.scope_segments(panel, segment_map(spark, data_dir))
    return feat.substitute_groups(scoped).select("upc", "week_ending", "sub_group")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with calendar month and quarter of its week."""
    return feat.calendar_features(sales_panel(spark, data_dir).select("upc", "week_ending")).select(
        "upc", "week_ending", "month", "quarter"
    )


def eligible_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped SKUs with at least 20 distinct weeks of history."""
    scoped = scoped_rows(spark, data_dir, ["upc", "week_ending", "segment_tag", "promo_flag", "tpr_discount",
                                           "any_promo_prc_acv", "price_decr_only_prc_acv"])
    return _eligible(scoped).select("upc", F.col("n_weeks").cast("long"))


def multi_sku_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitute groups with at least two SKUs in the model frame, with sizes."""
    return _multi(model_frame(spark, data_dir))


def stockout_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-frame rows with the drop-and-rebound stockout screen."""
    return _stockout(model_frame(spark, data_dir)).select(
        "upc", "week_ending", "pct_vs_trailing_avg", "rebound_pct", "possible_stockout_flag"
    )


# Reference SQL (DuckDB dialect) of the eligible SKUs; the tests compare the job with it.
ELIGIBLE_SKUS_SQL = """
SELECT p.upc, COUNT(DISTINCT p.week_ending) AS n_weeks
FROM pos_week p JOIN segment_map m ON p.segment_tag = m.segment_tag
GROUP BY p.upc HAVING COUNT(DISTINCT p.week_ending) >= 20
"""
