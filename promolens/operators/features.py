"""Row-level features of the panel: scope, promotion flags, logs, groups and calendar.

All are column expressions, so they fuse into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import flag, floor_log, is_true, join_key, quarter_label, safe_div
from promolens.operators.joins import join_bounded

LOG_FLOOR = 1e-6
PRIMARY_GROUP = ["segment", "brand", "base_size", "pack_type"]
HIERARCHIES = {
    "primary": ["segment", "brand", "base_size", "pack_type"],
    "cross_brand": ["segment", "base_size", "pack_type"],
    "cross_size": ["segment", "brand", "pack_type"],
}


def scope_segments(panel: DataFrame, mapping: DataFrame, tag_col: str = "segment_tag") -> DataFrame:
    """Rows whose tag is a key of the segment lookup, labelled with the short `segment` code.

    The lookup is small and of fixed size; it is broadcast after a size check, so the
    panel keeps its partitioning.
    """
    lookup = mapping.select(F.col("segment_tag").alias("_tag"), F.col("segment"))
    return join_bounded(panel, lookup, panel[tag_col] == lookup["_tag"], "inner").drop("_tag")


def classify_promos(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """`price_promo_share` and the `pure_price_promo` 0/1 flag.

    The share of promoted distribution that is a price cut only; a pure price promotion
    is a promoted week with a positive discount and a share strictly above `min_share`.
    """
    any_acv = F.col("any_promo_prc_acv")
    share = F.when(any_acv > 0, safe_div("price_decr_only_prc_acv", any_acv)).otherwise(F.lit(0.0))
    pure = flag((F.col("promo_flag") == 1) & (F.col("tpr_discount") > 0) & (share > min_share))
    return df.withColumn("price_promo_share", share).withColumn("pure_price_promo", pure)


def flag_price_promo(df: DataFrame) -> DataFrame:
    """Looser flag of the two-way models: any price-only promoted distribution."""
    return df.withColumn("price_promo", is_true(F.col("price_decr_only_prc_acv") > 0))


def log_features(df: DataFrame, floor: float = LOG_FLOOR) -> DataFrame:
    """Floored logs of units and price, and log(1 + units); the two transforms differ at zero."""
    return (
        df.withColumn("log_units", floor_log("units", floor))
        .withColumn("log_price", floor_log("aup", floor))
        .withColumn("log1p_units", F.log1p(F.col("units")))
    )


def substitute_groups(df: DataFrame, cols=None, name: str = "sub_group") -> DataFrame:
    """Group label: the attributes as text joined by '|', a null part written ``nan``."""
    return df.withColumn(name, join_key(cols or PRIMARY_GROUP))


def calendar_features(df: DataFrame, date_col: str = "week_ending") -> DataFrame:
    """Calendar month and quarter label (Q1-Q4) computed from the date."""
    return df.withColumn("month", F.month(date_col)).withColumn("quarter", quarter_label(date_col))


def analysis_subsets():
    """Named populations of the profile as (name, predicate) pairs; null comparisons are false."""
    has_cat = F.col("category").isNotNull()
    return [
        ("priced", has_cat & is_true(F.col("aup") > 0)),
        ("discounted", has_cat & is_true(F.col("tpr_discount") > 0)),
        ("distributed", has_cat & F.col("prc_acv").isNotNull()),
        ("packed", has_cat & F.col("pack_type").isNotNull()),
        ("selling", is_true((F.col("sales") > 0) & (F.col("units") > 0))),
    ]
