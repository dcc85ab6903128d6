"""The model frame: scoped panel rows of SKUs with enough history, and group eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.operators.joins import join_bounded

MIN_WEEKS = 20
MIN_SKUS = 2


def eligible_skus(scoped: DataFrame, min_weeks: int = MIN_WEEKS, entity: str = "upc", time: str = "week_ending") -> DataFrame:
    """SKUs seen in at least `min_weeks` distinct weeks (zero-sales weeks count), with the count."""
    return (
        scoped.groupBy(entity)
        .agg(F.count_distinct(time).alias("n_weeks"))
        .where(F.col("n_weeks") >= min_weeks)
    )


def with_weeks(scoped: DataFrame, entity: str = "upc") -> DataFrame:
    """Scoped rows with `n_weeks`, the number of weeks in which their SKU was seen.

    The panel holds one row per SKU and week and is already partitioned by SKU, so a
    count over a per-SKU window equals the distinct-week count and needs no shuffle.
    """
    return scoped.withColumn("n_weeks", F.count(F.lit(1)).over(Window.partitionBy(entity)))


def eligible_rows(counted: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Rows of eligible SKUs among those that `with_weeks` counted."""
    return counted.where(F.col("n_weeks") >= min_weeks).drop("n_weeks")


def with_eligibility(scoped: DataFrame, min_weeks: int = MIN_WEEKS, entity: str = "upc") -> DataFrame:
    """The model frame: scoped rows of eligible SKUs."""
    return eligible_rows(with_weeks(scoped, entity), min_weeks)


def multi_sku_groups(frame: DataFrame, min_skus: int = MIN_SKUS, group: str = "sub_group", entity: str = "upc") -> DataFrame:
    """Groups holding at least `min_skus` distinct SKUs over the whole period, with sizes.

    Rows are first reduced to one per (group, SKU) by partial aggregation, so a hot
    group never moves its rows to one task.
    """
    per_sku = frame.groupBy(group, entity).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_sku.groupBy(group)
        .agg(F.count(F.lit(1)).alias("n_skus"), F.sum("_rows").cast("long").alias("n_rows"))
        .where(F.col("n_skus") >= min_skus)
    )


def in_multi_sku_groups(frame: DataFrame, min_skus: int = MIN_SKUS, group: str = "sub_group") -> DataFrame:
    """Rows of multi-SKU groups (semi join against the group table)."""
    groups = multi_sku_groups(frame, min_skus, group).select(group)
    return join_bounded(frame, groups, group, "left_semi")
