"""Delivered export shards: header consistency, manifest and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import join_bounded


def check_shard_headers(shards: DataFrame) -> DataFrame:
    """Whether each shard's column list equals the reference shard's (smallest file name), in order.

    The reference header is one row, broadcast; `n_misplaced` counts positions that
    differ, positions beyond the shorter list included.
    """
    ref = shards.orderBy(F.col("file_name").asc()).limit(1).select(F.col("header").alias("_ref"))
    joined = shards.withColumn("_k", F.lit(0)).join(F.broadcast(ref.withColumn("_k", F.lit(0))), "_k")
    size = F.greatest(F.size("header"), F.size("_ref"))
    positions = F.sequence(F.lit(1), F.greatest(size, F.lit(1)))
    differs = F.filter(
        positions,
        lambda i: (i <= size)
        & ~F.coalesce(F.try_element_at(F.col("header"), i).eqNullSafe(F.try_element_at(F.col("_ref"), i)), F.lit(False)),
    )
    n_mis = F.when(size == 0, F.lit(0)).otherwise(F.size(differs))
    return joined.select(
        "file_name",
        (F.col("header") == F.col("_ref")).alias("matches"),
        n_mis.cast("long").alias("n_misplaced"),
    ).withColumn("matches", F.coalesce(F.col("matches"), F.lit(False)))


def shard_manifest(shards: DataFrame) -> DataFrame:
    return shards.agg(
        F.count(F.lit(1)).cast("long").alias("n_shards"),
        (F.sum("n_bytes") / 1e6).alias("total_mb"),
        (F.max("n_bytes") / 1e6).alias("max_mb"),
        F.sum("n_rows").cast("long").alias("total_rows"),
        F.min("delivered_at").alias("first_delivery"),
        F.max("delivered_at").alias("last_delivery"),
    )


def late_arrival_report(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard: rows, rows for weeks before its period, how late they came, and the delivery lag.

    Rows are reduced per shard first (partial aggregation), then joined to the small
    shard table.
    """
    per_shard = join_bounded(rows.select("src_file", "week_ending"),
                             shards.select(F.col("file_name").alias("src_file"), "first_week", "delivered_at"),
                             "src_file", "inner")
    late = F.col("week_ending") < F.col("first_week")
    agg = per_shard.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        F.count_if(late).cast("long").alias("_late"),
        F.max(F.when(late, F.datediff(F.to_date("delivered_at"), F.col("week_ending")))).cast("long").alias("max_days_late"),
    )
    out = shards.select("file_name", "delivered_at", "last_week").join(agg, F.col("file_name") == F.col("src_file"), "left")
    return out.select(
        "file_name",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("_late", F.lit(0)).cast("long").alias("n_late"),
        "max_days_late",
        F.datediff(F.to_date("delivered_at"), F.col("last_week")).cast("long").alias("delivery_lag_days"),
    )
