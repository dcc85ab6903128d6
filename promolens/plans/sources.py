"""Jobs that load, correct, audit and stream the delivered data, writing tables under the output root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.session import data_path
from promolens.sources import restatements as rs
from promolens.sources import shards as sh
from promolens.sources.incremental import incremental_load
from promolens.sources.output import output_path, source_tag
from promolens.sources.tables import POS_WEEK_SCHEMA, read_sales_rows, read_table, sales_panel
from promolens.streaming.weekly_sales import run_weekly_category_sales

PANEL_COLUMNS = [
    "upc", "week_ending", "category", "segment_tag", "brand", "item", "pack_type", "base_size", "sales", "units", "aup",
    "tpr_discount", "promo_flag", "prc_acv", "any_promo_prc_acv", "price_decr_only_prc_acv", "seasonality_index",
    "src_file", "load_ts",
]


def load_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean SKU-week panel written as a table (all delivered columns), plus the shard header report.

    Rows are de-duplicated by key (key-equal rows are exact copies), written sorted by
    SKU and week within files, and read back.
    """
    tag = source_tag(data_dir)
    header_report = sh.check_shard_headers(read_table(spark, data_dir, "src_shard"))
    header_report.write.mode("overwrite").parquet(output_path(spark, tag, "shard_header_report"))
    table = output_path(spark, tag, "sales_panel")
    sales_panel(spark, data_dir).sortWithinPartitions("upc", "week_ending").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select(*PANEL_COLUMNS)


def check_shard_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: whether its header equals the first shard's, and how many positions differ."""
    return sh.check_shard_headers(read_table(spark, data_dir, "src_shard"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, total and largest size in MB, rows and delivery span of the shards."""
    return sh.shard_manifest(read_table(spark, data_dir, "src_shard"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: rows before its covered period, how late, and its delivery lag."""
    return sh.late_arrival_report(read_sales_rows(spark, data_dir), read_table(spark, data_dir, "src_shard"))


def apply_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel with the latest correction of each SKU-week applied; orphan corrections quarantined.

    Writes the corrected panel and the quarantine table, then reads the panel back.
    """
    tag = source_tag(data_dir)
    corrections = read_table(spark, data_dir, "pos_restate")
    corrected, orphans = rs.apply_restatements(sales_panel(spark, data_dir), corrections)
    orphans.write.mode("overwrite").parquet(output_path(spark, tag, "restatement_quarantine"))
    table = output_path(spark, tag, "sales_panel_restated")
    corrected.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select(
        "upc", "week_ending", "units", "sales", "aup", "tpr_discount", "promo_flag", "restate_id"
    )


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction reason: count, orphans, superseded, applied and net change in units."""
    return rs.restatement_audit(sales_panel(spark, data_dir), read_table(spark, data_dir, "pos_restate"))


def incremental_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards applied once each in delivery order into a resumable panel table."""
    table_dir = output_path(spark, source_tag(data_dir), "incremental_panel")
    table = incremental_load(spark, read_sales_rows(spark, data_dir), read_table(spark, data_dir, "src_shard"), table_dir)
    return table.select("upc", "week_ending", "units", "sales", "src_file", "load_ts")


def stream_weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales, units and SKUs per category maintained by a streaming query over the delivered rows."""
    tag = source_tag(data_dir)
    table = run_weekly_category_sales(
        spark, f"{data_path(data_dir, 'pos_week')}*", POS_WEEK_SCHEMA, output_path(spark, tag, "weekly_category_totals"),
        output_path(spark, tag, "_checkpoints", "weekly_category_totals"),
    )
    return table.select("week_ending", "category", "sales", "units", F.col("n_skus").cast("long"))


# Reference SQL (DuckDB dialect) of the shard manifest; the tests compare the job with it.
SHARD_MANIFEST_SQL = """
SELECT COUNT(*) AS n_shards, SUM(n_bytes) / 1e6 AS total_mb, MAX(n_bytes) / 1e6 AS max_mb,
       SUM(n_rows) AS total_rows, MIN(delivered_at) AS first_delivery, MAX(delivered_at) AS last_delivery
FROM src_shard
"""
