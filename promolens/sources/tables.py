"""Declared schemas and readers of the delivered tables, and the clean SKU-week panel.

Tables are read with a declared schema, so a scan never infers types and column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from promolens.functions.columns import nan_to_null
from promolens.session import data_path

HOLIDAY_FLAGS = [
    "Holiday_New_Year_s_Day",
    "Holiday_Valentine_s_Day",
    "Holiday_Easter",
    "Holiday_Memorial_Day",
    "Holiday_4th_of_July",
    "Holiday_Labor_Day",
    "Holiday_Thanksgiving_Day",
    "Holiday_Christmas_Day",
]


def _fields(spec):
    return [StructField(name, dtype, True) for name, dtype in spec]


S, D, I, B = StringType(), DoubleType(), IntegerType(), BooleanType()

POS_WEEK_SCHEMA = StructType(
    _fields(
        [
            ("upc", S), ("week_ending", DateType()), ("year", I), ("month", I), ("week_of_year", I),
            ("markets", S), ("l1", S), ("l2", S), ("retailers_div_req", S), ("category", S),
            ("segment_tag", S), ("segment_alias", S), ("item", S), ("brand", S), ("flavor", S),
            ("pack_type", S), ("package_material_substance", S), ("package_general_shape", S),
            ("base_size", D), ("outer_pack_size", D), ("sales", D), ("units", D), ("eq", D), ("aup", D),
            ("median_baseprice", D), ("avg_eq_price", D), ("tpr_discount", D), ("no_promo_unit_price", D),
            ("any_promo_unit_price", D), ("feat_n_disp_unit_price", D), ("acv", D), ("prc_acv", D),
            ("tdp", D), ("avg_of_items", D), ("promo_flag", I), ("any_promo_prc_acv", D),
            ("no_promo_prc_acv", D), ("disp_wo_feat_prc_acv", D), ("feat_wo_disp_prc_acv", D),
            ("feat_n_disp_prc_acv", D), ("price_decr_only_prc_acv", D), ("seasonality_index", D),
            ("seasonality_peak_flag", B), ("seasonality_rolling_peak_flag", B), ("Holiday", S),
            ("Holiday_clubbed", B),
        ]
        + [(h, B) for h in HOLIDAY_FLAGS]
        + [("src_file", S), ("load_ts", TimestampNTZType())]
    )
)

SRC_SHARD_SCHEMA = StructType(
    _fields(
        [
            ("file_name", S), ("delivered_at", TimestampNTZType()), ("n_bytes", LongType()),
            ("n_rows", LongType()), ("first_week", DateType()), ("last_week", DateType()),
            ("header", ArrayType(S, True)),
        ]
    )
)

POS_RESTATE_SCHEMA = StructType(
    _fields(
        [
            ("restate_id", LongType()), ("upc", S), ("week_ending", DateType()),
            ("restated_at", TimestampNTZType()), ("units", D), ("sales", D), ("aup", D),
            ("tpr_discount", D), ("promo_flag", I), ("reason", S),
        ]
    )
)

SEGMENT_MAP_SCHEMA = StructType(_fields([("segment_tag", S), ("segment", S), ("segment_name", S)]))

SCHEMAS = {
    "pos_week": POS_WEEK_SCHEMA,
    "src_shard": SRC_SHARD_SCHEMA,
    "pos_restate": POS_RESTATE_SCHEMA,
    "segment_map": SEGMENT_MAP_SCHEMA,
}

DELIVERY_COLUMNS = ["src_file", "load_ts"]
PANEL_KEY = ["upc", "week_ending"]
PARTITION_ROWS = 250_000
DOUBLE_COLUMNS = [f.name for f in POS_WEEK_SCHEMA.fields if isinstance(f.dataType, DoubleType)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(data_path(data_dir, name))


def read_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """`pos_week` as delivered, repeats included; NaN measures become null."""
    df = read_table(spark, data_dir, "pos_week")
    return df.select([nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in df.columns])


def dedupe_panel(rows: DataFrame, partitions: int = 0) -> DataFrame:
    """One row per (upc, week_ending).

    Rows equal in the key are exact copies, so the key alone decides. The rows are
    hash-partitioned by `upc` first: the de-duplication, every per-SKU window and
    aggregate downstream, and joins back to per-SKU tables then reuse this one
    shuffle. A SKU holds at most one row per week, so the partitioning cannot skew.
    A repeat follows its first copy in the SKU's rows by week, an order that later windows
    reuse too. `partitions` fixes the number of partitions; without it, Spark chooses.
    """
    dealt = rows.repartition(partitions, "upc") if partitions else rows.repartition("upc")
    weeks = Window.partitionBy("upc").orderBy("week_ending")
    first = (F.row_number().over(weeks) == 1) | ~F.lag("week_ending").over(weeks).eqNullSafe(F.col("week_ending"))
    return dealt.withColumn("_first", first).where("_first").drop("_first")


def sales_panel(spark: SparkSession, data_dir: str, scope: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The clean SKU-week panel: delivered rows without exact repeats.

    `scope` selects rows or columns. Repeats are full copies, so it applies before the
    shuffle that removes them, and its filters reach the scan. The number of partitions
    grows with the table, so that a task's memory does not; counting reads file footers alone.
    """
    rows = read_sales_rows(spark, data_dir)
    partitions = max(spark.sparkContext.defaultParallelism, read_table(spark, data_dir, "pos_week").count() // PARTITION_ROWS)
    return dedupe_panel(scope(rows) if scope else rows, partitions)


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_map")
