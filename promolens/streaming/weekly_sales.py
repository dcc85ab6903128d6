"""Weekly sales and units per category, kept up to date while panel rows stream in.

A Structured Streaming query over a landing folder of delivered rows (Parquet files
with the panel schema). Exact repeats of a row may lie in any file: Spark keeps the keys it
has seen as keyed state, so a batch looks up only its own keys. No event-time watermark is
involved, so a row for an old week, however late and in whatever file order it lands,
still counts; the state grows with the panel's keys and suits the RocksDB state store,
which holds it on disk.

Each micro-batch is reduced to one small delta per (week, category) and written
under its batch id; a batch that is retried after a failure overwrites its own
delta, so every delivered row counts exactly once. The offsets of processed files
and the state live in the checkpoint folder, so a restarted query continues where it
stopped. The current totals are the sums of all deltas, a table of weeks times categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEY = ["upc", "week_ending"]
GROUP = ["week_ending", "category"]


def weekly_category_delta(rows: DataFrame) -> DataFrame:
    """Totals per (week, category) of rows without repeats, so that rows per group are distinct SKUs."""
    return rows.groupBy(*GROUP).agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.count(F.lit(1)).cast("long").alias("n_skus")
    )


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table: all committed deltas summed per (week, category)."""
    deltas = spark.read.parquet(f"{table_dir}/_deltas")
    return deltas.groupBy(*GROUP).agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("n_skus").cast("long").alias("n_skus")
    )


def run_weekly_category_sales(
    spark: SparkSession, source_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str,
    files_per_batch: int = 10,
) -> DataFrame:
    """Process every available file under `source_dir` (a folder or a pattern) and return the current totals."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        weekly_category_delta(batch).write.mode("overwrite").parquet(f"{table_dir}/_deltas/batch={batch_id:012d}")

    query = (
        stream.select(*KEY, "category", "sales", "units").dropDuplicates(KEY)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(spark, table_dir)
