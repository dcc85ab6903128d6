"""Resumable incremental load of delivered shards into the panel table.

Shards are applied in delivery order (delivered_at, then file name). A step writes
the rows it inserts into its own folder under the table, then appends the names of
its shards, with the step number, to the `_applied` log; that append is the commit.
A restart reads the log, ignores folders of uncommitted steps (rewriting them when
the step is redone) and applies only shards not in the log. A row whose key is
already in the table adds nothing, so the final table equals a full de-duplicated
load whatever the stop and restart points, and each row records the shard that
first delivered it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.session import keep

KEY = ["upc", "week_ending"]


def _fs(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _exists(spark: SparkSession, path: str) -> bool:
    jvm, conf = _fs(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def applied_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = f"{table_dir}/_applied"
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path)


def committed_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of committed steps only."""
    log = applied_log(spark, table_dir)
    if log is None:
        return None
    steps = sorted({r["step"] for r in log.select("step").distinct().collect()})
    if not steps:
        return None
    paths = [f"{table_dir}/step={s:06d}" for s in steps]
    return spark.read.parquet(*paths)


def first_delivery(rows: DataFrame) -> DataFrame:
    """One row per key: the copy from the earliest shard (least load_ts, then src_file)."""
    order = F.struct(F.col("load_ts"), F.col("src_file"))
    cols = [c for c in rows.columns if c not in KEY]
    return rows.groupBy(*KEY).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r")).select(
        *KEY, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def incremental_load(
    spark: SparkSession, rows: DataFrame, shards: DataFrame, table_dir: str, shards_per_step: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Apply pending shards in delivery order; returns the committed table.

    `shards_per_step` bounds a step (all pending shards by default); `max_steps`
    stops early, as a stopped run would. Both only change when work is done, never
    the final table.
    """
    log = applied_log(spark, table_dir)
    done_files = set()
    next_step = 1
    if log is not None:
        done = log.select("file_name", "step").collect()
        done_files = {r["file_name"] for r in done}
        next_step = max((r["step"] for r in done), default=0) + 1
    # The shard manifest is small: one row per delivered file.
    pending = [
        r["file_name"]
        for r in shards.select("file_name", "delivered_at").orderBy("delivered_at", "file_name").collect()
        if r["file_name"] not in done_files
    ]
    size = shards_per_step or max(len(pending), 1)
    steps_run = 0
    while pending and (max_steps is None or steps_run < max_steps):
        batch, pending = pending[:size], pending[size:]
        new = first_delivery(rows.where(F.col("src_file").isin(batch)))
        current = committed_table(spark, table_dir)
        if current is not None:
            new = new.join(current.select(*KEY), KEY, "left_anti")
        step_dir = f"{table_dir}/step={next_step:06d}"
        new.write.mode("overwrite").parquet(step_dir)
        entries = spark.createDataFrame([(f, next_step) for f in batch], "file_name string, step int")
        entries.coalesce(1).write.mode("append").parquet(f"{table_dir}/_applied")
        next_step += 1
        steps_run += 1
    table = committed_table(spark, table_dir)
    if table is None:
        return rows.limit(0)
    return table


__all__ = ["incremental_load", "first_delivery", "Window", "keep"]
