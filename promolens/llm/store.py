"""Intermediate tables and ordered sums that the corpus operators share."""

from __future__ import annotations

from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import checkpoint_dir, stored

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where `stored_in_shares` put its tables.
MADE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored_in_shares(shares: list[DataFrame]) -> DataFrame:
    """`stored` for a table whose rows come in one or more shares, written one after the other.

    Spark removes what a share shuffled as soon as it is written, so the disk holds the
    shuffle files of one share at most.
    """
    spark = shares[0].sparkSession
    path, before = f"{checkpoint_dir(spark)}/table-{uuid4().hex}", spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for rows in shares:
            rows.write.mode("append").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(shares[0].schema).parquet(path)
    MADE[table] = path
    return table


def emptied(table: DataFrame) -> None:
    """Free the disk space of a table that `stored_in_shares` returned in this run and that nothing reads any more."""
    table.sparkSession.range(0).write.mode("overwrite").parquet(MADE.pop(table))


def small_side(table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """`table`, a stored one with few short columns, marked for broadcast if it has at most `max_rows` rows."""
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def running_sums(rows: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add to each row, per entry of `sums`, the total over all rows that sort before it.

    Rows are dealt into ranges by `order`; each range is summed on its own and starts
    from the totals of the ranges before it (one row per range, so they are broadcast),
    and no task sees more than its range. Rows
    that tie on `order` are summed in any order. Columns of `rows` must not start
    with an underscore.
    """
    values = {f"_{k}": v for k, v in sums.items()}
    ranged = stored(rows.withColumns(values).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(*(F.sum(v).alias(v) for v in values))
    starts = totals.select("_range", *(F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_start_{k}") for k in sums))
    summed = ranged.withColumns({k: F.coalesce(F.sum(f"_{k}").over(inside), F.lit(0)) for k in sums})
    joined = summed.join(F.broadcast(starts), "_range")
    return joined.select(*rows.columns, *((F.col(k) + F.col(f"_start_{k}")).alias(k) for k in sums))
