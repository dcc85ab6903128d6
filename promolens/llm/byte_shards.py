"""Contiguous shards of near equal size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.store import running_sums, stored


def balanced_shards(rows: DataFrame, order: list[str], size: str, n_shards: int) -> DataFrame:
    """Add `shard` (0 to n_shards - 1) and `slot` (position in its shard, from 0) to each row.

    Rows keep the order given by `order`. The sums of `size` over all earlier rows come
    from the totals of ranges; a row goes to the shard in which its middle lies when the
    whole is cut at equal targets, so a shard misses its target by less than one row.
    A null size counts as 0; an empty table stays empty. Rows that tie on `order` are
    exchangeable. `rows` has no columns named before, place, shard or slot.
    """
    value = F.coalesce(F.col(size).cast("long"), F.lit(0))
    summed = stored(running_sums(rows, order, {"before": value, "place": F.lit(1).cast("long")}))
    total = summed.agg(F.max(F.col("before") + value)).first()[0] or 1
    middle = (2 * F.col("before") + value).cast("decimal(38,0)")
    shard = F.least(F.floor(middle * n_shards / (2 * total)), F.lit(n_shards - 1)).cast("int")
    cut = summed.withColumn("shard", shard)
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(firsts, "shard").select(*rows.columns, "shard", (F.col("place") - F.col("first")).alias("slot"))
