"""Exact quantiles and global ranks without moving a whole group into one task.

`exact_quantiles` counts each distinct value per group, adds the counts up over a range
partitioning and reads off the values at the wanted ranks: one method for every size.
`global_rank` numbers rows in a total order in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import lerp
from promolens.session import keep


def exact_quantiles(df: DataFrame, value, probs, by=()) -> DataFrame:
    """Quantiles of `value` per group with linear interpolation between order statistics.

    Returns one row per (group, prob): the group columns, `prob` and `quantile`. Null
    and NaN values are ignored; a null group is a group; one with no value has no row.
    """
    g = [f"_g{i}" for i in range(len(by))]
    val = F.col(value) if isinstance(value, str) else value
    base = df.select(*(F.col(c).alias(k) for c, k in zip(by, g)), val.cast("double").alias("_v"))
    counts = base.where(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*g, "_v").agg(F.count("*").alias("_c"))
    summed = global_running_sum(counts, [F.col(c) for c in [*g, "_v"]], "_c", rank="_row", total="_end")
    sizes = summed.groupBy(*g).agg(F.min(F.col("_end") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
    sizes = sizes.select(*(F.col(c).alias(f"{c}s") for c in g), "_start", "_n")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"{c}s")) for c in g), F.lit(True))
    if not g:
        ranked = summed.withColumns({"_start": F.lit(0.0), "_n": F.lit(sizes.first()["_n"]).cast("long")})
    else:
        ranked = summed.join(sizes, same)
    ranked = ranked.withColumns({"_first": F.col("_end") - F.col("_c") - F.col("_start"), "_last": F.col("_end") - F.col("_start") - 1})

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_first")) & (rank <= F.col("_last"))

    def low(prob: Column) -> Column:
        return F.floor((F.col("_n") - 1) * prob)

    def high(prob: Column) -> Column:
        return F.least(low(prob) + 1, F.col("_n") - 1)

    wanted = F.filter(F.array(*(F.lit(float(p)) for p in probs)), lambda p: holds(low(p)) | holds(high(p)))
    near = ranked.select(*g, "_v", "_n", "_first", "_last", F.explode(wanted).alias("prob"))
    prob = F.col("prob")
    ends = near.groupBy(*g, "prob", "_n").agg(F.max(F.when(holds(low(prob)), F.col("_v"))).alias("_low"), F.max(F.when(holds(high(prob)), F.col("_v"))).alias("_high"))
    part = (F.col("_n") - 1) * prob - low(prob)
    return ends.select(*(F.col(k).alias(c) for c, k in zip(by, g)), "prob", lerp(F.col("_low"), F.col("_high"), part).alias("quantile"))


def exact_quantile_values(df: DataFrame, value, probs) -> dict:
    """Ungrouped exact quantiles as {prob: value}; None where there is no value."""
    found = {r["prob"]: r["quantile"] for r in exact_quantiles(df, value, probs).collect()}
    return {float(p): found.get(float(p)) for p in probs}


def exact_median(df: DataFrame, value: Column, near: float | None = None, bins: int = 4096) -> float | None:
    """Exact median of `value`; see `exact_quantile`."""
    return exact_quantile(df, value, 0.5, near, bins)


def exact_quantile(df: DataFrame, value: Column, prob: float, near: float | None = None, bins: int = 4096) -> float | None:
    """Exact quantile of `value`, in passes that each send at most `bins` + 2 counts to the Spark driver.

    A pass counts the values in equal ranges and notes the least and greatest of each;
    the next one splits the range that holds the wanted rank. Between two ranks it is
    interpolated. `near`, a positive guess, saves passes but never changes the result. Null
    and NaN are ignored; None if nothing is left.
    """
    values = df.select(value.cast("double").alias("v")).where("v is not null and not isnan(v)")
    low, high = (near * 0.95, near * 1.05) if near else (0.0, 0.0)
    while True:
        place = F.floor((F.col("v") - low) / (high - low) * bins) if high > low else F.lit(0)
        place = F.when(F.col("v") < low, -1).when(F.col("v") > high, bins + 1).otherwise(place) if high > low else place
        ranges = values.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min("v"), F.max("v")).orderBy("place").collect()
        total = sum(r.n for r in ranges)
        if not total:
            return None
        wanted = (total - 1) * prob
        lower = int(wanted)
        found, before = [], 0
        for _, n, least, most in ranges:
            for rank in (lower - before, min(lower + 1, total - 1) - before):
                if 0 <= rank < n:
                    found.append(least if rank == 0 else most if rank == n - 1 or least == most else None)
                    low, high = (least, most) if found[-1] is None else (low, high)
            before += n
        if None not in found:
            return found[0] * (1 - (wanted - lower)) + found[1] * (wanted - lower)


def wide_quantiles(df: DataFrame, value, probs, by=(), names=None) -> DataFrame:
    """`exact_quantiles` pivoted to one row per group with one column per prob."""
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    long = exact_quantiles(df, value, probs, by)
    cols = [F.max(F.when(F.col("prob") == float(p), F.col("quantile"))).alias(n) for p, n in zip(probs, names)]
    if by:
        return long.groupBy(*by).agg(*cols)
    return long.agg(*cols)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row number 1..n in the total order `order` (which should be unique).

    Rows are range-partitioned on the order, sorted within partitions and numbered
    locally; each partition's offset is the row count of the partitions before it,
    a table with one row per partition.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = keep(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, count in sizes:
        offsets.extend([F.lit(pid), F.lit(total)])
        total += count
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, (offset + local + 1).cast("long")).drop("_pid", "_mid")


def global_running_sum(df: DataFrame, order: list[Column], value: str, rank: str = "rank", total: str = "running") -> DataFrame:
    """`global_rank` plus the running sum of `value` over ranks up to each row.

    The running sum is computed within each range partition and offset by the sums of
    the partitions before it.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = keep(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = sorted(
        (r["_pid"], r["n"], r["s"] or 0.0)
        for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")).collect()
    )
    n_map, s_map, n_acc, s_acc = [], [], 0, 0.0
    for pid, n, s in sizes:
        n_map.extend([F.lit(pid), F.lit(n_acc)])
        s_map.extend([F.lit(pid), F.lit(s_acc)])
        n_acc += n
        s_acc += s
    n_off = F.element_at(F.create_map(*n_map), F.col("_pid")) if n_map else F.lit(0)
    s_off = F.element_at(F.create_map(*s_map), F.col("_pid")) if s_map else F.lit(0.0)
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.withColumn(rank, (n_off + local + 1).cast("long"))
        .withColumn(total, s_off + F.sum(value).over(w))
        .drop("_pid", "_mid")
    )
