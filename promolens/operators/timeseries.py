"""Per-SKU series features (stockout screen) and leave-one-out weekly features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import is_true, safe_div
from promolens.operators.joins import join_bounded


def stockout_screen(
    frame: DataFrame,
    n: int = 4,
    min_periods: int = 2,
    drop: float = -0.5,
    rebound: float = 0.5,
    entity: str = "upc",
    time: str = "week_ending",
) -> DataFrame:
    """Flag weeks with a sharp drop against the previous rows and a rebound after.

    Positions are rows of the SKU in date order (gaps are not filled). Both features
    share one window sort per SKU; with the panel partitioned by SKU there is no shuffle.
    """
    w = Window.partitionBy(entity).orderBy(time)
    trailing = w.rowsBetween(-n, -1)
    trailing_avg = F.when(F.count("units").over(trailing) >= min_periods, F.avg("units").over(trailing))
    nxt = F.lead("units").over(w)
    return (
        frame.withColumn("trailing_avg", trailing_avg)
        .withColumn("pct_vs_trailing_avg", safe_div(F.col("units") - F.col("trailing_avg"), "trailing_avg"))
        .withColumn("rebound_pct", (nxt - F.col("units")) / F.greatest(F.col("units"), F.lit(1e-6)))
        .withColumn(
            "possible_stockout_flag",
            is_true(
                (F.col("pct_vs_trailing_avg") <= drop)
                & (F.col("pure_price_promo") == 0)
                & (F.col("rebound_pct") >= rebound)
            ),
        )
    )


def leave_one_out(df: DataFrame, value: str, by: str, out: str, cast: str = "double") -> DataFrame:
    """`value` summed over all rows sharing `by`, minus the row's own value.

    The per-`by` totals are aggregated (map-side partial sums) and joined back; the
    table of weeks is small and broadcast after a size check.
    """
    totals = df.groupBy(by).agg(F.sum(value).alias("_total"))
    joined = join_bounded(df, totals, by, "left")
    return joined.withColumn(out, (F.col("_total") - F.col(value)).cast(cast)).drop("_total")


def promo_episodes(scored: DataFrame, entity: str = "upc", time: str = "week_ending") -> DataFrame:
    """Episodes: the longest runs of promoted weeks of one SKU, each week 7 days after the one before.

    Within a run, the date minus 7 days for each promoted row before it stays the same, so
    it names the run. With the rows partitioned by SKU there is no shuffle. Lift counts the
    weeks that have a baseline, and is null if none has.
    """
    promoted = scored.where(F.col("pure_price_promo") == 1)
    place = F.row_number().over(Window.partitionBy(entity).orderBy(time))
    runs = promoted.withColumn("_run", F.date_sub(F.col(time), place * 7))
    return runs.groupBy(entity, "_run").agg(
        F.min(time).alias("start_week"),
        F.count("*").alias("n_weeks"),
        F.avg("tpr_discount").alias("avg_discount"),
        F.sum("lift_units").alias("lift_units"),
        safe_div(F.sum("lift_units"), F.sum(F.when(F.col("lift_units").isNotNull(), F.col("baseline_units")))).alias("lift_pct"),
    ).drop("_run")
