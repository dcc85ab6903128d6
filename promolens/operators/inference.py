"""Significance tests over promotion events.

Counts and rank sums are Spark aggregates; the tail probability is computed on the
Spark driver from the aggregated numbers only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.distributions import normal_two_sided_p, sign_test_p
from promolens.operators.quantiles import exact_quantiles, global_running_sum


def sign_test(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Exact two-sided sign test of events where substitutes lost volume (zeros stay in n)."""
    row = events.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("peer_net_change") < 0).alias("k")).collect()[0]
    n, k = int(row["n"]), int(row["k"])
    share = k / n if n else None
    return spark.createDataFrame(
        [(n, k, share, sign_test_p(k, n))], "n long, k long, share_negative double, p_value double"
    )


def wilcoxon_test(spark: SparkSession, events: DataFrame, col: str = "cannibalization_rate") -> DataFrame:
    """Signed-rank test of the rates against zero by normal approximation (no continuity correction).

    Zeros are dropped; ties get mid-ranks. Rows are first reduced to one per distinct
    absolute value (count, positives, negatives); mid-ranks come from a running count
    over that table in value order.
    """
    rates = events.where(F.col(col).isNotNull())
    nonzero = rates.where(F.col(col) != 0)
    ties = nonzero.groupBy(F.abs(F.col(col)).alias("_a")).agg(
        F.count(F.lit(1)).cast("double").alias("_t"),
        F.count_if(F.col(col) > 0).cast("double").alias("_pos"),
        F.count_if(F.col(col) < 0).cast("double").alias("_neg"),
    )
    ranked = global_running_sum(ties, [F.asc("_a")], "_t", rank="_r", total="_cum")
    mid = F.col("_cum") - (F.col("_t") - 1) / 2.0
    row = ranked.agg(
        F.sum("_t").alias("n"),
        F.sum(F.col("_pos") * mid).alias("w_plus"),
        F.sum(F.col("_neg") * mid).alias("w_minus"),
        F.sum((F.col("_t") ** 3 - F.col("_t")) / 48.0).alias("tie"),
    ).collect()[0]
    med = exact_quantiles(rates, col, [0.5]).collect()
    median = med[0]["quantile"] if med else None
    n = int(row["n"] or 0)
    w_plus, w_minus = float(row["w_plus"] or 0.0), float(row["w_minus"] or 0.0)
    if n == 0:
        out = (0, None, None, None, None, None, median)
    else:
        stat = min(w_plus, w_minus)
        var = n * (n + 1.0) * (2.0 * n + 1.0) / 24.0 - float(row["tie"] or 0.0)
        z = (stat - n * (n + 1.0) / 4.0) / math.sqrt(var) if var > 0 else None
        out = (n, w_plus, w_minus, stat, z, normal_two_sided_p(z), median)
    schema = "n long, w_plus double, w_minus double, statistic double, z double, p_value double, median_rate double"
    return spark.createDataFrame([out], schema)


def stockout_sensitivity(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Event tests repeated without events whose peers may have been out of stock."""
    kept = events.where(F.col("peer_stockout_share") == 0)
    row = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("peer_stockout_share") == 0).alias("kept"),
        F.count_if((F.col("peer_stockout_share") == 0) & (F.col("peer_net_change") < 0)).alias("k"),
    ).collect()[0]
    n, n_kept, k = int(row["n"]), int(row["kept"]), int(row["k"])
    med = exact_quantiles(kept, "cannibalization_rate", [0.5]).collect() if n_kept else []
    median = med[0]["quantile"] if med else None
    out = (n_kept, n - n_kept, (n - n_kept) / n if n else None, median, sign_test_p(k, n_kept) if n_kept else None)
    return spark.createDataFrame(
        [out], "n_kept long, n_dropped long, share_dropped double, median_rate double, sign_p_value double"
    )
