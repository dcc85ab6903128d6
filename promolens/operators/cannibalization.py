"""Cannibalization: group-week panel, per-promotion events, summaries and roll-ups.

A promotion event is a strong pure price promotion of one SKU in a multi-SKU
substitute group. Its peers are the unpromoted SKUs of the group in that week;
their summed lift says whether the promotion took volume from substitutes
(positive rate) or lifted them too (halo, negative rate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import is_true, join_key, safe_div
from promolens.operators.features import HIERARCHIES
from promolens.operators.quantiles import wide_quantiles

MIN_LIFT_PCT = 0.10


def group_week_panel(rows: DataFrame, group: str = "sub_group", time: str = "week_ending") -> DataFrame:
    """Units, baseline and promotion intensity per group and week, with the group lift.

    `rows` are model-frame rows of multi-SKU groups. The promoted SKU is part of the
    group totals, so a positive slope of lift on intensity does not show halo.
    """
    return (
        rows.groupBy(group, time)
        .agg(
            F.sum("units").alias("group_units"),
            F.coalesce(F.sum("baseline_units"), F.lit(0.0)).alias("group_baseline"),
            F.avg(F.col("pure_price_promo").cast("double")).alias("promo_intensity"),
        )
        .withColumn("group_lift_pct", safe_div(F.col("group_units") - F.col("group_baseline"), "group_baseline"))
    )


def peer_changes(rows: DataFrame, group: str = "sub_group", time: str = "week_ending") -> DataFrame:
    """Per group and week: number of unpromoted peers, their summed lift and stockout share."""
    peers = rows.where(F.col("pure_price_promo") == 0)
    return peers.groupBy(group, time).agg(
        F.count(F.lit(1)).alias("n_peers"),
        F.count("lift_units").alias("n_scored_peers"),
        F.coalesce(F.sum("lift_units"), F.lit(0.0)).alias("peer_net_change"),
        F.avg(is_true(F.col("possible_stockout_flag")).cast("double")).alias("peer_stockout_share"),
    )


def cannibalization_events(
    rows: DataFrame, min_lift_pct: float = MIN_LIFT_PCT, group: str = "sub_group", time: str = "week_ending"
) -> DataFrame:
    """One row per focal promotion with at least one peer.

    Focal rows: pure price promotion with lift_pct >= `min_lift_pct`. Peers are
    aggregated per group and week first and joined on (group, week); since a focal
    row is promoted it is never its own peer. Every promoted SKU of a group-week is
    charged the whole peer change.
    """
    focal = rows.where((F.col("pure_price_promo") == 1) & is_true(F.col("lift_pct") >= min_lift_pct))
    focal = focal.select("upc", "item", "brand", "segment", time, group, F.col("lift_units").alias("own_lift"))
    events = focal.join(peer_changes(rows, group, time), [group, time], "inner")
    rate = safe_div(-F.col("peer_net_change"), "own_lift") + F.lit(0.0)
    return events.select(
        "upc", "item", "brand", "segment", time, group, "own_lift", "peer_net_change",
        rate.alias("cannibalization_rate"), "peer_stockout_share", "n_peers", "n_scored_peers",
    )


def peer_lift_comparison(rows: DataFrame, group: str = "sub_group", entity: str = "upc", time: str = "week_ending") -> DataFrame:
    """Per SKU: its mean lift while a substitute is on price promotion against its other weeks.

    Only weeks in which the SKU itself is not promoted count, so a promoted row of its group
    is always another SKU's. SKUs without weeks of both kinds are left out.
    """
    weeks = rows.groupBy(group, time).agg((F.max("pure_price_promo") == 1).alias("_promo"))
    own = rows.where((F.col("pure_price_promo") == 0) & F.col("lift_pct").isNotNull()).select(entity, group, time, "lift_pct")
    promo = F.col("_promo")
    means = own.join(weeks, [group, time]).groupBy(entity).agg(
        F.count_if(promo).alias("n_promo_weeks"),
        F.count_if(~promo).alias("n_other_weeks"),
        F.avg(F.when(promo, F.col("lift_pct"))).alias("mean_lift_promo"),
        F.avg(F.when(~promo, F.col("lift_pct"))).alias("mean_lift_other"),
    )
    both = means.where("n_promo_weeks > 0 and n_other_weeks > 0")
    return both.withColumn("difference", F.col("mean_lift_promo") - F.col("mean_lift_other"))


def promo_revenue_effect(rows: DataFrame, events: DataFrame, group: str = "sub_group", time: str = "week_ending") -> DataFrame:
    """Per substitute group: dollars in its promotion weeks beyond what it would take at regular price and volume.

    `rows` have `usual_units`, the baseline without a discount. A promotion week is one with
    an event of the group. A row counts once, however many SKUs of its group are promoted;
    rows without a price or baseline add nothing.
    """
    expected = F.col("no_promo_unit_price") * F.col("usual_units")
    during = rows.join(events.select(group, time).distinct(), [group, time], "left_semi")
    changes = during.select(group, time, expected.alias("expected"), (F.col("sales") - expected).alias("change"), (F.col("pure_price_promo") == 1).alias("own"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    weekly = changes.groupBy(group, time).agg(
        total(F.when(F.col("own"), F.col("change"))).alias("own_change"), total(F.when(~F.col("own"), F.col("change"))).alias("peer_change"), total(F.col("expected")).alias("expected_revenue")
    )
    sums = weekly.groupBy(group).agg(F.count("*").alias("n_weeks"), *(F.sum(c).alias(c) for c in ("own_change", "peer_change", "expected_revenue")))
    net = F.col("own_change") + F.col("peer_change")
    return sums.select(group, "n_weeks", "own_change", "peer_change", net.alias("net_change"), "expected_revenue", safe_div(net, "expected_revenue").alias("net_pct"))


def compare_events(corrected: DataFrame, original: DataFrame) -> DataFrame:
    """Events of two runs of the study side by side, one row per SKU-week that is an event in either."""
    key = ["upc", "week_ending"]
    before = original.select(
        *key, F.col("sub_group").alias("_group"), F.col("own_lift").alias("original_own_lift"),
        F.col("peer_net_change").alias("original_peer_net_change"), F.col("cannibalization_rate").alias("original_rate"),
    )
    return corrected.join(before, key, "full").select(
        *key, F.coalesce("sub_group", "_group").alias("sub_group"), "own_lift", "peer_net_change", "cannibalization_rate",
        "peer_stockout_share", "original_own_lift", "original_peer_net_change", "original_rate",
    )


EVENT_COLUMNS = [
    "upc", "item", "brand", "segment", "week_ending", "sub_group", "own_lift", "peer_net_change",
    "cannibalization_rate", "peer_stockout_share",
]


def cannibalization_summary(events: DataFrame) -> DataFrame:
    """One row: rate distribution, halo/partial/full shares, totals and aggregate rate."""
    rate = F.col("cannibalization_rate")
    n = F.count(F.lit(1))
    core = events.agg(
        n.alias("n_events"),
        safe_div(F.count_if(rate < 0), n).alias("pct_halo"),
        safe_div(F.count_if((rate >= 0) & (rate <= 1)), n).alias("pct_partial_cannibalization"),
        safe_div(F.count_if(rate >= 1), n).alias("pct_full_or_over_cannibalization"),
        safe_div(F.count_if(F.col("peer_stockout_share") > 0), n).alias("pct_events_with_stockout_risk_peer"),
        F.coalesce(F.sum("own_lift"), F.lit(0.0)).alias("total_own_lift"),
        F.coalesce(F.sum("peer_net_change"), F.lit(0.0)).alias("total_peer_net_change"),
        F.lit(0).alias("_k"),
    )
    quant = wide_quantiles(events, "cannibalization_rate", [0.5, 0.25, 0.75], names=["median_rate", "iqr_low", "iqr_high"])
    quant = quant.withColumn("_k", F.lit(0))
    out = core.join(quant, "_k", "left")
    return out.select(
        F.col("n_events").cast("long"), "median_rate", "iqr_low", "iqr_high", "pct_halo",
        "pct_partial_cannibalization", "pct_full_or_over_cannibalization", "pct_events_with_stockout_risk_peer",
        "total_own_lift", "total_peer_net_change",
        (safe_div(-F.col("total_peer_net_change"), "total_own_lift") + F.lit(0.0)).alias("aggregate_cannibalization_rate"),
        (F.col("total_own_lift") + F.col("total_peer_net_change")).alias("net_group_lift"),
    )


def cannibalization_rollup(events: DataFrame, by) -> DataFrame:
    """Per group of `by`: events, median rate, lift totals and the aggregate rate (ratio of sums)."""
    by = list(by)
    sums = events.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n_events"),
        F.sum("own_lift").alias("total_own_lift"),
        F.sum("peer_net_change").alias("total_peer_net_change"),
    )
    med = wide_quantiles(events, "cannibalization_rate", [0.5], by=by, names=["median_rate"])
    out = sums.join(med, [sums[c].eqNullSafe(med[c]) for c in by], "left").select(
        *[sums[c] for c in by], "n_events", "median_rate", "total_own_lift", "total_peer_net_change"
    )
    return out.withColumn(
        "aggregate_cannibalization_rate", safe_div(-F.col("total_peer_net_change"), "total_own_lift") + F.lit(0.0)
    )


def lift_by_promo(scored: DataFrame) -> DataFrame:
    """Mean lift against baseline in pure-promotion weeks and in other weeks."""
    return scored.groupBy("pure_price_promo").agg(
        F.avg("lift_pct").alias("mean_lift_pct"), F.count("lift_pct").cast("long").alias("n_rows")
    )


def hierarchy_coverage(frame: DataFrame, hierarchies=None, entity: str = "upc") -> DataFrame:
    """Groups, multi-SKU groups and their row coverage for several ways of grouping SKUs.

    One scan: each row is expanded to one (hierarchy, key) pair per hierarchy, reduced
    per (hierarchy, key, SKU) by partial aggregation, then per (hierarchy, key).
    """
    hierarchies = hierarchies or HIERARCHIES
    pairs = F.array(*[F.struct(F.lit(name).alias("h"), join_key(cols).alias("k")) for name, cols in hierarchies.items()])
    exploded = frame.select(entity, F.explode(pairs).alias("p")).select(F.col("p.h").alias("hierarchy"), F.col("p.k").alias("key"), entity)
    per_sku = exploded.groupBy("hierarchy", "key", entity).agg(F.count(F.lit(1)).alias("_rows"))
    per_group = per_sku.groupBy("hierarchy", "key").agg(F.count(F.lit(1)).alias("_skus"), F.sum("_rows").alias("_rows"))
    out = per_group.groupBy("hierarchy").agg(
        F.count(F.lit(1)).cast("long").alias("n_groups"),
        F.count_if(F.col("_skus") >= 2).cast("long").alias("n_multi_sku_groups"),
        (F.sum(F.when(F.col("_skus") >= 2, F.col("_rows")).otherwise(0)) / F.sum("_rows")).alias("row_coverage"),
    )
    return out
