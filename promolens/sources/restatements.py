"""Later corrections of sales rows: winner per SKU-week, upsert into the panel, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.operators.joins import join_bounded

CORRECTED = ["units", "sales", "aup", "tpr_discount", "promo_flag"]
KEY = ["upc", "week_ending"]


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """The latest correction per SKU-week (greatest restated_at, then greatest restate_id).

    A `max_by` aggregate, so each key is reduced map-side.
    """
    order = F.struct(F.col("restated_at"), F.col("restate_id"))
    payload = F.struct(*[F.col(c) for c in ["restate_id"] + CORRECTED])
    return corrections.groupBy(*KEY).agg(F.max_by(payload, order).alias("_w")).select(
        *KEY, *[F.col(f"_w.{c}").alias(c) for c in ["restate_id"] + CORRECTED]
    )


def apply_restatements(panel: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corrected panel, quarantined corrections).

    Panel rows with a winning correction take its values, nulls included, and its
    `restate_id`; other rows keep theirs with a null id. Corrections whose key has
    no panel row are returned separately. Applying the same corrections again gives
    the same rows.
    """
    winners = winning_corrections(corrections).select(
        *KEY, F.col("restate_id").alias("_rid"), *[F.col(c).alias(f"_c_{c}") for c in CORRECTED]
    )
    base = panel.drop("restate_id") if "restate_id" in panel.columns else panel
    joined = join_bounded(base, winners, KEY, "left")
    hit = F.col("_rid").isNotNull()
    out = joined
    for c in CORRECTED:
        out = out.withColumn(c, F.when(hit, F.col(f"_c_{c}")).otherwise(F.col(c)))
    out = out.withColumn("restate_id", F.col("_rid")).drop("_rid", *[f"_c_{c}" for c in CORRECTED])
    orphans = corrections.join(panel.select(*KEY), KEY, "left_anti")
    return out, orphans


def restatement_audit(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per reason: corrections, orphans, superseded, applied, and the net change in units."""
    w = Window.partitionBy(*KEY).orderBy(F.desc("restated_at"), F.desc("restate_id"))
    ranked = corrections.withColumn("_win", F.row_number().over(w) == 1)
    # Only the panel rows that a correction refers to go into the join.
    keys = join_bounded(panel.select(*KEY, F.col("units").alias("_panel_units")), corrections.select(*KEY).distinct(), KEY, "left_semi")
    joined = ranked.join(keys, KEY, "left")
    orphan = F.col("_panel_units").isNull()
    has_row = ~orphan
    return joined.groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("n_corrections"),
        F.count_if(orphan).cast("long").alias("n_orphan"),
        F.count_if(has_row & ~F.col("_win")).cast("long").alias("n_superseded"),
        F.count_if(has_row & F.col("_win")).cast("long").alias("n_applied"),
        F.coalesce(F.sum(F.when(has_row & F.col("_win"), F.col("units") - F.col("_panel_units"))), F.lit(0.0)).alias("units_change"),
    )
