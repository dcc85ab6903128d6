"""Shared intermediate frames of the cannibalization study, built once per call.

The chain is: clean panel -> segment scope -> promotion classes -> 20-week
eligibility -> logs and substitute groups (the model frame) -> baseline fit ->
scored rows with lift -> stockout screen. The scoped rows are cached because the fit,
the scoring and the market summaries start from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.baseline import fit_baseline, score_baseline
from promolens.operators.cannibalization import cannibalization_events
from promolens.operators.features import classify_promos, log_features, scope_segments, substitute_groups
from promolens.operators.frame import eligible_rows, in_multi_sku_groups, with_weeks
from promolens.operators.regression import LinearFit
from promolens.operators.timeseries import stockout_screen
from promolens.session import keep, stored
from promolens.sources.restatements import apply_restatements
from promolens.sources.tables import HOLIDAY_FLAGS, read_table, sales_panel, segment_map

MODEL_COLUMNS = [
    "upc", "week_ending", "category", "segment_tag", "item", "brand", "flavor", "pack_type", "base_size",
    "sales", "units", "aup", "no_promo_unit_price", "tpr_discount", "promo_flag", "prc_acv", "any_promo_prc_acv",
    "price_decr_only_prc_acv", "seasonality_index", "Holiday_clubbed",
] + HOLIDAY_FLAGS


def scoped_rows(spark: SparkSession, data_dir: str, columns=None, restated: bool = False) -> DataFrame:
    """Panel rows of the in-scope segments, labelled with `segment`, with promotion classes.

    With `restated`, later corrections replace the values that they carry.
    """
    mapping = segment_map(spark, data_dir)
    panel = sales_panel(spark, data_dir, lambda rows: scope_segments(rows.select(*columns) if columns else rows, mapping))
    if restated:
        panel = apply_restatements(panel, read_table(spark, data_dir, "pos_restate"))[0].drop("restate_id")
    return classify_promos(panel)


def with_model_columns(counted: DataFrame) -> DataFrame:
    """The model frame from scoped rows with `n_weeks`: eligible SKUs, logs and substitute group."""
    return substitute_groups(log_features(eligible_rows(counted)))


def model_frame(spark: SparkSession, data_dir: str, columns=None, restated: bool = False) -> DataFrame:
    """Scoped rows of SKUs seen in at least 20 weeks, with logs and substitute group."""
    return with_model_columns(with_weeks(scoped_rows(spark, data_dir, columns or MODEL_COLUMNS, restated)))


@dataclass
class StudyFrames:
    """Scoped rows and the model frame with its baseline fit; the scored rows are worked out once, when first asked for."""

    scoped: DataFrame
    frame: DataFrame
    fit: LinearFit

    @cached_property
    def scored(self) -> DataFrame:
        """Every row with baseline, lift and stockout flag.

        Stored in the shared checkpoint folder by columns: events, roll-ups and tests each read a few of them.
        """
        return stored(stockout_screen(score_baseline(self.frame, self.fit)))

    def multi_rows(self) -> DataFrame:
        """Scored rows of multi-SKU substitute groups."""
        return in_multi_sku_groups(self.scored)

    @cached_property
    def events(self) -> DataFrame:
        """The promotion events, kept since summaries, roll-ups and tests all start from them."""
        return keep(cannibalization_events(self.multi_rows()))


def study_frames(spark: SparkSession, data_dir: str, restated: bool = False) -> StudyFrames:
    counted = keep(with_weeks(scoped_rows(spark, data_dir, MODEL_COLUMNS, restated)))
    frame = with_model_columns(counted)
    return StudyFrames(scoped=counted.drop("n_weeks"), frame=frame, fit=fit_baseline(frame))
