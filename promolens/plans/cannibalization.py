"""Jobs of the cannibalization study: baseline, lift, groups, events, summaries and tests.

Several jobs in a row may share one `study`, the frames that they start from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.columns import join_key
from promolens.operators import cannibalization as can
from promolens.operators.baseline import fit_baseline, holdout_errors, score_baseline
from promolens.operators.features import HIERARCHIES
from promolens.operators.frame import in_multi_sku_groups
from promolens.operators.timeseries import promo_episodes
from promolens.plans.frames import StudyFrames, model_frame, study_frames
from promolens.session import keep


def _events(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    return (study or study_frames(spark, data_dir)).events


def baseline_model(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Baseline demand fit: one row per regressor with coefficient, error, p-value, n and R²."""
    fit = study.fit if study else fit_baseline(model_frame(spark, data_dir))
    rows = [(t, c, s, p, int(fit.n_obs), float(fit.r2)) for t, c, s, p in fit.rows(with_intercept=False)]
    schema = "term string, coef double, std_err double, p_value double, n_obs long, r2 double"
    return spark.createDataFrame(rows, schema)


def baseline_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-frame row scored with the baseline: baseline units, lift in units and percent."""
    scored = study_frames(spark, data_dir).scored
    return scored.select("upc", "week_ending", "baseline_units", "lift_units", "lift_pct")


def group_week_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multi-SKU group and week: units, baseline, promotion intensity and group lift."""
    return can.group_week_panel(study_frames(spark, data_dir).multi_rows())


def cannibalization_events(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Per strong pure price promotion: own lift, peer change, rate and peer stockout share."""
    return _events(spark, data_dir, study).select(*can.EVENT_COLUMNS)


def cannibalization_summary(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """One-row summary of all promotion events."""
    return can.cannibalization_summary(_events(spark, data_dir, study))


def segment_cannibalization_rollup(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Events per segment: count, median rate, lift totals and aggregate rate."""
    return can.cannibalization_rollup(_events(spark, data_dir, study), ["segment"])


def brand_cannibalization_rollup(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Events per segment and brand: count, median rate, lift totals and aggregate rate."""
    return can.cannibalization_rollup(_events(spark, data_dir, study), ["segment", "brand"])


def lift_by_promo(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Mean lift in pure-promotion weeks and in other weeks."""
    return can.lift_by_promo((study or study_frames(spark, data_dir)).scored)


def hierarchy_coverage(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Three ways of forming substitute groups compared by multi-SKU groups and row coverage."""
    return can.hierarchy_coverage(study.frame if study else model_frame(spark, data_dir))


def restated_cannibalization_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion events on the panel after corrections beside those on the panel as delivered."""
    return can.compare_events(_events(spark, data_dir, study_frames(spark, data_dir, restated=True)), _events(spark, data_dir))


def hierarchy_event_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event study under three definitions of a substitute, one row each."""
    scored = study_frames(spark, data_dir).scored

    def summary(name: str, attributes: list[str]) -> DataFrame:
        rows = in_multi_sku_groups(scored.withColumn("sub_group", join_key(attributes)))
        return can.cannibalization_summary(can.cannibalization_events(rows)).select(
            F.lit(name).alias("hierarchy"), "n_events", "median_rate", "pct_halo", "pct_full_or_over_cannibalization", "aggregate_cannibalization_rate"
        )

    return reduce(DataFrame.union, (summary(name, attributes) for name, attributes in HIERARCHIES.items()))


def peer_lift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: its lift while a substitute is on price promotion against its lift in other weeks."""
    return can.peer_lift_comparison(study_frames(spark, data_dir).multi_rows())


def promo_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do price promotions bring a substitute group more revenue, or only shift volume at a lower price."""
    study = study_frames(spark, data_dir)
    usual = score_baseline(study.frame, study.fit, zero_discount=True)
    usual = usual.withColumn("usual_units", F.when(F.col("tpr_discount").isNotNull(), F.col("baseline_units")))
    return can.promo_revenue_effect(usual, _events(spark, data_dir, study))


def promo_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of consecutive promoted weeks per SKU: start, length, discount depth and lift."""
    return promo_episodes(study_frames(spark, data_dir).scored)


def baseline_holdout_error(spark: SparkSession, data_dir: str, last_training_week: str = "2025-12-31") -> DataFrame:
    """How far the baseline fitted on weeks up to a date misses each later week, to plan retraining."""
    return holdout_errors(keep(model_frame(spark, data_dir)), last_training_week)
