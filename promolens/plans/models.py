"""Jobs of the study's models: elasticity, group-lift signal, interactions, tests and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.operators import cannibalization as can
from promolens.operators import diagnostics as dg
from promolens.operators import inference as inf
from promolens.operators import interactions as ix
from promolens.operators.baseline import baseline_design, fit_baseline, training_rows
from promolens.operators.median_regression import quantile_regression
from promolens.operators.regression import LinearFit, absorbed_ols, clustered_ols, huber, ols
from promolens.plans.frames import StudyFrames, model_frame, study_frames
from promolens.session import keep
from promolens.sources.tables import HOLIDAY_FLAGS

ELASTICITY_TERMS = ["log_price", "seasonality_index"]


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def own_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled own-price elasticity with SKU effects over all model-frame rows."""
    fit = absorbed_ols(model_frame(spark, data_dir), "log_units", ELASTICITY_TERMS, "upc")
    p = fit.p_values()
    row = (fit.coef_of("log_price"), float(p[0]), fit.coef_of("seasonality_index"), float(fit.r2), int(fit.n_obs))
    return _rows(spark, [row], "own_price_elasticity double, p_value double, seasonality_coef double, r2 double, n_obs long")


def demeaned_elasticity_frame(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Complete model-frame rows with log units, log price and seasonality minus each SKU's mean.

    The frame is partitioned by SKU, so the per-SKU window means need no shuffle.
    """
    cols = ["log_units", "log_price", "seasonality_index"]
    frame = (study.frame if study else model_frame(spark, data_dir)).dropna(subset=cols)
    w = Window.partitionBy("upc")
    return frame.select("upc", *[(F.col(c) - F.avg(c).over(w)).alias(c) for c in cols])


def elasticity_comparison(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Elasticity by least squares, Huber and median regression on SKU-demeaned data."""
    d = keep(demeaned_elasticity_frame(spark, data_dir, study))
    fits = [("ols", ols(d, "log_units", ELASTICITY_TERMS)), ("huber", huber(d, "log_units", ELASTICITY_TERMS)),
            ("median", quantile_regression(d, "log_units", ELASTICITY_TERMS))]
    rows = [(m, f.coef_of("log_price"), float(f.p_values()[0]), f.coef_of("seasonality_index")) for m, f in fits]
    d.unpersist()
    return _rows(spark, rows, "method string, own_price_elasticity double, p_value double, seasonality_coef double")


def _signal_rows(spark, data_dir, study=None):
    panel = can.group_week_panel((study or study_frames(spark, data_dir)).multi_rows())
    return keep(panel.where(F.col("group_lift_pct").isNotNull() & F.col("promo_intensity").isNotNull()))


def cross_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lift on promotion intensity by least squares."""
    fit = ols(_signal_rows(spark, data_dir), "group_lift_pct", ["promo_intensity"])
    row = (fit.coef_of("promo_intensity"), float(fit.p_values()[0]), fit.intercept, float(fit.r2), int(fit.n_obs))
    return _rows(spark, [row], "promo_intensity_coef double, p_value double, intercept double, r2 double, n_obs long")


def signal_comparison(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """The group-lift signal by least squares, Huber and median regression."""
    d = _signal_rows(spark, data_dir, study)
    fits = [("ols", ols(d, "group_lift_pct", ["promo_intensity"])), ("huber", huber(d, "group_lift_pct", ["promo_intensity"])),
            ("median", quantile_regression(d, "group_lift_pct", ["promo_intensity"]))]
    rows = [(m, f.coef_of("promo_intensity"), float(f.p_values()[0]), f.intercept) for m, f in fits]
    return _rows(spark, rows, "method string, promo_intensity_coef double, p_value double, intercept double")


def _sensitivity(spark, data_dir):
    return ix.sensitivity_panel(study_frames(spark, data_dir).multi_rows(), ["Holiday_clubbed"] + HOLIDAY_FLAGS)


def sensitivity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-week panel with attributes, depth, holiday week, calendar and buckets."""
    return _sensitivity(spark, data_dir)


def _model_rows(spark, data_dir):
    return keep(_sensitivity(spark, data_dir).where(F.col("group_lift_pct").isNotNull()))


def _clustered_table(spark, panel, terms, with_intercept):
    fit = clustered_ols(panel, "group_lift_pct", terms, "sub_group")
    return fit.table(spark, with_intercept=with_intercept)


def pack_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does lift differ by pack type and size bucket: clustered least squares with interactions."""
    panel = _model_rows(spark, data_dir)
    return _clustered_table(spark, panel, ix.interaction_design(panel, categorical=["pack_type", "base_size_bucket"]), False)


def brand_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does lift differ by brand group: clustered least squares with brand interactions."""
    panel = _model_rows(spark, data_dir)
    return _clustered_table(spark, panel, ix.interaction_design(panel, categorical=["brand_grp"]), False)


def depth_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does lift grow with discount depth: clustered fit plus lift by depth tercile."""
    panel = _model_rows(spark, data_dir)
    table = _clustered_table(spark, panel, ix.interaction_design(panel, numeric=["avg_discount_depth"]), True)
    return table.unionByName(ix.depth_bucket_summary(panel))


def timing_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does lift differ by quarter and in holiday weeks: clustered least squares with interactions."""
    panel = _model_rows(spark, data_dir)
    return _clustered_table(spark, panel, ix.interaction_design(panel, categorical=["quarter"], numeric=["is_holiday_week"]), False)


def combined_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All interactions in one model, clustered least squares and Huber, joined on the interaction terms."""
    panel = _model_rows(spark, data_dir)
    terms = ix.interaction_design(
        panel, categorical=["pack_type", "base_size_bucket", "quarter"], numeric=["avg_discount_depth", "is_holiday_week"],
        main_only=["brand_grp"],
    )
    ols_fit = clustered_ols(panel, "group_lift_pct", terms, "sub_group")
    rob_fit = huber(panel, "group_lift_pct", terms)
    keyword = "promo_intensity:"
    a = {t: (c, p) for t, c, _, p in ols_fit.rows(False) if keyword in t}
    b = {t: (c, p) for t, c, _, p in rob_fit.rows(False) if keyword in t}
    rows = [(t, *(a.get(t, (None, None))), *(b.get(t, (None, None)))) for t in sorted(set(a) | set(b))]
    return _rows(spark, rows, "term string, coef_ols double, p_value_ols double, coef_robust double, p_value_robust double")


def significant_interactions(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """The interactions of the combined model whose clustered p-value is below `level`."""
    return combined_interactions(spark, data_dir).where((F.col("p_value_ols") < level) & F.col("coef_ols").isNotNull())


def _events(spark, data_dir, study=None):
    return (study or study_frames(spark, data_dir)).events


def sign_test(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Exact sign test: do substitutes lose volume in more than half of the events?"""
    return inf.sign_test(spark, _events(spark, data_dir, study))


def wilcoxon_test(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Signed-rank test of the cannibalization rates against zero."""
    return inf.wilcoxon_test(spark, _events(spark, data_dir, study))


def stockout_sensitivity(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Event tests repeated without events whose peers may have been out of stock."""
    return inf.stockout_sensitivity(spark, _events(spark, data_dir, study))


def baseline_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the baseline demand model."""
    return dg.fit_statistics(spark, fit_baseline(model_frame(spark, data_dir)))


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the baseline with fitted value and residual."""
    frames = study_frames(spark, data_dir)
    design = baseline_design()
    rows = training_rows(frames.scored).dropna(subset=["log_units"] + [t for t, _ in design])
    return rows.select(
        "upc", "week_ending", "seasonality_index", "tpr_discount", F.col("fitted_log_units").alias("fitted"),
        (F.col("log_units") - F.col("fitted_log_units")).alias("residual"),
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the baseline's training residuals with normality and autocorrelation tests."""
    return dg.residual_summary(keep(baseline_residuals(spark, data_dir)))


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned residuals against fitted values, seasonality and discount."""
    return dg.residual_profile(baseline_residuals(spark, data_dir), ["fitted", "seasonality_index", "tpr_discount"])


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered standardised baseline residuals against normal quantiles."""
    return dg.normal_qq(baseline_residuals(spark, data_dir))


__all__ = ["LinearFit"]
