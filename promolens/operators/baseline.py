"""Demand baseline: log units on SKU effects, seasonality, discount and holidays.

Trained on weeks without a pure price promotion and scored on every row with the
actual discount, so `lift_units` measures volume above the fitted baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import safe_div
from promolens.operators.regression import LinearFit, absorbed_ols

BASELINE_HOLIDAYS = ["Holiday_4th_of_July", "Holiday_Thanksgiving_Day", "Holiday_Christmas_Day", "Holiday_New_Year_s_Day"]
BASELINE_TERMS = ["seasonality_index", "tpr_discount"] + BASELINE_HOLIDAYS


def baseline_design(terms=None):
    """(term, expression) pairs of the baseline regressors; flags enter as 0/1."""
    return [(t, F.col(t).cast("double")) for t in (terms or BASELINE_TERMS)]


def training_rows(frame: DataFrame) -> DataFrame:
    """Rows without a pure price promotion (the baseline's training rows before null dropping)."""
    return frame.where(F.col("pure_price_promo") == 0)


def fit_baseline(frame: DataFrame, terms=None, entity: str = "upc") -> LinearFit:
    """Absorbed-SKU least squares of `log_units` on the baseline terms over training rows."""
    return absorbed_ols(training_rows(frame), "log_units", baseline_design(terms), entity)


def fitted_log_units(fit: LinearFit, terms=None) -> Column:
    """Linear predictor without the SKU effect (joined separately)."""
    return fit.predict(None, baseline_design(terms))


def determined(fit: LinearFit, terms=None) -> Column:
    """Whether the training rows settle the fitted value of a row joined with its `entity_means`.

    A term that is linear in others over the training rows has no coefficient of its own. A
    new row's value is settled only if it keeps to the same relation.
    """
    kept, within = fit.extra["kept"], fit.extra["wxx"]
    apart = [e - F.get("entity_means", F.lit(i)) for i, (_, e) in enumerate(baseline_design(terms))]
    settled = F.col("entity_effect").isNotNull()
    for j in set(range(len(apart))) - set(kept):
        explained = F.lit(0.0)
        for i, share in zip(kept, fit.extra["inv"] @ within[kept, j]):
            explained = explained + F.lit(float(share)) * apart[i]
        settled = settled & (F.abs(apart[j] - explained) <= 1e-6)
    return settled


def holdout_errors(frame: DataFrame, last_training_week: str) -> DataFrame:
    """Per later week: how far the baseline, fitted up to `last_training_week`, misses unpromoted log units.

    Rows that miss an input, and rows whose fitted value the training rows don't settle
    (as for SKUs listed later), have no error and are not counted.
    """
    early = F.col("week_ending") <= F.lit(last_training_week).cast("date")
    fit = fit_baseline(frame.where(early))
    later = training_rows(frame.where(~early)).join(fit.entity_effects, fit.entity)
    fitted = F.when(determined(fit), F.col("entity_effect") + fitted_log_units(fit))
    errors = later.select("week_ending", (F.col("log_units") - fitted).alias("error")).where("error is not null")
    return errors.groupBy("week_ending").agg(
        F.count("*").alias("n_rows"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error")
    )


def score_baseline(frame: DataFrame, fit: LinearFit, terms=None, zero_discount: bool = False) -> DataFrame:
    """`baseline_units` = exp(SKU effect + x'beta), no bias correction; lift in units and percent.

    Null when an input is null or the SKU had no training row. With
    `zero_discount`, the baseline is scored at no discount instead of the actual one.
    """
    design = baseline_design(terms)
    if zero_discount:
        design = [(t, F.lit(0.0) if t == "tpr_discount" else e) for t, e in design]
    effects = fit.entity_effects.select(fit.entity, "entity_effect")
    scored = frame.join(effects, fit.entity, "left")
    linear = F.col("entity_effect") + fit.predict(None, design)
    nulls = F.lit(False)
    for _, e in design:
        nulls = nulls | e.isNull()
    baseline = F.when(nulls, F.lit(None).cast("double")).otherwise(F.exp(linear))
    return (
        scored.withColumn("baseline_units", baseline)
        .withColumn("lift_units", F.col("units") - F.col("baseline_units"))
        .withColumn("lift_pct", safe_div("lift_units", "baseline_units"))
        .withColumn("fitted_log_units", linear)
        .drop("entity_effect")
    )
