"""Jobs of the two-way fixed-effects category study (one category, SKU and week effects).

Competitor promotions and other SKUs' units are leave-one-out weekly totals; the
models absorb SKU effects and keep week effects. The competitor count equals the
week's promotion total minus the SKU's own flag, so it is exactly collinear with the
week effects and the own flag: only their difference is identified, and the later
term is reported as aliased.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.columns import safe_div
from promolens.operators import diagnostics as dg
from promolens.operators.interactions import levels
from promolens.operators.market import category_week as _category_week
from promolens.operators.panel_models import SplitTerm, leverage_and_cooks, two_way_ols
from promolens.operators.profile import summarise, long_form
from promolens.operators.regression import ols
from promolens.operators.timeseries import leave_one_out
from promolens.plans.profiling import FOCUS_CATEGORY, focus_rows
from promolens.session import keep

RESPONSE_TERMS = ["prc_acv", "price_promo", "competitor_promo_count"]
CATEGORY_COLUMNS = [
    "upc", "week_ending", "category", "units", "prc_acv", "price_decr_only_prc_acv", "tpr_discount", "outer_pack_size",
    "brand", "seasonality_peak_flag", "Holiday_clubbed",
]


def _category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the focus category with what the models need; kept, since the weekly totals and every fit read them."""
    rows = focus_rows(spark, data_dir, FOCUS_CATEGORY, CATEGORY_COLUMNS).withColumn("price_promo", F.col("price_promo").cast("int"))
    rows = leave_one_out(keep(rows), "price_promo", "week_ending", "competitor_promo_count", cast="long")
    return leave_one_out(rows, "units", "week_ending", "other_sku_units", cast="double")


def competitor_promo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU-week of the focus category: other SKUs on price promotion that week."""
    return _category_rows(spark, data_dir).select("upc", "week_ending", "price_promo", "competitor_promo_count")


def other_sku_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU-week of the focus category: units sold by all other SKUs that week."""
    return _category_rows(spark, data_dir).select("upc", "week_ending", "other_sku_units")


def competitor_promo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of category SKU-weeks at each number of competing price promotions."""
    rows = _category_rows(spark, data_dir)
    counts = rows.groupBy("competitor_promo_count").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_t"))
    return one_row_join(counts, total).select("competitor_promo_count", "n_rows", (F.col("n_rows") / F.col("_t")).alias("share"))


def one_row_join(df: DataFrame, single: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(0)).join(F.broadcast(single.withColumn("_k", F.lit(0))), "_k").drop("_k")


def _response_fit(rows: DataFrame):
    return two_way_ols(rows, ("log1p_units", F.log1p(F.col("units"))), RESPONSE_TERMS, "upc", "week_ending")


def promo_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way model of log(1 + units) on distribution, own price promotion and competing promotions."""
    fit = _response_fit(_category_rows(spark, data_dir))
    promo = fit.coef_of("price_promo")
    comp = fit.coef_of("competitor_promo_count")
    diff = None if promo is None else promo - (comp or 0.0)
    return spark.createDataFrame(
        [(fit.coef_of("prc_acv"), diff, float(fit.r2), int(fit.n_obs))],
        "acv_coef double, promo_minus_competitor double, r2 double, n_obs long",
    )


def _interaction_terms(rows: DataFrame):
    terms = list(RESPONSE_TERMS)
    comp = F.col("competitor_promo_count").cast("double")
    terms.append(SplitTerm("competitor_promo_count", comp, "outer_pack_size", levels(rows, "outer_pack_size")))
    terms.append(SplitTerm("competitor_promo_count", comp, "brand"))
    terms += [
        ("competitor_promo_count:seasonality_peak_flag", comp * F.col("seasonality_peak_flag").cast("double")),
        ("competitor_promo_count:Holiday_clubbed", comp * F.col("Holiday_clubbed").cast("double")),
        ("competitor_promo_count:tpr_discount", comp * F.col("tpr_discount")),
    ]
    return terms


def _interaction_fit(rows: DataFrame):
    rows = rows.withColumn("outer_pack_size", F.col("outer_pack_size").cast("string"))
    return two_way_ols(rows, ("log1p_units", F.log1p(F.col("units"))), _interaction_terms(rows), "upc", "week_ending")


def competitor_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion response with the competitor count interacted with pack size, brand, peak, holiday and discount.

    One row per term: coefficient, classical standard error and t-test p-value; an
    aliased term has null values.
    """
    fit = _interaction_fit(_category_rows(spark, data_dir))
    return fit.table(spark)


def direct_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way model of log(1 + other SKUs' units) on own price promotion."""
    rows = _category_rows(spark, data_dir)
    fit = two_way_ols(rows, ("y", F.log1p(F.col("other_sku_units"))), ["price_promo"], "upc", "week_ending")
    return spark.createDataFrame(
        [(fit.coef_of("price_promo"), float(fit.std_err[0]) if fit.std_err[0] == fit.std_err[0] else None,
          fit.p_values()[0], float(fit.r2), int(fit.n_obs))],
        "promo_coef double, std_err double, p_value double, r2 double, n_obs long",
    )


def category_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly log(1 + category units) on promotion count, mean discount and mean distribution."""
    weekly = _category_week(focus_rows(spark, data_dir))
    fit = ols(weekly, ("y", F.log1p(F.col("category_units"))), ["promo_sku_count", "avg_discount", "avg_acv"])
    rows = [(t, c, s, p, float(fit.r2), int(fit.n_obs)) for t, c, s, p in fit.rows(with_intercept=True)]
    return spark.createDataFrame(rows, "term string, coef double, std_err double, p_value double, r2 double, n_obs long")


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF of the promotion model's predictors, flagged above max(10, 1 / (1 - model R²))."""
    rows = _category_rows(spark, data_dir).select(*RESPONSE_TERMS, "units", "upc", "week_ending")
    r2 = _response_fit(rows).r2
    out = dg.variance_inflation(rows.select(*[F.col(c).cast("double").alias(c) for c in RESPONSE_TERMS]), RESPONSE_TERMS, r2)
    return spark.createDataFrame(out, "predictor string, vif double, flagged boolean")


def cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook's distance of every row of the promotion-response model, flagged above 4 / n."""
    fit = _response_fit(_category_rows(spark, data_dir))
    scored = leverage_and_cooks(fit)
    n = fit.n_obs
    return scored.select(
        F.col("_g").alias("upc"), F.col("_time").alias("week_ending"), "residual", "leverage", "cooks_d",
        (F.col("cooks_d") > 4.0 / n).alias("influential"),
    )


def influential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows sway the promotion-response model more than 4 / n.

    A row that its own effects fit fully (leverage 1) has no distance and does not count.
    """
    fit = _response_fit(_category_rows(spark, data_dir))
    cutoff = 4.0 / fit.n_obs
    swaying = (F.col("leverage") < 1 - 1e-9) & (F.col("cooks_d") > cutoff)
    return leverage_and_cooks(fit).agg(
        F.lit(fit.n_obs).cast("long").alias("n_obs"), F.lit(cutoff).alias("cutoff"), F.count_if(swaying).alias("n_influential")
    )


def _weekly_reconstruction(spark, data_dir):
    rows = _category_rows(spark, data_dir)
    own = _interaction_fit(rows).fitted().select(
        F.col("_time").alias("week_ending"), F.expm1("fitted").alias("own_units")
    ).groupBy("week_ending").agg(F.sum("own_units").alias("own_model_units"))
    other_fit = two_way_ols(rows, ("y", F.log1p(F.col("other_sku_units"))), ["price_promo"], "upc", "week_ending")
    other = other_fit.fitted().select(F.col("_time").alias("week_ending"), F.expm1("fitted").alias("o")).groupBy(
        "week_ending"
    ).agg(F.sum("o").alias("other_model_units"))
    actual = rows.groupBy("week_ending").agg(F.sum("units").alias("actual_units"))
    weekly = actual.join(own, "week_ending", "left").join(other, "week_ending", "left")
    weekly = weekly.withColumn("model_total", F.col("own_model_units") + F.col("other_model_units"))
    scale = weekly.agg(safe_div(F.avg("actual_units"), F.avg("model_total")).alias("scale_factor"))
    out = one_row_join(weekly, scale).withColumn("reconstructed_units", F.col("model_total") * F.col("scale_factor"))
    out = out.withColumn("abs_error", F.abs(F.col("actual_units") - F.col("reconstructed_units")))
    return out.withColumn("pct_error", safe_div("abs_error", "actual_units"))


def demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly category units rebuilt from the own-promotion and other-SKU models, rescaled, with errors.

    Summing other-SKU predictions counts the category once per SKU; the rescaling to
    the actual mean hides that level, so the check is of shape, and the scale factor
    is part of the output.
    """
    return _weekly_reconstruction(spark, data_dir).select(
        "week_ending", "actual_units", "own_model_units", "other_model_units", "model_total", "scale_factor",
        "reconstructed_units", "abs_error", "pct_error",
    )


def decomposition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the absolute and relative errors of the rebuilt weekly units, and their correlation with actual."""
    weekly = keep(_weekly_reconstruction(spark, data_dir))
    summary = summarise(long_form(weekly, ["abs_error", "pct_error"], "metric"), ["metric"])
    corr = weekly.agg(F.corr("actual_units", "reconstructed_units").alias("corr_actual_reconstructed"))
    return one_row_join(summary, corr)


def two_way_effects_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole category study: the promotion-response, competitor, other-SKU and weekly models in one table.

    One row per (model, term) with coefficient, standard error and p-value, plus each
    model's R² and row count.
    """
    rows = _category_rows(spark, data_dir)
    fits = [("promo_response", _response_fit(rows)), ("competitor_interactions", _interaction_fit(rows))]
    fits.append(("direct_cannibalization", two_way_ols(rows, ("y", F.log1p(F.col("other_sku_units"))), ["price_promo"], "upc", "week_ending")))
    tables = [fit.table(spark).select(F.lit(name).alias("model"), "*", F.lit(float(fit.r2)).alias("r2"), F.lit(fit.n_obs).cast("long").alias("n_obs")) for name, fit in fits]
    weekly = _category_week(focus_rows(spark, data_dir))
    inc = ols(weekly, ("y", F.log1p(F.col("category_units"))), ["promo_sku_count", "avg_discount", "avg_acv"])
    out = [("category_incrementality", t, c, s, p, float(inc.r2), int(inc.n_obs)) for t, c, s, p in inc.rows()]
    out = spark.createDataFrame(out, "model string, term string, coef double, std_err double, p_value double, r2 double, n_obs long")
    return reduce(DataFrame.union, tables, out)
