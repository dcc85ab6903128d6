"""Diagnostics of a fitted model: fit statistics, residual distribution and profile,
normal Q-Q table, variance inflation and influence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.columns import normal_quantile
from promolens.functions.distributions import chi2_upper_p, f_upper_p
from promolens.operators.quantiles import global_rank, wide_quantiles
from promolens.operators.regression import LinearFit, ols


def fit_statistics(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """N, degrees of freedom, R², adjusted R², F test, Gaussian log-likelihood, AIC and BIC."""
    n, k = fit.n_obs, fit.n_params
    df_model, df_resid = k - 1, n - k
    r2 = fit.r2
    adj = 1 - (1 - r2) * (n - 1) / df_resid if df_resid > 0 else None
    f = (r2 / df_model) / ((1 - r2) / df_resid) if df_model > 0 and df_resid > 0 and r2 < 1 else None
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.rss / n) + 1) if n and fit.rss > 0 else None
    aic = -2 * llf + 2 * k if llf is not None else None
    bic = -2 * llf + math.log(n) * k if llf is not None else None
    row = (n, df_model, df_resid, r2, adj, f, f_upper_p(f, df_model, df_resid), llf, aic, bic)
    schema = ("n_obs long, df_model long, df_resid long, r2 double, adj_r2 double, f_stat double, f_p_value double, "
              "log_likelihood double, aic double, bic double")
    return spark.createDataFrame([row], schema)


def residual_summary(resid: DataFrame, value: str = "residual", order=("upc", "week_ending"), entity: str = "upc") -> DataFrame:
    """Summary, skew, kurtosis, Jarque-Bera and Durbin-Watson of residuals.

    Durbin-Watson runs over consecutive residuals in (upc, week) order: pairs inside a
    SKU come from a per-SKU window, pairs across SKU boundaries from the first and
    last residual of each SKU joined on consecutive SKU ranks.
    """
    from pyspark.sql import Window

    e = F.col(value)
    moments = resid.agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.skewness(value).alias("skew"),
        (F.kurtosis(value) + 3.0).alias("kurtosis"), F.sum(e * e).alias("_ss"),
    )
    q = wide_quantiles(resid, value, [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    w = Window.partitionBy(entity).orderBy(*order[1:])
    inner = resid.select((e - F.lag(e).over(w)).alias("_d")).agg(F.sum(F.col("_d") * F.col("_d")).alias("_in"))
    ends = resid.groupBy(entity).agg(
        F.min_by(value, order[1]).alias("_first"), F.max_by(value, order[1]).alias("_last")
    )
    ranked = global_rank(ends, [F.asc(entity)], "_r")
    nxt = ranked.select((F.col("_r") - 1).alias("_r"), F.col("_first").alias("_next_first"))
    cross = ranked.join(nxt, "_r").agg(
        F.sum((F.col("_next_first") - F.col("_last")) ** 2).alias("_cross")
    )
    from promolens.operators.profile import one_row

    out = one_row(moments, q, inner, cross)
    jb = F.col("count") / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3) ** 2 / 4.0)
    dw = (F.coalesce(F.col("_in"), F.lit(0.0)) + F.coalesce(F.col("_cross"), F.lit(0.0))) / F.col("_ss")
    return out.select(
        "count", "mean", "std", "min", "p25", "p50", "p75", "max", "skew", "kurtosis", jb.alias("jarque_bera"),
        F.exp(-jb / 2.0).alias("jb_p_value"), dw.alias("durbin_watson"),
    )


def residual_profile(resid: DataFrame, against, value: str = "residual", bins: int = 20) -> DataFrame:
    """Residual mean and deviation in equal-width bins of each variable in `against`."""
    from promolens.operators.profile import long_form

    long = long_form(resid, against, "against", "_x", keep=[value]).where(F.col("_x").isNotNull())
    ranges = long.groupBy("against").agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    joined = long.join(F.broadcast(ranges), "against")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    x = joined.select("against", value, b.alias("bin"), F.col("_lo"), width.alias("_w"))
    return x.groupBy("against", "bin").agg(
        F.first(F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(value).alias("mean_resid"),
        F.stddev_samp(value).alias("std_resid"),
    )


def normal_qq(resid: DataFrame, value: str = "residual", keys=("upc", "week_ending")) -> DataFrame:
    """Ordered standardised residuals against normal quantiles of (i - 0.375) / (n + 0.25)."""
    stats = resid.agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    std = resid.withColumn("_k", F.lit(0)).join(F.broadcast(stats.withColumn("_k", F.lit(0))), "_k")
    std = std.withColumn("sample", (F.col(value) - F.col("_m")) / F.col("_s"))
    ranked = global_rank(std, [F.asc("sample")] + [F.asc(k) for k in keys], "rank")
    p = (F.col("rank") - 0.375) / (F.col("_n") + 0.25)
    return ranked.select(*keys, "rank", "sample", normal_quantile(p).alias("theoretical"))


def variance_inflation(df: DataFrame, cols, model_r2: float | None) -> list[tuple]:
    """VIF of each predictor on the others plus a constant; flagged above max(10, 1/(1 - model R²))."""
    threshold = 10.0
    if model_r2 is not None and model_r2 < 1:
        threshold = max(10.0, 1.0 / (1.0 - model_r2))
    out = []
    complete = df.dropna(subset=list(cols))
    for c in cols:
        others = [o for o in cols if o != c]
        fit = ols(complete, c, others)
        r2 = fit.r2
        vif = 1.0 / (1.0 - r2) if r2 == r2 and r2 < 1 else None
        out.append((c, vif, bool(vif is not None and vif > threshold) if vif is not None else True))
    return out


__all__ = ["fit_statistics", "residual_summary", "residual_profile", "normal_qq", "variance_inflation", "chi2_upper_p"]
