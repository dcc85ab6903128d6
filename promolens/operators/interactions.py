"""Sensitivity panel and interaction models of the group-lift signal.

The panel adds group attributes, discount depth, holiday weeks, calendar terms and
tercile buckets to the group-week panel. Interaction designs are built as column
expressions (indicators and products) and fitted by clustered least squares or
Huber regression on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import quarter_label
from promolens.operators.quantiles import exact_quantiles

SIZE_LABELS = ["small", "medium", "large"]
DEPTH_LABELS = ["shallow", "medium", "deep"]
TOP_BRANDS = 8


def tercile_edges(df: DataFrame, col: str) -> list[float]:
    """Edges at the 0, 1/3, 2/3 and 1 quantiles (interpolated), repeated edges dropped."""
    probs = [0.0, 1.0 / 3.0, 2.0 / 3.0, 1.0]
    rows = exact_quantiles(df, col, probs).collect()
    by_prob = {r["prob"]: r["quantile"] for r in rows}
    edges = []
    for p in probs:
        v = by_prob.get(p)
        if v is not None and (not edges or v != edges[-1]):
            edges.append(v)
    return edges


def bucket(col: str, edges: list[float], labels: list[str]):
    """Right-closed bins over `edges`, the first including the minimum, labelled in order."""
    c = F.col(col)
    if len(edges) < 2:
        return F.when(c.isNotNull() & (c == F.lit(edges[0]) if edges else F.lit(False)), F.lit(labels[0]))
    expr = None
    for i in range(1, len(edges)):
        cond = c <= edges[i] if i > 1 else (c >= edges[0]) & (c <= edges[1])
        expr = F.when(cond, F.lit(labels[i - 1])) if expr is None else expr.when(cond, F.lit(labels[i - 1]))
    return expr


def sensitivity_panel(rows: DataFrame, holiday_cols, top_brands: int = TOP_BRANDS) -> DataFrame:
    """Group-week panel with attributes, depth, holiday week, calendar and buckets.

    `rows` are scored model-frame rows of multi-SKU groups. Group attributes are
    constant within a group, so `min` picks them. The bucket edges and the brand
    list are small and computed before the final projection.
    """
    any_holiday = F.greatest(*[F.col(c).cast("int") for c in holiday_cols]) if holiday_cols else F.lit(0)
    panel = rows.groupBy("sub_group", "week_ending").agg(
        F.sum("units").alias("group_units"),
        F.coalesce(F.sum("baseline_units"), F.lit(0.0)).alias("group_baseline"),
        F.avg(F.col("pure_price_promo").cast("double")).alias("promo_intensity"),
        F.min("segment").alias("segment"),
        F.min("brand").alias("brand"),
        F.min("base_size").alias("base_size"),
        F.min("pack_type").alias("pack_type"),
        F.coalesce(F.avg(F.when(F.col("pure_price_promo") == 1, F.col("tpr_discount"))), F.lit(0.0)).alias("avg_discount_depth"),
        F.coalesce(F.max(any_holiday), F.lit(0)).alias("is_holiday_week"),
    )
    panel = panel.withColumn(
        "group_lift_pct", F.try_divide(F.col("group_units") - F.col("group_baseline"), F.col("group_baseline"))
    )
    panel = panel.withColumn("month", F.month("week_ending")).withColumn("quarter", quarter_label("week_ending"))
    from promolens.session import keep

    panel = keep(panel)
    size_edges = tercile_edges(panel, "base_size")
    depth_edges = tercile_edges(panel, "avg_discount_depth")
    brand_units = panel.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.sum("group_units").alias("_u"))
    top = [r["brand"] for r in brand_units.orderBy(F.desc("_u"), F.asc("brand")).limit(top_brands).collect()]
    brand_grp = F.when(F.col("brand").isin(top), F.col("brand")).otherwise(F.lit("Other")) if top else F.lit("Other")
    return panel.select(
        "sub_group", "week_ending", "group_units", "group_baseline", "promo_intensity", "segment", "brand", "base_size",
        "pack_type", "avg_discount_depth", "group_lift_pct", "month", "quarter",
        F.col("is_holiday_week").cast("int").alias("is_holiday_week"),
        bucket("base_size", size_edges, SIZE_LABELS).alias("base_size_bucket"),
        brand_grp.alias("brand_grp"),
        bucket("avg_discount_depth", depth_edges, DEPTH_LABELS).alias("discount_depth_bucket"),
    )


def levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null levels in text order (a small list)."""
    return [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def categorical_terms(df: DataFrame, col: str, interact: str | None = "promo_intensity"):
    """Indicator terms of `col` (first level in text order is the reference) and their products."""
    lv = levels(df, col)
    mains, products = [], []
    for level in lv[1:]:
        ind = F.when(F.col(col).isNull(), F.lit(None)).otherwise((F.col(col) == level).cast("double"))
        mains.append((f"{col}={level}", ind))
        if interact:
            products.append((f"{interact}:{col}={level}", F.col(interact) * ind))
    return mains, products


def numeric_terms(col: str, interact: str = "promo_intensity"):
    return [(col, F.col(col).cast("double"))], [(f"{interact}:{col}", F.col(interact) * F.col(col).cast("double"))]


def interaction_design(df: DataFrame, categorical=(), numeric=(), main_only=()):
    """Terms: promo_intensity, each factor's main effects, their products with intensity, then main-only factors."""
    terms = [("promo_intensity", F.col("promo_intensity"))]
    for col in categorical:
        mains, prods = categorical_terms(df, col)
        terms += mains + prods
    for col in numeric:
        mains, prods = numeric_terms(col)
        terms += mains + prods
    for col in main_only:
        mains, _ = categorical_terms(df, col, interact=None)
        terms += mains
    return terms


def depth_bucket_summary(panel: DataFrame) -> DataFrame:
    """Mean and sample deviation of group lift per discount-depth bucket."""
    return panel.where(F.col("discount_depth_bucket").isNotNull()).groupBy("discount_depth_bucket").agg(
        F.avg("group_lift_pct").alias("coef"), F.stddev_samp("group_lift_pct").alias("std_err")
    ).select(F.concat(F.lit("bucket:"), F.col("discount_depth_bucket")).alias("term"), "coef", "std_err",
             F.lit(None).cast("double").alias("p_value"))


__all__ = ["Window", "sensitivity_panel", "interaction_design", "depth_bucket_summary", "tercile_edges", "bucket"]
