"""Market structure: category, brand, SKU and segment summaries, weekly series,
concentration, distributions, top-k lists and samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import is_true, safe_div
from promolens.operators.joins import join_bounded
from promolens.operators.profile import long_form, one_row
from promolens.operators.quantiles import exact_quantiles, global_rank, global_running_sum, wide_quantiles
from promolens.session import keep


def category_summary(panel: DataFrame) -> DataFrame:
    rows = panel.where(F.col("category").isNotNull())
    agg = rows.groupBy("category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("units").alias("total_units"),
        F.avg("aup").alias("mean_aup"),
        F.count("sales").cast("long").alias("n_sales_rows"),
        F.count_distinct("brand").cast("long").alias("n_brands"),
        F.count_distinct("upc").cast("long").alias("n_skus"),
    )
    med = wide_quantiles(rows, "aup", [0.5], by=["category"], names=["median_aup"])
    # The category table has one row per category; its total is taken over that small table.
    total = F.sum("total_sales").over(Window.partitionBy())
    out = agg.join(med, "category", "left").withColumn("sales_share", F.col("total_sales") / total)
    return out.select(
        "category", "total_sales", "total_units", "mean_aup", "median_aup", "n_sales_rows", "n_brands", "n_skus", "sales_share"
    )


SKU_KEYS = ["upc", "item", "brand", "segment", "flavor", "pack_type"]


def sku_summary(scoped: DataFrame, keys=None) -> DataFrame:
    """Per SKU (and its descriptive attributes): sales, units, weeks, promotion weeks, price.

    A row with a null in any key is dropped. The panel holds one row per SKU and week,
    so the row count of a SKU group is its distinct-week count.
    """
    keys = keys or SKU_KEYS
    rows = scoped.dropna(subset=keys)
    return (
        rows.groupBy(*keys)
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("units").alias("total_units"),
            F.count_distinct("week_ending").cast("long").alias("weeks_observed"),
            F.sum("pure_price_promo").cast("long").alias("promo_weeks"),
            F.avg("aup").alias("avg_aup"),
        )
        .withColumn("promo_week_pct", F.col("promo_weeks") / F.col("weeks_observed"))
    )


def brand_summary(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy("brand").agg(
        F.sum("sales").alias("total_sales"),
        F.count_distinct("upc").cast("long").alias("n_skus"),
        F.avg("aup").alias("avg_aup"),
    )


def segment_summary(scoped: DataFrame) -> DataFrame:
    agg = scoped.groupBy("segment").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("units").alias("total_units"),
        F.count_distinct("upc").cast("long").alias("unique_upcs"),
        F.count_distinct("brand").cast("long").alias("unique_brands"),
        F.avg("aup").alias("avg_aup"),
        F.avg(F.col("pure_price_promo").cast("double")).alias("pure_price_promo_share"),
    )
    # One row per segment; the total runs over that small table.
    return agg.withColumn("sales_share", F.col("total_sales") / F.sum("total_sales").over(Window.partitionBy()))


def flag_rate(df: DataFrame, flag_name: str, flag_col, by: str) -> DataFrame:
    """Count and rate of a 0/1 flag overall (grp null) and per group, in one pass."""
    f = (flag_col if not isinstance(flag_col, str) else F.col(flag_col)).cast("long")
    levels = F.array(
        F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("grp")),
        F.struct(F.lit(False).alias("overall"), F.col(by).cast("string").alias("grp")),
    )
    x = df.select(F.explode(levels).alias("l"), f.alias("_f"))
    return (
        x.groupBy(F.col("l.overall").alias("_overall"), F.col("l.grp").alias("grp"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("n_flagged"))
        .select(F.lit(flag_name).alias("flag"), "grp", "n_rows", "n_flagged", (F.col("n_flagged") / F.col("n_rows")).alias("rate"))
    )


def every_cell(cells: DataFrame, rows: DataFrame, row: str, col: str, values) -> DataFrame:
    """`cells` (row, col and a value) with a row for each of `rows` and each of `values`; absent cells are null."""
    listed = F.array(*(F.lit(v).cast("string") for v in values)).cast("array<string>")
    return rows.select(row).distinct().select(row, F.explode(listed).alias(col)).join(cells, [row, col], "left")


def crosstab_long(df: DataFrame, row: str, col: str, values, by_name: str) -> DataFrame:
    """Zero-filled counts of `row` x `col` in long form, with the percent of each row's total."""
    counts = df.groupBy(row, F.col(col).cast("string").alias("col_value")).agg(F.count("*").alias("n_rows"))
    full = every_cell(counts, df, row, "col_value", values).withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("long")))
    total = F.sum("n_rows").over(Window.partitionBy(row))
    return full.select(
        F.lit(by_name).alias("by"), F.col(row).alias("category"), "col_value", "n_rows",
        safe_div(F.col("n_rows") * 100.0, total).alias("pct_of_category"),
    )


def weekly_by_category(panel: DataFrame, value: str, how: str, out: str, fill=None) -> DataFrame:
    """One row per (week, category) for every week and category present; `fill` replaces absent cells."""
    measure = (F.sum(value) if how == "sum" else F.avg(value)).cast("double")
    cells = keep(panel.groupBy("week_ending", "category").agg(measure.alias(out)))
    categories = [r[0] for r in cells.where("category is not null").select("category").distinct().orderBy("category").collect()]
    full = every_cell(cells, cells, "week_ending", "category", categories)
    return full if fill is None else full.withColumn(out, F.coalesce(out, F.lit(float(fill))))


def category_week(cat_rows: DataFrame) -> DataFrame:
    """Weekly units, SKUs on price promotion, mean distribution and mean discount of one category."""
    return cat_rows.groupBy("week_ending").agg(
        F.sum("units").alias("category_units"),
        F.count_if(F.col("price_promo")).cast("long").alias("promo_sku_count"),
        F.avg("prc_acv").alias("avg_acv"),
        F.avg("tpr_discount").alias("avg_discount"),
    )


def histogram(values: DataFrame, value: str, bins: int | Column, by: str | None = None) -> DataFrame:
    """Bins of equal width from the least to the greatest value, the last closed; empty ones have 0.

    With `by`, each group has bins of its own, and `bins` may depend on the group. Bin edges
    are least + i * width; a value is moved to the neighbouring bin when rounding put it on
    the wrong side of an edge. A range without width is widened by 0.5 each way.
    """
    v, group, last = F.col(value), F.col(by) if by else F.lit(0), F.col("_bins") - 1
    rows = values.where(v.isNotNull()).select(group.alias("_k"), v.alias("_v"))
    stats = rows.groupBy("_k").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("*").alias("_total"))
    wider = F.when(F.col("_lo") == F.col("_hi"), 0.5).otherwise(0.0)
    n_bins = (bins if isinstance(bins, Column) else F.lit(bins)).cast("int")
    stats = stats.withColumn(by or "_k", F.col("_k")).select("_k", n_bins.alias("_bins"), (F.col("_lo") - wider).alias("_lo"), (F.col("_hi") + wider).alias("_hi"), "_total")
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))

    def edge(i: Column) -> Column:
        return F.when(i > last, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    i = F.col("_i")
    placed = join_bounded(rows, stats, "_k").withColumn("_i", F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int"))
    placed = placed.withColumn("_i", F.least(F.greatest(i, F.lit(0)), last))
    placed = placed.withColumn("_i", F.when(F.col("_v") < edge(i), i - 1).when((F.col("_v") >= edge(i + 1)) & (i < last), i + 1).otherwise(i))
    counts = placed.groupBy("_k", "_i").agg(F.count("*").alias("n"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), last)).alias("_i"))
    full = grid.join(counts, ["_k", "_i"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return full.select(
        *([F.col("_k").alias(by)] if by else []), (i + 1).alias("bin"), edge(i).alias("lower"), edge(i + 1).alias("upper"), "n",
        (F.col("n") / (F.col("_total") * F.col("_w"))).alias("density"),
    )


def box_stats(values: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts per group."""
    rows = values.where(F.col(value).isNotNull())
    q = wide_quantiles(rows, value, [0.25, 0.5, 0.75], by=[by], names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = join_bounded(rows, q, by, "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    agg = joined.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    # Values outside the whiskers (the whiskers are the extreme values inside the fences).
    out = join_bounded(rows, agg.select(by, "whisker_low", "whisker_high"), by, "inner").groupBy(by).agg(
        F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).cast("long").alias("n_outliers")
    )
    return agg.join(out, by, "left").select(by, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers", "n")


def brand_sales(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.sum("sales").alias("sales"))


def concentration_curve(panel: DataFrame) -> DataFrame:
    """Brands by sales: rank (ties by brand), share and cumulative share."""
    sales = brand_sales(panel)
    total = sales.agg(F.sum("sales").alias("_t"))
    ranked = global_running_sum(sales, [F.desc("sales"), F.asc("brand")], "sales", rank="rank", total="_cum")
    out = ranked.withColumn("_k", F.lit(0)).join(total.withColumn("_k", F.lit(0)), "_k")
    return out.select(
        "brand", F.col("rank").cast("long"), "sales", (F.col("sales") / F.col("_t")).alias("share"),
        (F.col("_cum") / F.col("_t")).alias("cum_share"),
    )


def concentration_thresholds(curve: DataFrame, top=(5, 10, 20), shares=(0.5, 0.8, 0.95)) -> DataFrame:
    last = F.max("rank")
    aggs = [last.alias("_last")]
    for n in top:
        aggs.append(F.max(F.when(F.col("rank") == n, F.col("cum_share"))).alias(f"t{n}"))
    for i, p in enumerate(shares):
        aggs.append((F.count_if(F.col("cum_share") < p) + 1).cast("double").alias(f"b{i}"))
    aggs.append(F.max_by("cum_share", "rank").alias("_last_share"))
    row = curve.agg(*aggs)
    structs = [
        F.struct(F.lit("top_n").alias("kind"), F.lit(float(n)).alias("threshold"),
                 F.coalesce(F.col(f"t{n}"), F.col("_last_share")).alias("value"))
        for n in top
    ] + [F.struct(F.lit("brands_for").alias("kind"), F.lit(float(p)).alias("threshold"), F.col(f"b{i}").alias("value")) for i, p in enumerate(shares)]
    return row.select(F.inline(F.array(*structs)))


def ranked_totals(rows: DataFrame, key: str = "upc", measure: str = "units") -> DataFrame:
    totals = rows.groupBy(key).agg(F.sum(measure).alias(f"total_{measure}"))
    return global_rank(totals, [F.asc(f"total_{measure}"), F.asc(key)], "rank").select(key, f"total_{measure}", "rank")


def every_nth_week(weekly: DataFrame, n: int = 8) -> DataFrame:
    """Weeks 1, 1 + n, 1 + 2n, ... in date order, sales rounded half to even."""
    weeks = weekly.select("week_ending").distinct()
    # One row per week: a small table, numbered in date order.
    numbered = weeks.withColumn("_wk", F.row_number().over(Window.orderBy("week_ending")))
    kept = numbered.where((F.col("_wk") - 1) % n == 0).select("week_ending")
    return weekly.join(F.broadcast(kept), "week_ending", "left_semi").select(
        "week_ending", "category", F.bround("sales", 0).alias("sales")
    )


def top_k(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The k keys with the largest sum of `measure`, ties by key; ranked 1..k."""
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(measure).alias(measure))
    top = totals.orderBy(F.desc(measure), F.asc(key)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc(measure), F.asc(key))).cast("int").alias("rank"), key, measure)


def top_values(df: DataFrame, col: str, k: int, exclude=()) -> DataFrame:
    rows = df.where(F.col(col).isNotNull())
    if exclude:
        rows = rows.where(~F.col(col).isin(list(exclude)))
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc(col)).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc(col))
    return top.select(
        F.lit(col).alias("column_name"), F.row_number().over(w).cast("int").alias("rank"), F.col(col).alias("value"), "n_rows"
    )


def sales_outliers(panel: DataFrame, q: float = 0.999, k: int = 10) -> DataFrame:
    """The k largest rows strictly above the q-th sales percentile."""
    cut = exact_quantiles(panel, "sales", [q]).select(F.col("quantile").alias("_cut"))
    above = panel.join(F.broadcast(cut), F.col("sales") > F.col("_cut"), "inner")
    order = [F.desc("sales"), F.asc("upc"), F.asc("week_ending")]
    top = above.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "upc", "week_ending", "brand", "category", "units", "aup", "sales",
    )


def sample_rows(rows: DataFrame, n: int = 8000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of the key (same in any layout)."""
    h = F.xxhash64(F.lit(seed), F.col("upc"), F.col("week_ending"))
    return rows.withColumn("_h", h).orderBy("_h", "upc", "week_ending").limit(n).drop("_h")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    vals = df.select(col).distinct()
    # One row per distinct value: a small table ordered once.
    w = Window.orderBy(F.asc_nulls_last(col))
    return vals.select(F.row_number().over(w).cast("int").alias("ordinal"), col)


def key_findings(panel: DataFrame, focus_category: str = "WATER") -> DataFrame:
    total = panel.agg(
        F.sum("sales").alias("total_sales"),
        F.sum(F.when(F.col("category") == focus_category, F.col("sales")).otherwise(0.0)).alias("_focus"),
        F.avg(F.col("promo_flag").cast("double")).alias("promo_rate"),
        F.avg(is_true(F.col("sales") == 0).cast("double")).alias("zero_sales_rate"),
        F.avg("aup").alias("mean_aup"),
        F.avg("prc_acv").alias("mean_acv"),
    )
    top5 = top_k(panel, "brand", "sales", 5).agg(F.sum("sales").alias("_top5"))
    curve = concentration_curve(panel)
    b80 = curve.agg((F.count_if(F.col("cum_share") < 0.8) + 1).cast("long").alias("brands_for_80"))
    med_aup = wide_quantiles(panel, "aup", [0.5], names=["median_aup"])
    med_acv = wide_quantiles(panel, "prc_acv", [0.5], names=["median_acv"])
    med_disc = wide_quantiles(panel.where(F.col("tpr_discount") > 0), "tpr_discount", [0.5], names=["median_discount"])
    out = one_row(total, top5, b80, med_aup, med_acv, med_disc)
    return out.select(
        "total_sales",
        safe_div("_focus", "total_sales").alias("water_share"),
        safe_div("_top5", "total_sales").alias("top5_brand_share"),
        "brands_for_80", "promo_rate", "zero_sales_rate", "median_aup", "mean_aup", "median_acv", "mean_acv", "median_discount",
    )
