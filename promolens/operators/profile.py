"""Data-quality profile of the sales panel.

Each function is one or two aggregations over the panel: column-wise null and
duplicate counts, value frequencies, numeric summaries with exact quartiles,
correlations, and checks that related columns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import is_true, safe_div
from promolens.operators.quantiles import exact_quantiles

NUMERIC_MEASURES = [
    "sales", "units", "eq", "aup", "median_baseprice", "avg_eq_price", "tpr_discount", "acv", "prc_acv",
    "tdp", "avg_of_items", "base_size", "outer_pack_size", "seasonality_index",
]
CORRELATION_MEASURES = ["sales", "units", "eq", "aup", "tpr_discount", "prc_acv", "tdp", "base_size", "seasonality_index"]
CATEGORICAL_COLUMNS = [
    "category", "segment_tag", "segment_alias", "brand", "flavor", "pack_type", "package_material_substance",
    "package_general_shape", "markets", "Holiday", "outer_pack_size", "promo_flag", "seasonality_peak_flag",
]
PROMO_PARTS = ["disp_wo_feat_prc_acv", "feat_wo_disp_prc_acv", "feat_n_disp_prc_acv", "price_decr_only_prc_acv"]
REDUNDANT_PAIRS = [("acv", "prc_acv"), ("no_promo_unit_price", "median_baseprice")]
NULL_BUCKETS = [("0", 0, 0), ("1-5", 1, 5), ("6-20", 6, 20), ("21+", 21, None)]


def long_form(df: DataFrame, cols, name: str = "measure", value: str = "value", keep=(), cast: str = "double") -> DataFrame:
    """Unpivot `cols` into (name, value) rows, keeping `keep` columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), df[f"`{c}`"].cast(cast).alias("v")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, F.col("_p.n").alias(name), F.col("_p.v").alias(value))


def one_row(*frames: DataFrame) -> DataFrame:
    """Join one-row frames side by side."""
    out = frames[0].withColumn("_k", F.lit(0))
    for f in frames[1:]:
        out = out.join(f.withColumn("_k", F.lit(0)), "_k", "left")
    return out.drop("_k")


def zero_sales_profile(panel: DataFrame) -> DataFrame:
    """Zero-sales rows overall, per category (null its own group) and per promotion flag; one scan."""
    levels = F.array(
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("grp")),
        F.struct(F.lit("category").alias("level"), F.col("category").alias("grp")),
        F.struct(F.lit("promo_flag").alias("level"), F.col("promo_flag").cast("string").alias("grp")),
    )
    x = panel.select(F.explode(levels).alias("l"), (F.col("sales") == 0).alias("_z"))
    return (
        x.groupBy(F.col("l.level").alias("level"), F.col("l.grp").alias("grp"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_if(F.col("_z")).cast("long").alias("n_zero"))
        .withColumn("zero_share", F.col("n_zero") / F.col("n_rows"))
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Null count and percent per column with any null; severity all / high / some."""
    n = F.count(F.lit(1))
    counts = rows.agg(n.alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns])
    long = long_form(counts, rows.columns, "column_name", "null_count", keep=["_rows"], cast="long")
    pct = F.col("null_count") * 100.0 / F.col("_rows")
    return long.where(F.col("null_count") > 0).select(
        "column_name",
        "null_count",
        F.round(pct, 1).alias("null_pct"),
        F.when(F.col("null_count") == F.col("_rows"), "all").when(pct > 50, "high").otherwise("some").alias("severity"),
    )


def row_null_distribution(rows: DataFrame) -> DataFrame:
    """Rows by number of null fields in buckets 0, 1-5, 6-20, 21+ (all four always present)."""
    nulls = sum(F.col(c).isNull().cast("int") for c in rows.columns)
    x = rows.select(nulls.alias("_k"))
    aggs = [F.count(F.lit(1)).alias("_all")]
    for label, lo, hi in NULL_BUCKETS:
        cond = F.col("_k") >= lo if hi is None else F.col("_k").between(lo, hi)
        aggs.append(F.count_if(cond).alias(label))
    counts = x.agg(*aggs)
    long = long_form(counts, [b[0] for b in NULL_BUCKETS], "bucket", "n_rows", keep=["_all"], cast="long")
    return long.select("bucket", "n_rows", (F.col("n_rows") * 100.0 / F.col("_all")).alias("pct_rows"))


def duplicate_rows(rows: DataFrame, key=("upc", "week_ending")) -> DataFrame:
    """Rows beyond the first copy (whole row; nulls equal) and beyond the first per key."""
    whole = rows.groupBy(*rows.columns).count().agg(F.sum(F.col("count") - 1).cast("long").alias("dup_rows"))
    keys = rows.groupBy(*key).count().agg(
        F.sum(F.col("count") - 1).cast("long").alias("dup_keys"), F.count(F.lit(1)).cast("long").alias("distinct_keys")
    )
    return one_row(whole, keys).select(
        F.coalesce("dup_rows", F.lit(0)).cast("long").alias("dup_rows"),
        F.coalesce("dup_keys", F.lit(0)).cast("long").alias("dup_keys"),
        "distinct_keys",
    )


def time_coverage(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year").agg(
        F.count_distinct("week_ending").cast("long").alias("n_weeks"), F.count(F.lit(1)).cast("long").alias("n_rows")
    )


def value_counts(panel: DataFrame, cols=None, k: int = 10) -> DataFrame:
    """Ten most frequent values per column, null counted as a value; distinct non-null count."""
    cols = cols or CATEGORICAL_COLUMNS
    long = long_form(panel, cols, "column_name", "value", cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "n_distinct", F.count("value").over(Window.partitionBy("column_name")).cast("long")
    )
    return ranked.where(F.col("rank") <= k).select("column_name", "rank", "value", "n_rows", "n_distinct")


def summarise(long: DataFrame, by, value: str = "value") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group."""
    by = list(by)
    base = long.where(F.col(value).isNotNull())
    moments = base.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    q = exact_quantiles(base, value, [0.25, 0.5, 0.75], by=by)
    wide = q.groupBy(*by).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]]
    )
    out = moments.join(wide, by, "left")
    std = F.when(F.col("count") >= 2, F.col("std"))
    return out.select(*by, "count", "mean", std.alias("std"), "min", "p25", "p50", "p75", "max")


def numeric_summary(panel: DataFrame, cols=None) -> DataFrame:
    return summarise(long_form(panel, cols or NUMERIC_MEASURES), ["measure"])


def price_by_category(panel: DataFrame) -> DataFrame:
    """Summary of price, positive discount and seasonality per non-null category."""
    rows = panel.where(F.col("category").isNotNull()).select(
        "category",
        "aup",
        F.when(F.col("tpr_discount") > 0, F.col("tpr_discount")).alias("tpr_discount"),
        "seasonality_index",
    )
    return summarise(long_form(rows, ["aup", "tpr_discount", "seasonality_index"], keep=["category"]), ["category", "measure"])


def redundant_columns(panel: DataFrame, pairs=None) -> DataFrame:
    """Whether column a merely repeats column b (asymmetric: nulls of b where a is set fail)."""
    pairs = pairs or REDUNDANT_PAIRS
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [F.count_if(is_true(F.col(a) == F.col(b))).alias(f"e{i}"), F.count(a).alias(f"n{i}")]
    row = panel.agg(*aggs)
    parts = F.array(
        *[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"e{i}").alias("n_equal"), F.col(f"n{i}").alias("n_a"))
          for i, (a, b) in enumerate(pairs)]
    )
    return row.select(F.inline(parts)).select(
        "col_a", "col_b", F.col("n_equal").cast("long"), F.col("n_a").cast("long"), (F.col("n_equal") == F.col("n_a")).alias("redundant")
    )


def reconcile_components(panel: DataFrame, total: str = "any_promo_prc_acv", parts=None, tol: float = 0.011) -> DataFrame:
    parts = parts or PROMO_PARTS
    gap = F.col(total) - sum(F.coalesce(F.col(p), F.lit(0.0)) for p in parts)
    rows = panel.where(F.col(total).isNotNull()).select(F.abs(gap).alias("_g"))
    return rows.agg(
        F.max("_g").alias("max_abs_gap"),
        F.count(F.lit(1)).cast("long").alias("n_checked"),
        F.count_if(F.col("_g") > tol).cast("long").alias("n_off"),
    )


def correlation_matrix(panel: DataFrame, cols=None) -> DataFrame:
    """Pearson r of each ordered pair (a before b), over rows where both are present."""
    cols = cols or CORRELATION_MEASURES
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [
            F.covar_pop(a, b).alias(f"c{i}"),
            F.var_pop(F.when(both, F.col(a))).alias(f"va{i}"),
            F.var_pop(F.when(both, F.col(b))).alias(f"vb{i}"),
            F.count_if(both).alias(f"n{i}"),
        ]
    row = panel.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(F.col(f"n{i}") >= 2, F.try_divide(F.col(f"c{i}"), F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}"))))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r"), F.col(f"n{i}").cast("long").alias("n")))
    return row.select(F.inline(F.array(*structs)))


def analysis_subset_counts(panel: DataFrame, subsets) -> DataFrame:
    row = panel.agg(*[F.count_if(pred).alias(name) for name, pred in subsets])
    return long_form(row, [n for n, _ in subsets], "population", "n_rows", cast="long")


def dataset_overview(rows: DataFrame, n_files: DataFrame, delivery_cols=("src_file", "load_ts")) -> DataFrame:
    """Headline facts of the delivered rows; `n_files` is a one-row frame with the shard count."""
    n_columns = len([c for c in rows.columns if c not in delivery_cols])
    facts = rows.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(n_columns).cast("long").alias("n_columns"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
        F.array_join(F.transform(F.array_sort(F.collect_set("year")), lambda y: y.cast("string")), ", ").alias("years"),
        F.count_distinct("week_ending").cast("long").alias("n_weeks"),
        F.count_distinct("upc").cast("long").alias("n_skus"),
        F.count_distinct("item").cast("long").alias("n_items"),
        F.count_distinct("brand").cast("long").alias("n_brands"),
        F.array_join(F.array_sort(F.collect_set("markets")), ", ").alias("markets"),
        F.sum("sales").alias("total_sales"),
    )
    out = one_row(facts, n_files)
    return out.select(
        "n_rows", "n_columns", F.col("n_files").cast("long"), "first_week", "last_week", "years", "n_weeks", "n_skus",
        "n_items", "n_brands", "markets", "total_sales",
    )


def approx_distinct_by(rows: DataFrame, by: str, rsd: float = 0.01) -> DataFrame:
    return rows.groupBy(by).agg(
        F.approx_count_distinct("upc", rsd).cast("long").alias("approx_skus"),
        F.approx_count_distinct("week_ending", rsd).cast("long").alias("approx_weeks"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


def approx_quantiles(panel: DataFrame, value: str, by: str, probs, accuracy: int = 10_000) -> DataFrame:
    rows = panel.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    agg = rows.groupBy(by).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(by, F.posexplode("_q").alias("_i", "value")).select(
        by, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("q"), "value"
    )


def safe_share(a, b):
    return safe_div(a, b)
