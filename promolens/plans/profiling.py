"""Jobs of the data-quality and market-structure profile.

Several jobs in a row may share one `panel`, the clean panel that they start from, or one
`study`, whose scoped rows they then use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators import market as mk
from promolens.operators import profile as pf
from promolens.operators.features import analysis_subsets, flag_price_promo
from promolens.operators.timeseries import stockout_screen
from promolens.plans.frames import StudyFrames, model_frame, scoped_rows
from promolens.session import stored
from promolens.sources.tables import DELIVERY_COLUMNS, read_sales_rows, read_table, sales_panel

FOCUS_CATEGORY = "WATER"


def zero_sales_profile(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Count and share of zero-sales rows overall, by category and by promotion flag."""
    return pf.zero_sales_profile(panel or sales_panel(spark, data_dir))


def scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, SKUs, brands and dates after scoping and after eligibility, by segment and category."""
    from pyspark.sql import Window

    scoped = scoped_rows(spark, data_dir, ["upc", "week_ending", "segment_tag", "category", "brand", "promo_flag",
                                           "tpr_discount", "any_promo_prc_acv", "price_decr_only_prc_acv"])
    scoped = scoped.withColumn("_elig", F.count(F.lit(1)).over(Window.partitionBy("upc")) >= 20)
    stages = F.array(F.lit("scoped"), F.when(F.col("_elig"), F.lit("eligible")))
    levels = F.array(
        F.struct(F.col("segment").alias("s"), F.col("category").alias("c"), F.lit(False).alias("t")),
        F.struct(F.col("segment").alias("s"), F.lit(None).cast("string").alias("c"), F.lit(True).alias("t")),
        F.struct(F.lit(None).cast("string").alias("s"), F.lit(None).cast("string").alias("c"), F.lit(True).alias("t")),
    )
    x = scoped.select("upc", "brand", "week_ending", F.explode(stages).alias("stage"), F.explode(levels).alias("l"))
    x = x.where(F.col("stage").isNotNull())
    return x.groupBy("stage", F.col("l.s").alias("segment"), F.col("l.c").alias("category"), F.col("l.t").alias("is_total")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("upc").cast("long").alias("n_skus"),
        F.count_distinct("brand").cast("long").alias("n_brands"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
    )


def category_summary(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Sales, units, prices, brands and SKUs per category with its share of categorised sales."""
    return mk.category_summary(panel or sales_panel(spark, data_dir))


def _scoped_all(spark, data_dir, study=None):
    if study:
        return study.scoped
    return scoped_rows(spark, data_dir, ["upc", "week_ending", "segment_tag", "item", "brand", "flavor", "pack_type",
                                         "sales", "units", "aup", "promo_flag", "tpr_discount", "any_promo_prc_acv",
                                         "price_decr_only_prc_acv"])


def sku_summary(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Per-SKU sales, units, weeks, promotion weeks and mean price in the scoped panel."""
    return mk.sku_summary(_scoped_all(spark, data_dir, study))


def brand_summary(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Sales, SKU count and mean price per brand in the scoped panel."""
    return mk.brand_summary(_scoped_all(spark, data_dir, study))


def segment_summary(spark: SparkSession, data_dir: str, study: StudyFrames | None = None) -> DataFrame:
    """Sales, units, SKUs, brands, price, pure-promotion share and sales share per segment."""
    return mk.segment_summary(_scoped_all(spark, data_dir, study))


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion by category, pure promotion by segment and possible stockout by segment."""
    panel = sales_panel(spark, data_dir, lambda rows: rows.where("category is not null"))
    promo = mk.flag_rate(panel, "promo_flag", "promo_flag", "category")
    pure = mk.flag_rate(_scoped_all(spark, data_dir), "pure_price_promo", "pure_price_promo", "segment")
    stock = stockout_screen(model_frame(spark, data_dir))
    stock_rate = mk.flag_rate(stock, "possible_stockout_flag", F.col("possible_stockout_flag").cast("int"), "segment")
    return promo.unionByName(pure).unionByName(stock_rate)


def category_promo_crosstab(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Zero-filled counts by category and promotion flag, and by category and pack type."""
    panel = panel.where("category is not null") if panel else sales_panel(spark, data_dir, lambda rows: rows.where("category is not null"))
    packs = [r[0] for r in panel.where(F.col("pack_type").isNotNull()).select("pack_type").distinct().orderBy("pack_type").collect()]
    promo = mk.crosstab_long(panel.where(F.col("promo_flag").isin(0, 1)), "category", "promo_flag", [0, 1], "promo_flag")
    pack = mk.crosstab_long(panel.where(F.col("pack_type").isNotNull()), "category", "pack_type", packs, "pack_type")
    return promo.unionByName(pack)


def weekly_sales(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Sales per week and category, zero where a category sold nothing that week."""
    return mk.weekly_by_category(panel or sales_panel(spark, data_dir), "sales", "sum", "sales", fill=0.0)


def weekly_seasonality(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Mean seasonality index per week and category, null where there is no value."""
    return mk.weekly_by_category(panel or sales_panel(spark, data_dir), "seasonality_index", "avg", "mean_index")


def focus_rows(spark: SparkSession, data_dir: str, category: str = FOCUS_CATEGORY, columns: list[str] | None = None) -> DataFrame:
    """Panel rows of one category chosen by name, with the looser price-promotion flag; all columns, or those named."""
    return flag_price_promo(sales_panel(spark, data_dir, lambda rows: rows.select(*columns or rows.columns).where(F.col("category") == category)))


def category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units, SKUs on price promotion, mean distribution and discount of the focus category."""
    return mk.category_week(focus_rows(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline facts of the delivered panel."""
    files = read_table(spark, data_dir, "src_shard").agg(F.count(F.lit(1)).alias("n_files"))
    return pf.dataset_overview(read_sales_rows(spark, data_dir), files, DELIVERY_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent per column with nulls, with a severity label."""
    return pf.null_profile(read_sales_rows(spark, data_dir))


def row_null_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by number of null fields."""
    return pf.row_null_distribution(read_sales_rows(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeat rows, repeated SKU-weeks and distinct SKU-weeks as delivered."""
    return pf.duplicate_rows(read_sales_rows(spark, data_dir))


def time_coverage(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Distinct weeks and rows per supplied year."""
    return pf.time_coverage(panel or sales_panel(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Distinct count and ten most frequent values of each categorical column."""
    return pf.value_counts(panel or sales_panel(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the numeric measures."""
    return pf.numeric_summary(panel or sales_panel(spark, data_dir))


def price_by_category(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Summary statistics of price, positive discount and seasonality per category."""
    return pf.price_by_category(panel or sales_panel(spark, data_dir))


def redundant_columns(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Whether acv repeats prc_acv and no-promotion price repeats the base price."""
    return pf.redundant_columns(panel or sales_panel(spark, data_dir))


def reconcile_components(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Largest gap between promoted distribution and the sum of its four mechanisms."""
    return pf.reconcile_components(panel or sales_panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Pairwise Pearson correlation of the main measures."""
    return pf.correlation_matrix(panel or sales_panel(spark, data_dir))


def _priced(panel, cap):
    rows = panel.where(F.col("category").isNotNull() & (F.col("aup") > 0))
    return rows.select("category", F.least(F.col("aup"), F.lit(float(cap))).alias("price"))


def price_histogram(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """80-bin histogram of unit price capped at 60 over priced categorised rows."""
    return mk.histogram(_priced(panel or sales_panel(spark, data_dir), 60), "price", 80)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of discount, price with and without promotion, distribution, log sales and log units."""
    listed, sold = F.col("category").isNotNull(), (F.col("sales") > 0) & (F.col("units") > 0)
    series = {
        "discount": (listed & (F.col("tpr_discount") > 0), F.least("tpr_discount", F.lit(60.0)), 60),
        "price_promo": (listed & (F.col("promo_flag") == 1), F.least("aup", F.lit(30.0)), 60),
        "price_no_promo": (listed & (F.col("promo_flag") == 0), F.least("aup", F.lit(30.0)), 60),
        "distribution": (listed, F.least("prc_acv", F.lit(95.0)), 80),
        "log_sales": (sold, F.log1p("sales"), 80),
        "log_units": (sold, F.log1p("units"), 80),
    }
    capped = {"aup": "price_promo price_no_promo", "tpr_discount": "discount", "prc_acv": "distribution"}
    missing = {name: F.col(column).isNull() for column, names in capped.items() for name in names.split()}
    pairs = [F.when(where & ~missing.get(name, F.lit(False)), F.struct(F.lit(name).alias("series"), v.alias("value"))) for name, (where, v, _) in series.items()]
    panel = sales_panel(spark, data_dir, lambda rows: rows.select("upc", "week_ending", "category", "tpr_discount", "aup", "promo_flag", "prc_acv", "sales", "units"))
    values = panel.select(F.explode(F.array_compact(F.array(*pairs))).alias("pair")).select("pair.*")
    bins = F.element_at(F.create_map(*(F.lit(x) for name, (_, _, n) in series.items() for x in (name, n))), F.col("series"))
    return mk.histogram(values, "value", bins, by="series")


def box_stats(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Box-plot numbers of unit price capped at 50 per category."""
    return mk.box_stats(_priced(panel or sales_panel(spark, data_dir), 50), "price", "category")


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of distribution per category, and of the focus category's units under four conditions."""
    columns = ["upc", "week_ending", "category", "prc_acv", "units", "price_decr_only_prc_acv", "outer_pack_size", "seasonality_peak_flag", "Holiday_clubbed"]
    # Each comparison reads the panel several times, so its repeats are removed once.
    panel = stored(sales_panel(spark, data_dir, lambda rows: rows.select(*columns).where("category is not null")))
    focus = flag_price_promo(panel.where(F.col("category") == FOCUS_CATEGORY)).withColumn("price_promo", F.col("price_promo").cast("boolean"))
    comparisons = [(panel, "prc_acv", "category")] + [(focus, "units", by) for by in ("price_promo", "outer_pack_size", "seasonality_peak_flag", "Holiday_clubbed")]
    parts = [
        mk.box_stats(rows.select(measure, F.col(by).cast("string").alias("level")), measure, "level").select(
            F.lit(measure).alias("measure"), F.lit(by).alias("by"), "level", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
        )
        for rows, measure, by in comparisons
    ]
    return reduce(DataFrame.unionByName, parts)


def brand_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands spelled in several ways that differ only by case or trailing blanks."""
    panel = sales_panel(spark, data_dir, lambda rows: rows.select("upc", "week_ending", "brand"))
    spellings = panel.groupBy("brand", "upc").count().groupBy("brand").agg(F.count("*").alias("n_skus"), F.sum("count").alias("n_rows"))
    keyed = spellings.withColumn("brand_key", F.upper(F.rtrim("brand")))
    shared = keyed.groupBy("brand_key").count().where("count > 1").select("brand_key")
    return keyed.join(shared, "brand_key").select("brand_key", "brand", "n_skus", "n_rows")


def key_findings(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Headline numbers of the profile."""
    return mk.key_findings(panel or sales_panel(spark, data_dir), FOCUS_CATEGORY)


def concentration_curve(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Brands ranked by sales with share and cumulative share."""
    return mk.concentration_curve(panel or sales_panel(spark, data_dir))


def concentration_thresholds(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Top-5/10/20 brand shares and brands needed for 50/80/95 percent of sales."""
    return mk.concentration_thresholds(mk.concentration_curve(panel or sales_panel(spark, data_dir)))


def ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per SKU of the focus category, ranked from lowest."""
    return mk.ranked_totals(sales_panel(spark, data_dir, lambda rows: rows.where(F.col("category") == FOCUS_CATEGORY)))


def every_nth_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eighth week of weekly category sales, rounded."""
    return mk.every_nth_week(weekly_sales(spark, data_dir), 8)


def top_brands(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """The twenty brands with most sales."""
    return mk.top_k(panel or sales_panel(spark, data_dir), "brand", "sales", 20)


def top_values(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Most frequent package materials and most frequent named holidays."""
    panel = panel or sales_panel(spark, data_dir)
    return mk.top_values(panel, "package_material_substance", 8).unionByName(
        mk.top_values(panel, "Holiday", 12, exclude=["No Holiday"])
    )


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest sales rows above the 99.9th sales percentile."""
    return mk.sales_outliers(sales_panel(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """A reproducible hash-chosen sample of 8,000 selling rows with capped price and log sales."""
    panel = panel or sales_panel(spark, data_dir)
    rows = panel.where(
        (F.col("sales") > 0) & (F.col("units") > 0) & (F.col("aup") > 0) & F.col("category").isNotNull()
    ).select(
        "upc", "week_ending", "category", F.least(F.col("aup"), F.lit(40.0)).alias("price"),
        F.log1p(F.col("sales")).alias("log_sales"),
    )
    return mk.sample_rows(rows, 8000, 42)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct categories, null last."""
    return mk.distinct_values(read_sales_rows(spark, data_dir), "category")


def analysis_subset_counts(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Rows of each named analysis population of the profile."""
    return pf.analysis_subset_counts(panel or sales_panel(spark, data_dir), analysis_subsets())


def approx_distinct_skus_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct SKUs and weeks per brand (HyperLogLog++, 1% relative deviation)."""
    return pf.approx_distinct_by(read_sales_rows(spark, data_dir), "brand")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of unit price per category from mergeable sketches."""
    return pf.approx_quantiles(sales_panel(spark, data_dir), "aup", "category", [i / 10 for i in range(1, 10)])


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# some of the profile queries return; the tests compare the Spark jobs with them.
PANEL_CTE = "panel AS (SELECT DISTINCT ON (upc, week_ending) * FROM pos_week)"

TIME_COVERAGE_SQL = f"""
WITH {PANEL_CTE}
SELECT year, COUNT(DISTINCT week_ending) AS n_weeks, COUNT(*) AS n_rows
FROM panel GROUP BY year
"""

DUPLICATE_ROWS_SQL = """
SELECT
  (SELECT COUNT(*) FROM pos_week) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pos_week)) AS dup_rows,
  (SELECT COUNT(*) FROM pos_week) - (SELECT COUNT(*) FROM (SELECT DISTINCT upc, week_ending FROM pos_week)) AS dup_keys,
  (SELECT COUNT(*) FROM (SELECT DISTINCT upc, week_ending FROM pos_week)) AS distinct_keys
"""

ZERO_SALES_PROFILE_SQL = f"""
WITH {PANEL_CTE},
levels AS (
  SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS grp, sales FROM panel
  UNION ALL SELECT 'category', category, sales FROM panel
  UNION ALL SELECT 'promo_flag', CAST(promo_flag AS VARCHAR), sales FROM panel
)
SELECT level, grp, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE sales = 0) AS n_zero,
       COUNT(*) FILTER (WHERE sales = 0) / COUNT(*) AS zero_share
FROM levels GROUP BY level, grp
"""

WEEKLY_SALES_SQL = f"""
WITH {PANEL_CTE},
rows AS (SELECT week_ending, category, sales FROM panel WHERE category IS NOT NULL),
weeks AS (SELECT DISTINCT week_ending FROM rows),
cats AS (SELECT DISTINCT category FROM rows)
SELECT w.week_ending, c.category, COALESCE(SUM(r.sales), 0.0) AS sales
FROM weeks w CROSS JOIN cats c
LEFT JOIN rows r ON r.week_ending = w.week_ending AND r.category = c.category
GROUP BY w.week_ending, c.category
"""
