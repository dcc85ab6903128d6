"""Whole-study jobs: the cannibalization study with its exported tables, and the profile report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.plans import cannibalization as can
from promolens.plans import models as md
from promolens.plans import profiling as pr
from promolens.plans.frames import study_frames
from promolens.session import stored
from promolens.sources.csv_io import write_csv
from promolens.sources.output import output_path, source_tag
from promolens.sources.tables import sales_panel

# Result tables that are exported, with whether each is small enough for one file.
STUDY_TABLES = [
    ("cannibalization_events", can.cannibalization_events, False),
    ("cannibalization_summary", can.cannibalization_summary, True),
    ("cannibalization_segment_rollup", can.segment_cannibalization_rollup, True),
    ("cannibalization_brand_rollup", can.brand_cannibalization_rollup, True),
    ("grouping_hierarchy_coverage", can.hierarchy_coverage, True),
    ("cannibalization_signal_method_comparison", md.signal_comparison, True),
    ("sku_summary", pr.sku_summary, False),
    ("brand_summary", pr.brand_summary, True),
    ("segment_summary", pr.segment_summary, True),
    ("elasticity_method_comparison", md.elasticity_comparison, True),
]
STUDY_EXTRAS = [
    ("sign_test", md.sign_test, True),
    ("wilcoxon_test", md.wilcoxon_test, True),
    ("stockout_sensitivity", md.stockout_sensitivity, True),
    ("baseline_model", can.baseline_model, True),
    ("lift_by_promo", can.lift_by_promo, True),
]

# Tables of the profile: those of the rows as delivered, and those that start from the clean panel.
DELIVERY_PROFILE = [
    ("dataset_overview", pr.dataset_overview), ("null_profile", pr.null_profile),
    ("row_null_distribution", pr.row_null_distribution), ("duplicate_rows", pr.duplicate_rows),
]
PANEL_PROFILE = [
    ("time_coverage", pr.time_coverage), ("value_counts", pr.value_counts), ("numeric_summary", pr.numeric_summary),
    ("price_by_category", pr.price_by_category), ("redundant_columns", pr.redundant_columns),
    ("reconcile_components", pr.reconcile_components), ("zero_sales_profile", pr.zero_sales_profile),
    ("category_summary", pr.category_summary), ("concentration_curve", pr.concentration_curve),
    ("concentration_thresholds", pr.concentration_thresholds), ("weekly_sales", pr.weekly_sales),
    ("weekly_seasonality", pr.weekly_seasonality), ("category_promo_crosstab", pr.category_promo_crosstab),
    ("price_histogram", pr.price_histogram), ("box_stats", pr.box_stats), ("correlation_matrix", pr.correlation_matrix),
    ("top_brands", pr.top_brands), ("top_values", pr.top_values), ("sample_rows", pr.sample_rows),
    ("key_findings", pr.key_findings), ("analysis_subset_counts", pr.analysis_subset_counts),
]


def export_tables(spark: SparkSession, tables, out_dir: str) -> DataFrame:
    """Write each (name, DataFrame, single_file) as a CSV folder with a header; returns the manifest.

    The row count is read back from the written files.
    """
    from promolens.sources.csv_io import read_csv

    manifest = []
    for name, df, single in tables:
        path = f"{out_dir}/{name}"
        write_csv(df, path, single_file=single)
        n = read_csv(spark, path, df.schema).count()
        manifest.append((name, path, n))
    return spark.createDataFrame(manifest, "table_name string, path string, n_rows long")


def export_study(spark: SparkSession, data_dir: str, tables, folder: str) -> DataFrame:
    """Build the study once and export `tables` from it, next to those of the panel."""
    study = study_frames(spark, data_dir)
    built = [(name, job(spark, data_dir, study), single) for name, job, single in tables]
    return export_tables(spark, built, output_path(spark, source_tag(data_dir), folder))


def export_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's result tables written as CSV folders with a header row; one manifest row per table."""
    return export_study(spark, data_dir, STUDY_TABLES, "results")


def cannibalization_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole study from raw panel to events, summary, roll-ups, tests and exported tables.

    Returns the manifest of every exported table.
    """
    return export_study(spark, data_dir, STUDY_TABLES + STUDY_EXTRAS, "study")


def profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table behind the data-quality and market-structure report, exported; returns the manifest."""
    out_dir = output_path(spark, source_tag(data_dir), "profile")
    panel = stored(sales_panel(spark, data_dir))
    tables = [(name, job(spark, data_dir), False) for name, job in DELIVERY_PROFILE]
    tables += [(name, job(spark, data_dir, panel), False) for name, job in PANEL_PROFILE]
    return export_tables(spark, tables, out_dir)
