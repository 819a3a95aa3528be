"""Scheduled multi-step jobs: the full analysis run, dashboard refresh and report suite.

Each job materialises its intermediate tables once in a run folder (which
also cuts lineage, so a lost executor recomputes from stored tables rather
than from the raw inputs), writes every output, and returns one row per
output with its row count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.order_fact import order_fact_split
from basketlens.operators.star import FACT_COLUMNS, Star, build_star
from basketlens.plans import (
    customer_reports, dashboard, marts, pipeline, publish, quality_reports, reports, stat_tests,
)
from basketlens.operators.common import at_once, run_folder, stored
from basketlens.plans.ingest import ingest_extract_files
from basketlens.plans.segmentation import segment_customers
from basketlens.sources import tables


def _store(spark: SparkSession, outputs: dict, out_dir: str) -> DataFrame:
    def write(name: str, df: DataFrame) -> tuple:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()
    return spark.createDataFrame(at_once(spark, write, outputs.items()), "output string, rows bigint")


def stored_fact(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The line-level fact, written once and read back for every report."""
    ready = publish.analysis_ready_job(spark, data_dir, out_dir)
    fact, dropped = order_fact_split(tables.order_lines(spark, data_dir), ready)
    dropped.write.mode("overwrite").parquet(os.path.join(out_dir, "order_fact_dropped"))
    fact.write.mode("overwrite").parquet(os.path.join(out_dir, "order_fact"))
    return spark.read.parquet(os.path.join(out_dir, "order_fact"))


def sql_report_suite_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    fact = stored_fact(spark, data_dir, out_dir)
    outputs = {name: fn(fact) for name, fn in reports.SQL_REPORTS.items()}
    return _store(spark, outputs, os.path.join(out_dir, "reports"))


def dashboard_refresh_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Reload the star with declared types, then recompute every dataset and card."""
    fact = stored_fact(spark, data_dir, out_dir)
    ready = spark.read.parquet(os.path.join(out_dir, "analysis_ready"))
    star = publish.publish_star(spark, build_star(ready), os.path.join(out_dir, "star"))
    typed = Star(**{name: spark.read.schema(df.schema).parquet(os.path.join(out_dir, "star", name))
                    for name, df in star.tables().items()})
    if typed.fact_purchase.columns != FACT_COLUMNS:
        raise RuntimeError("reloaded fact does not have the declared columns")
    outputs = {
        "kpi_cards": dashboard.kpi_cards_report(fact),
        "value_by_age_band": dashboard.value_by_age_band_report(fact),
        "customer_value_points": dashboard.customer_value_points_report(fact),
        "segment_age_matrix": dashboard.segment_age_matrix_report(fact),
        "segment_shares": dashboard.segment_shares_report(fact),
        "engagement_value": dashboard.engagement_value_report(fact),
        "category_item_matrix": dashboard.category_item_matrix_report(fact),
        "revenue_by_location": dashboard.revenue_by_location_report(fact),
        "top_ranked_members": dashboard.top_ranked_members_report(fact),
        "high_value_measures": dashboard.high_value_measures_report(fact, {}),
        "rating_quality_by_category": dashboard.rating_quality_by_category_report(fact),
        "category_revenue_share": customer_reports.category_revenue_share_report(ready),
        "mart_category_season": marts.category_season_mart(ready),
        "hypothesis_tests": stat_tests.hypothesis_tests_report(ready),
        "revenue_scope_label": dashboard.revenue_scope_label_report(fact, ()),
    }
    return _store(spark, outputs, os.path.join(out_dir, "dashboard"))


def notebook_run_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest, audit, clean, scan, derive, test, segment, model and publish."""
    ingested = ingest_extract_files(spark, data_dir, os.path.join(out_dir, "ingest"))
    current = stored(pipeline.current_rows(spark, data_dir), "current-rows")
    ready = publish.write_analysis_ready(current, out_dir)
    segmentation = segment_customers(spark, ready, out_dir=os.path.join(out_dir, "segments"))
    star = publish.publish_star(spark, build_star(ready, segmentation["labels"]),
                                os.path.join(out_dir, "star"))
    outputs = {
        "extract_rows": ingested["snapshot_rows"],
        "extract_quarantine": ingested["quarantine"],
        "column_profile": quality_reports.column_profile_report(
            current, tables.SNAPSHOT_COLUMNS),
        "range_audit": quality_reports.range_audit_report(current),
        "redundant_promo_column": quality_reports.redundant_column_report(current),
        "rating_missingness_chi_square":
            stat_tests.rating_missingness_chi_square_report(current),
        "association_scan": stat_tests.association_scan_report(ready),
        "mart_category_season": marts.category_season_mart(ready),
        "mart_segment_summary": marts.segment_summary_mart(ready, segmentation["labels"]),
        "mart_hypothesis_tests": stat_tests.hypothesis_tests_report(ready),
        "select_k_scores": segmentation["scores"],
        "executive_summary": publish.executive_summary_report(spark, ready, segmentation),
    }
    summary = _store(spark, outputs, os.path.join(out_dir, "outputs"))
    extracts = publish.publish_extracts(spark, {
        **star.tables(), "analysis_ready_build": ready,
        "mart_category_season": outputs["mart_category_season"],
        "mart_segment_summary": outputs["mart_segment_summary"],
        "hypothesis_tests_mart": outputs["mart_hypothesis_tests"]}, out_dir)
    return summary.unionByName(extracts.select(
        F.concat(F.lit("extract:"), F.col("extract_name"), F.lit("."), F.col("format"))
        .alias("output"), "rows"))


# Named jobs ---------------------------------------------------------------

def sql_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight warehouse reports from one stored fact; one row per stored report."""
    return sql_report_suite_job(spark, data_dir, run_folder(spark, "report_suite"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the star and recompute the dashboard datasets; one row per dataset."""
    return dashboard_refresh_job(spark, data_dir, run_folder(spark, "dashboard_refresh"))


def notebook_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis from raw deliveries to published extracts."""
    return notebook_run_job(spark, data_dir, run_folder(spark, "analysis_run"))
