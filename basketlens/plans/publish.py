"""Building, checking and publishing the star schema, extracts and summaries.

Published tables go to a folder under the workspace (``spark.checkpoint.dir``)
or to a given folder, replacing earlier output of the same name.  Every
publish step reads its output back and compares it with the source.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.common import at_once, run_folder, stored
from basketlens.operators.prepare import analysis_ready_split
from basketlens.operators.snapshot import merge_extracts
from basketlens.operators.star import STAR_TABLES, Star, build_star, integrity_checks, row_counts
from basketlens.plans import customer_reports, marts, pipeline
from basketlens.plans.segmentation import segment_customers
from basketlens.plans.stat_tests import hypothesis_tests_report
from basketlens.sources import sinks, tables


def publish_star(spark: SparkSession, star: Star, out_dir: str) -> Star:
    """Check keys, write the four tables as Parquet and return them read back.

    Raises when a fact key does not resolve or a dimension key repeats.
    """
    problems = integrity_checks(star).where(F.col("rows") > 0).collect()
    if problems:
        raise RuntimeError(f"star integrity check failed: {[tuple(r) for r in problems]}")
    stored = {}
    for name, df in star.tables().items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)
    return Star(**stored)


def analysis_ready_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the analysis-ready table and its quarantine; return the table read back."""
    return write_analysis_ready(stored(pipeline.current_rows(spark, data_dir), "current-rows"), out_dir)


def write_analysis_ready(current: DataFrame, out_dir: str) -> DataFrame:
    """The same from current rows, which are read several times: pass a stored table."""
    ready, quarantined = analysis_ready_split(current)
    quarantined.write.mode("overwrite").parquet(os.path.join(out_dir, "analysis_ready_quarantine"))
    ready.write.mode("overwrite").parquet(os.path.join(out_dir, "analysis_ready"))
    return current.sparkSession.read.parquet(os.path.join(out_dir, "analysis_ready"))


def order_fact_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the line-level fact and the dropped-line counts; return the fact read back."""
    fact, dropped = pipeline.fact_split(spark, data_dir)
    dropped.write.mode("overwrite").parquet(os.path.join(out_dir, "order_fact_dropped"))
    fact.write.mode("overwrite").parquet(os.path.join(out_dir, "order_fact"))
    return spark.read.parquet(os.path.join(out_dir, "order_fact"))


def load_warehouse(spark: SparkSession, star: Star, url: str) -> DataFrame:
    """Replace the four warehouse tables and reconcile stored row counts.

    Raises when a stored count differs from its source.
    """
    rows = []
    for name in STAR_TABLES:
        df = star.tables()[name]
        source = df.count()
        sinks.write_jdbc(df, url, name)
        stored = sinks.read_jdbc(spark, url, name).count()
        rows.append((name, source, stored, source == stored))
    result = spark.createDataFrame(
        rows, "table_name string, source_rows bigint, stored_rows bigint, matches boolean")
    if not all(r[3] for r in rows):
        raise RuntimeError(f"warehouse row counts differ: {rows}")
    return result


def publish_extracts(spark: SparkSession, outputs: dict, out_dir: str,
                     parquet_copies=("analysis_ready_build",)) -> DataFrame:
    """Write each output as CSV (and some as Parquet), read back and compare.

    Returns (extract_name, format, rows).  Raises when a read-back differs.
    """
    def publish(name: str, df: DataFrame) -> list[tuple]:
        csv_path = os.path.join(out_dir, "csv", name)
        sinks.write_csv(df, csv_path)
        back = sinks.read_csv(spark, csv_path, df.schema)
        if not sinks.same_rows(df, back):
            raise RuntimeError(f"CSV extract {name} does not read back identically")
        rows = [(name, "csv", back.count())]
        if name in parquet_copies:
            pq_path = os.path.join(out_dir, "parquet", name)
            sinks.write_parquet(df, pq_path)
            back = spark.read.parquet(pq_path)
            if not sinks.same_rows(df, back):
                raise RuntimeError(f"Parquet copy {name} does not read back identically")
            rows.append((name, "parquet", back.count()))
        return rows
    rows = [row for found in at_once(spark, publish, outputs.items()) for row in found]
    return spark.createDataFrame(rows, "extract_name string, format string, rows bigint")


def publish_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Everything the extract step needs, materialised once in ``out_dir``."""
    ready = analysis_ready_job(spark, data_dir, out_dir)
    star = publish_star(spark, build_star(ready), os.path.join(out_dir, "star"))
    outputs = dict(star.tables())
    outputs["analysis_ready_build"] = ready
    outputs["mart_category_season"] = marts.category_season_mart(ready)
    outputs["mart_segment_summary"] = marts.segment_summary_mart(ready)
    outputs["hypothesis_tests_mart"] = hypothesis_tests_report(ready)
    return outputs


def executive_summary_report(spark: SparkSession, ready: DataFrame, segmentation: dict) -> DataFrame:
    """One row of headline figures from the analysis-ready table and the segmentation."""
    totals = ready.agg(F.count(F.lit(1)).alias("customers"),
                       F.sum("purchase_amount").alias("revenue"),
                       F.avg(F.col("purchase_amount").cast("double")).alias("avg"),
                       F.sum("est_annual_value").alias("eav"),
                       F.count_if(F.col("is_subscriber")).alias("subs"))
    leader = (ready.where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.sum("purchase_amount").alias("rev"))
              .orderBy(F.desc_nulls_last("rev"), F.asc("category")).limit(1)
              .select(F.col("category").alias("top_category"), "rev"))
    decile = customer_reports.top_fraction_share_report(ready).select(
        F.col("share").alias("top_decile_share"))
    t = totals.first()
    lead = leader.first()
    share = decile.first()["top_decile_share"]

    def half_even(x, dp):
        if x is None:
            return None
        return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-dp), ROUND_HALF_EVEN))

    row = (t["customers"], t["revenue"], half_even(t["avg"], 2), t["eav"],
           lead["top_category"] if lead else None,
           half_even(100.0 * lead["rev"] / t["revenue"], 1) if lead and t["revenue"] else None,
           share, half_even(100.0 * t["subs"] / t["customers"], 1) if t["customers"] else None,
           segmentation["best_k"], segmentation["silhouette"])
    df = spark.createDataFrame(
        [row], "customers bigint, revenue bigint, avg_order double, total_annual_value decimal(20,2), "
               "top_category string, top_category_share double, top_decile_share double, "
               "subscriber_rate double, best_k int, silhouette double")
    return df.select("customers", "revenue", F.col("avg_order").cast("decimal(10,2)"),
                     "total_annual_value", "top_category",
                     F.col("top_category_share").cast("decimal(5,1)"), "top_decile_share",
                     F.col("subscriber_rate").cast("decimal(5,1)"), "best_k", "silhouette")


# Named jobs ---------------------------------------------------------------

def snapshot_current_rows(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per customer, merged into the customer table in ``table_dir``.

    Without a ``table_dir`` the run starts a new table under the workspace.
    """
    return merge_extracts(tables.shopper_extract(spark, data_dir), table_dir or run_folder(spark, "customers"))


def analysis_ready_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column analysis-ready table, written as Parquet and read back."""
    return analysis_ready_job(spark, data_dir, run_folder(spark, "analysis_ready"))


def order_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-level purchase fact, written as a table and read back."""
    return order_fact_job(spark, data_dir, run_folder(spark, "order_fact"))


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with its segment."""
    return pipeline.star_tables(spark, data_dir).dim_customer


def dim_item_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item dimension keyed by (category, item) pairs."""
    return pipeline.star_tables(spark, data_dir).dim_item


def dim_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension."""
    return pipeline.star_tables(spark, data_dir).dim_location


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and write the star; returns the purchase fact read back."""
    star = publish_star(spark, pipeline.star_tables(spark, data_dir), run_folder(spark, "star"))
    return star.fact_purchase


def star_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per star table, as a post-load check."""
    return row_counts(pipeline.star_tables(spark, data_dir))


def warehouse_load_reconcile(spark: SparkSession, data_dir: str,
                             url: str = "jdbc:derby:memory:basketlens;create=true") -> DataFrame:
    """Load the star into a JDBC warehouse and reconcile stored row counts."""
    star = publish_star(spark, pipeline.star_tables(spark, data_dir), run_folder(spark, "star"))
    return load_warehouse(spark, star, url)


def extract_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight CSV extracts plus a Parquet copy, each checked by reading it back."""
    out_dir = run_folder(spark, "extracts")
    return publish_extracts(spark, publish_outputs(spark, data_dir, out_dir), out_dir)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: customers, revenue, value, leader, concentration, segments."""
    ready = stored(pipeline.ready_rows(spark, data_dir), "ready")
    return executive_summary_report(spark, ready, segment_customers(spark, ready))
