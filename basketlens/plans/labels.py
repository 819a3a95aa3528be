"""Text labels across tables and deliveries: one spelling for each, and a warning when a delivery shifts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from basketlens.operators.common import run_folder, stored
from basketlens.sources import tables


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """(keys, column_name, value, n): rows of ``df`` per value of each of its text columns, null included."""
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_columns(df))))
    return df.select(*keys, cells.alias("x")).groupBy(*keys, "x.column_name", "x.value").agg(F.count(F.lit(1)).alias("n"))


# One spelling ---------------------------------------------------------------

def clean_form(value: Column) -> Column:
    """No white space at the ends, and one space for each run inside."""
    return F.trim(F.regexp_replace(value, r"\p{IsWhite_Space}+", " "))


def standard_labels(*deliveries: DataFrame) -> DataFrame:
    """(column_name, value, standard_value, rows) of every value that any of the tables holds.

    Values of a column that differ only in case and white space take the clean form that most rows have,
    on a tie the smallest.  A value of white space only has no standard and becomes null.
    """
    counts = value_counts(deliveries[0])
    for df in deliveries[1:]:
        counts = counts.unionByName(value_counts(df))
    counts = counts.where("value is not null").groupBy("column_name", "value").agg(F.sum("n").alias("rows")) \
        .withColumn("clean", clean_form(F.col("value")))
    counts = stored(counts.withColumn("label", F.lower("clean")), "label-counts")
    best = counts.groupBy("column_name", "label", "clean").agg(F.sum("rows").alias("n")) \
        .groupBy("column_name", "label").agg(F.min(F.struct(-F.col("n"), "clean"))["clean"].alias("best"))
    return counts.join(best, ["column_name", "label"]) \
        .select("column_name", "value", F.when(F.col("best") != "", F.col("best")).alias("standard_value"), "rows")


def with_standard_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``df`` with the standard value in place of every text.

    Only spellings that change are joined.  They are few as a rule, and Spark then
    broadcasts them by their stored size, so that the table itself doesn't move.
    """
    changed = labels.where(~F.col("value").eqNullSafe(F.col("standard_value")))
    columns, out = df.columns, df
    for name in text_columns(df):
        own = changed.where(F.col("column_name") == name) \
            .select(F.col("value").alias("_value"), F.struct("standard_value").alias("_standard"))
        out = out.join(own, F.col(name) == F.col("_value"), "left") \
            .withColumn(name, F.when(F.col("_standard").isNull(), F.col(name)).otherwise(F.col("_standard.standard_value"))) \
            .select(*columns)
    return out


def standardise_labels(named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table with standard labels under its name in ``out_dir``; return what became of every value."""
    columns = [df.select(*text_columns(df), *keys).dropDuplicates() for df, keys in
               ((df, ["line_id"] if "line_id" in df.columns else ["extract_id", "source_row"]) for df in named.values())]
    labels = stored(standard_labels(*columns), "standard-labels")
    for name, df in named.items():
        with_standard_labels(df, labels).write.parquet(os.path.join(out_dir, name))
    return labels


# Drift ----------------------------------------------------------------------

def drift_report(extract: DataFrame) -> DataFrame:
    """Each extract's text columns against all extracts with smaller ids: missing and new values, and distance.

    The distance is half the sum of differences between the shares that values have in the extract and before.  A value
    that the extract lacks adds its earlier share, and earlier shares sum to 1; so only the extract's own values are
    looked at.  Whole numbers up to the last division make equal shares give exactly 0.
    """
    rows = extract.select("extract_id", "source_row", *text_columns(extract)).dropDuplicates()
    counts = stored(value_counts(rows, "extract_id"), "extract-values")
    # One row per extract and value at most, whatever the number of customers.
    before = lambda *keys: Window.partitionBy(*keys).orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("extract_id", "column_name").agg(F.sum("n").alias("rows")) \
        .withColumn("rows_before", F.sum("rows").over(before("column_name")))
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    cells = counts.withColumn("n_before", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0))) \
        .join(totals, ["extract_id", "column_name"])
    earlier = whole("n_before") * whole("rows")
    apart = F.sum(F.abs(whole("n") * whole("rows_before") - earlier) - earlier)
    both = F.first(whole("rows") * whole("rows_before"))
    fresh = F.count(F.when(F.col("value").isNotNull() & (F.col("n_before") == 0), 1))
    return cells.groupBy("extract_id", "column_name").agg(
        F.first("rows").alias("rows"),
        (F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)) / F.first("rows")).alias("missing_share"),
        F.when(F.first("rows_before").isNotNull(), fresh).alias("new_values"),
        ((apart + both).cast("double") / (2 * both.cast("double"))).alias("distance"))


# Named jobs -----------------------------------------------------------------

def label_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give spelling variants of a label one spelling in snapshots and order lines."""
    return standardise_labels({"order_lines": tables.order_lines(spark, data_dir),
                               "shopper_extract": tables.shopper_extract(spark, data_dir)}, run_folder(spark, "labels"))


def extract_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the labels of each snapshot extract differ from those of all earlier ones."""
    return drift_report(tables.shopper_extract(spark, data_dir))
