"""Jobs over the raw CSV deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.common import run_folder
from basketlens.sources import tables
from basketlens.sources.raw_csv import header_audit, parse_extract_files, parse_open_files


def ingest_extract_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Parse every delivered file and write typed rows, quarantine and header report.

    Returns the written tables read back, keyed by name.
    """
    parsed = parse_extract_files(tables.extract_files(spark, data_dir))
    outputs = {"snapshot_rows": parsed.rows, "quarantine": parsed.quarantine,
               "extra_columns": parsed.extra_columns,
               "header_audit": header_audit(tables.extract_files(spark, data_dir))}
    result = {}
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        result[name] = spark.read.parquet(path)
    return result


def ingest_open_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Load deliveries with any columns; return their fields, one row each.

    Writes to ``out_dir``: ``cells`` (what is returned), ``rows`` (a column for every
    name met in any file), ``quarantine`` and ``rejected`` (files).
    """
    parsed = parse_open_files(files)
    for name in ("cells", "quarantine", "rejected"):
        getattr(parsed, name).write.parquet(os.path.join(out_dir, name))
    cells = files.sparkSession.read.parquet(os.path.join(out_dir, "cells"))
    names = sorted(r.column_name for r in cells.select("column_name").distinct().collect())
    row = [F.max(F.when(F.col("column_name") == n, F.col("value"))).alias(n) for n in names]
    # The file and line a row came from get names that no header can have.
    keys = [F.col("file_name").alias("_file:name"), F.col("line_no").alias("_line:no")]
    wide = cells.groupBy(*keys).agg(*row) if row else cells.select(*keys)
    wide.write.parquet(os.path.join(out_dir, "rows"))
    return cells


def open_header_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the raw CSV deliveries, whatever columns they bring."""
    return ingest_open_files(tables.extract_files(spark, data_dir), run_folder(spark, "open-ingest"))


def extract_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot rows from the raw CSV deliveries (unreadable lines quarantined)."""
    return ingest_extract_files(spark, data_dir, run_folder(spark, "extract_ingest"))[
        "snapshot_rows"]


def extract_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: expected headers present, missing or extra."""
    return header_audit(tables.extract_files(spark, data_dir))
