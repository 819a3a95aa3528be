"""Merging snapshot extracts into one current row per customer.

Extracts arrive over time and may arrive out of order.  The current row of a
customer is the one with the greatest ``(extracted_at, extract_id,
source_row)``.  Taking the maximum of a struct that leads with those fields
is an ordinary grouped aggregate: Spark combines partial maxima on the map
side, so a customer with very many rows never lands whole in one task, and
the result does not depend on how the extracts were batched or ordered.

``merge_extracts`` keeps the result as a table that later extracts are merged
into, with a log of the extracts it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.tables import SNAPSHOT_COLUMNS

SNAPSHOT_ORDER = ["extracted_at", "extract_id", "source_row"]
CURRENT_COLUMNS = [*SNAPSHOT_COLUMNS, "extract_id", "extracted_at"]

MERGE_LOG = "version bigint, folder string, extract_id bigint"


def latest_per_key(df: DataFrame, key: str, order_cols, value_cols) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols``.

    Exact duplicates collapse; remaining ties are settled by the values
    themselves, so the choice is deterministic.
    """
    packed = F.struct(*[F.col(c) for c in list(order_cols) + list(value_cols)])
    latest = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c)
                                for c in list(order_cols) + list(value_cols)])


def current_snapshot(extract: DataFrame) -> DataFrame:
    """Current snapshot row per customer with ``extract_id`` and ``extracted_at``."""
    return _latest_snapshots(extract).select(*CURRENT_COLUMNS)


def _latest_snapshots(rows: DataFrame) -> DataFrame:
    values = [c for c in SNAPSHOT_COLUMNS if c != "customer_id"]
    return latest_per_key(rows, "customer_id", SNAPSHOT_ORDER, values)


def merge_extracts(extracts: DataFrame, table_dir: str) -> DataFrame:
    """Upsert ``extracts`` into the customer table in ``table_dir``; return its current rows.

    A run writes the merged customers to a new folder, then adds one file to
    ``processed_extracts``, the log that names the folder and the extracts
    merged into it.  The run counts from that file on: when it stops earlier,
    the next one merges the same extracts into the table as it was.  Extracts
    in the log are skipped, so an extract must be complete when it is merged.
    Only one run at a time may write to a table.
    """
    spark = extracts.sparkSession
    log_dir = f"{table_dir}/processed_extracts"
    spark.createDataFrame([], MERGE_LOG).write.mode("ignore").parquet(log_dir)
    log = spark.read.schema(MERGE_LOG).parquet(log_dir)
    last = log.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    seen = log.select(F.col("extract_id").alias("seen")).distinct()
    new = extracts.join(seen, F.col("extract_id").eqNullSafe(F.col("seen")), "left_anti") \
        .select(*SNAPSHOT_COLUMNS, *SNAPSHOT_ORDER)
    if last:
        held = spark.read.schema(new.schema).parquet(f"{table_dir}/{last['folder']}")
        if new.isEmpty():
            return held.select(*CURRENT_COLUMNS)
        rows = held.unionByName(new)
    else:
        rows = new
    folder = f"customers-{uuid.uuid4().hex[:12]}"
    _latest_snapshots(rows).write.parquet(f"{table_dir}/{folder}")
    version = last["version"] + 1 if last else 1
    new.select(F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder"), "extract_id") \
        .distinct().coalesce(1).write.mode("append").parquet(log_dir)
    return spark.read.schema(new.schema).parquet(f"{table_dir}/{folder}").select(*CURRENT_COLUMNS)
