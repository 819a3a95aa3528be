"""Streaming merge of snapshot extracts into the current customer table.

Each customer's stored row is replaced only by a row with a greater
``(extracted_at, extract_id, source_row)``, so an old extract that arrives
late never overwrites a newer snapshot.  The merge is a streaming ``max``
over a struct led by those fields, keyed by ``customer_id``; the state store
holds one row per customer and is checkpointed, and changed customers are
written per micro-batch to an idempotent change log.  The current table is
the latest change per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.streaming.changelog import latest_rows, write_changes

UPSERT_COLUMNS = ["age", "purchase_amount", "subscription_status", "previous_purchases",
                  "frequency_of_purchases"]
ORDER = ["extracted_at", "extract_id", "source_row"]


def extract_stream(spark: SparkSession, landing_dir: str, schema,
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_customer_upsert(extracts: DataFrame, table_dir: str, checkpoint_dir: str,
                          columns=UPSERT_COLUMNS, available_now: bool = True) -> StreamingQuery:
    packed = F.struct(*[F.col(c) for c in ORDER + list(columns)])
    merged = (extracts.groupBy("customer_id").agg(F.max(packed).alias("_row"))
              .select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in ORDER + list(columns)]))
    writer = (merged.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_customer_table(spark: SparkSession, table_dir: str,
                        columns=UPSERT_COLUMNS) -> DataFrame:
    latest = latest_rows(spark, table_dir, ["customer_id"], ["extract_id", "extracted_at"]
                         + list(columns))
    return latest.select("customer_id", "extract_id", "extracted_at", *columns)
