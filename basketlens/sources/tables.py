"""Reading the source tables.

A data folder holds one Parquet file (or folder) per table.  Readers select
only the columns a job needs so that Parquet column pruning and filter push
down reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 18 snapshot attributes, in source order.
SNAPSHOT_COLUMNS = [
    "customer_id", "age", "gender", "item_purchased", "category", "purchase_amount",
    "location", "size", "color", "season", "review_rating", "subscription_status",
    "shipping_type", "discount_applied", "promo_code_used", "previous_purchases",
    "payment_method", "frequency_of_purchases",
]

# Order-line columns, in source order.
ORDER_LINE_COLUMNS = [
    "line_id", "order_id", "customer_id", "item_purchased", "category", "purchase_amount",
    "location", "size", "color", "season", "review_rating", "discount_applied",
    "promo_code_used", "shipping_type", "payment_method", "ordered_at", "received_at",
]

# The customer number that all guest checkouts share; it stands for no one customer.
GUEST_ACCOUNT = 99999999


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``name.parquet`` or ``name``)."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shopper_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_extract")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_files")
