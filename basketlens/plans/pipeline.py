"""The core pipeline, stage by stage, as functions of ``(spark, data_dir)``.

Every report starts from one of these stages:

* ``current_rows``  one current snapshot row per customer
* ``ready_rows``    the 25-column analysis-ready customer table
* ``fact_rows``     the line-level purchase fact (one row per order line)
* ``star_tables``   the customer/item/location dimensions and purchase fact
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.common import stored
from basketlens.operators.order_fact import CUSTOMER_ATTRIBUTES, order_fact_split
from basketlens.operators.prepare import analysis_ready_split
from basketlens.operators.snapshot import current_snapshot
from basketlens.operators.star import Star, build_star
from basketlens.sources import tables


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_snapshot(tables.shopper_extract(spark, data_dir))


def ready_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return analysis_ready_split(current_rows(spark, data_dir))


def ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ready_split(spark, data_dir)[0]


def fact_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = stored(ready_rows(spark, data_dir).select(*CUSTOMER_ATTRIBUTES), "fact-customers")
    return order_fact_split(tables.order_lines(spark, data_dir), customers)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_split(spark, data_dir)[0]


def star_tables(spark: SparkSession, data_dir: str) -> Star:
    return build_star(ready_rows(spark, data_dir))
