"""Customer attributes over time, and events joined to the attributes of their day.

Snapshots arrive late and repeatedly, so a customer's history is always
derived from all of that customer's snapshots in the order in which they were taken.  A
late extract then takes its place by itself: it may split a version, close
one earlier, or change nothing.

A customer has at most one snapshot per extract, so the windows here hold few
rows per customer.  Order lines can be very many for one customer and never
enter a window: they meet the versions in a join that adaptive execution
splits where one customer dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["age", "gender", "subscription_status", "previous_purchases", "frequency_of_purchases"]


def snapshots_in_time(extract: DataFrame, values: list[str]) -> DataFrame:
    """(customer_id, extracted_at, *values): of snapshots taken at one time only the last counts."""
    last = F.max(F.struct("extract_id", "source_row", *values)).alias("last")
    return (extract.groupBy("customer_id", "extracted_at").agg(last)
            .select("customer_id", "extracted_at", *[F.col(f"last.{v}").alias(v) for v in values]))


def customer_versions(extract: DataFrame) -> DataFrame:
    """Every version of a customer's tracked attributes with the time in which it held.

    Neighbouring snapshots that agree in all of ``TRACKED`` are one version.
    ``valid_to`` is the start of the next version and null for the last.
    """
    in_time = Window.partitionBy("customer_id").orderBy("extracted_at")
    state = F.struct(*TRACKED)
    starts = (snapshots_in_time(extract, TRACKED)
              .withColumn("_before", F.lag(state).over(in_time))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)))
    by_start = Window.partitionBy("customer_id").orderBy("valid_from")
    return (starts.withColumnRenamed("extracted_at", "valid_from")
            .withColumn("version", F.row_number().over(by_start))
            .withColumn("valid_to", F.lead("valid_from").over(by_start))
            .select("customer_id", "version", *TRACKED, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def with_attributes_of_the_day(events: DataFrame, versions: DataFrame, at: str) -> DataFrame:
    """Add to each event the version of its customer that held at time ``at``.

    Every event keeps exactly one row; version and attributes are null where no
    version held.
    """
    held = versions.select(F.col("customer_id").alias("_customer"), "version", *TRACKED, "valid_from", "valid_to")
    holds = ((F.col("customer_id") == F.col("_customer")) & (F.col("valid_from") <= F.col(at))
             & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    return events.join(held, holds, "left").drop("_customer", "valid_from", "valid_to")
