"""What to offer to whom: reminders for rare buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.order_fact import dedupe_lines
from basketlens.operators.prepare import annual_value
from basketlens.plans.pipeline import ready_rows
from basketlens.sources import tables
from basketlens.sources.tables import GUEST_ACCOUNT

#: Cadence in days, the next shorter cadence, and purchases a year at that one.
NEXT_CADENCE = [(365, 90, "4.06"), (90, 30, "12.17")]
_DAY = 86_400_000_000


def favourite_items(lines: DataFrame) -> DataFrame:
    """(customer_id, last_ordered_at, replenish_item): the item in most of a customer's orders, on a tie the latest."""
    lines = dedupe_lines(lines.select("line_id", "order_id", "customer_id", "item_purchased", "ordered_at")) \
        .where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_ACCOUNT))
    items = lines.groupBy("customer_id", "item_purchased", "order_id").agg(F.max("ordered_at").alias("last")) \
        .groupBy("customer_id", "item_purchased").agg(F.count("order_id").alias("orders"), F.max("last").alias("last"))
    order = F.struct(-F.col("orders"), -F.coalesce(F.unix_micros("last"), F.lit(0)), "item_purchased")
    return items.groupBy("customer_id").agg(
        F.max("last").alias("last_ordered_at"),
        F.min(F.when(F.col("item_purchased").isNotNull(), order))["item_purchased"].alias("replenish_item"))


def uplift_plan(ready: DataFrame, lines: DataFrame) -> DataFrame:
    """Per quarterly or annual buyer: the value of ordering one cadence more often, when to remind, and of what."""
    step = lambda k, kind: F.coalesce(*(F.when(F.col("purchase_frequency_days") == x[0], F.lit(x[k]).cast(kind)) for x in NEXT_CADENCE))
    rare = ready.where(F.col("purchase_frequency_days").isin([x[0] for x in NEXT_CADENCE]) & (F.col("customer_id") != GUEST_ACCOUNT))
    target = annual_value(F.col("purchase_amount"), step(2, "decimal(6,2)"))
    remind = F.timestamp_micros(F.unix_micros("last_ordered_at") + F.col("target_frequency_days") * F.lit(_DAY))
    return rare.select("customer_id", "purchase_frequency_days", step(1, "int").alias("target_frequency_days"), "est_annual_value",
                       target.alias("target_annual_value"),
                       (target - F.col("est_annual_value")).cast("decimal(18,2)").alias("uplift")) \
        .join(favourite_items(lines), "customer_id", "left") \
        .select("customer_id", "purchase_frequency_days", "target_frequency_days", "est_annual_value", "target_annual_value", "uplift",
                "last_ordered_at", remind.alias("remind_at"), "replenish_item")


# Named jobs ---------------------------------------------------------------

def cadence_uplift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to remind, when and of what, so that quarterly and annual buyers order more often."""
    return uplift_plan(ready_rows(spark, data_dir), tables.order_lines(spark, data_dir))
