"""Jobs on how customers change: their history, orders as of their day, and spend around a switch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.operators.common import stored
from basketlens.operators.history import customer_versions, snapshots_in_time, with_attributes_of_the_day
from basketlens.operators.order_fact import dedupe_lines
from basketlens.sources import tables
from basketlens.sources.tables import GUEST_ACCOUNT

#: Days compared on either side of a snapshot.
SPEND_DAYS = 90
_DAY = 86_400_000_000


def subscription_switch_report(extract: DataFrame, lines: DataFrame, days: int = SPEND_DAYS) -> DataFrame:
    """Mean spend before and after snapshots, by subscription before and at the snapshot.

    Each snapshot with a predecessor is a case.  ``effect`` is a difference in
    differences: the change in spend less that of customers who began alike and
    didn't switch.

    Spend in an interval is the difference of two running totals.  Each case
    adds three marks to its customer's lines, at the interval's edges, and reads
    the total spent before each mark, so the work is linear in lines and cases.
    """
    span = days * _DAY
    lines = dedupe_lines(lines.select("line_id", "customer_id", "purchase_amount", F.unix_micros("ordered_at").alias("at")))
    first, last = lines.agg(F.min("at"), F.max("at")).first()
    in_time = Window.partitionBy("customer_id").orderBy("extracted_at")
    subscribes = F.coalesce(F.col("subscription_status") == "Yes", F.lit(False))
    cases = (snapshots_in_time(extract, ["subscription_status"])
             .select("customer_id", F.unix_micros("extracted_at").alias("case_at"), subscribes.alias("is_subscriber"),
                     F.lag(subscribes).over(in_time).alias("was_subscriber"))
             .where(F.col("was_subscriber").isNotNull() & (F.col("customer_id") != GUEST_ACCOUNT)
                    & (F.col("case_at") - span >= F.lit(first)) & (F.col("case_at") + span <= F.lit(last))))
    mark = lambda shift, part: F.struct((F.col("case_at") + shift).alias("at"), F.lit(part).alias("part"))
    marks = cases.select("*", F.explode(F.array(mark(-span, -1), mark(0, 0), mark(span, 1))).alias("m")) \
        .select("customer_id", F.col("m.at").alias("at"), F.lit(0).cast("bigint").alias("amount"), F.col("m.part").alias("part"),
                "case_at", "was_subscriber", "is_subscriber")
    spent = lines.where(F.col("customer_id") != GUEST_ACCOUNT) \
        .select("customer_id", "at", F.coalesce("purchase_amount", F.lit(0)).alias("amount"))
    earlier = Window.partitionBy("customer_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    totals = (marks.unionByName(spent, allowMissingColumns=True)
              .withColumn("total", F.coalesce(F.sum("amount").over(earlier), F.lit(0))).where(F.col("part").isNotNull()))
    at = lambda part: F.sum(F.when(F.col("part") == part, F.col("total")))
    per_case = totals.groupBy("customer_id", "case_at", "was_subscriber", "is_subscriber").agg(
        (at(0) - at(-1)).alias("before"), (at(1) - at(0)).alias("after"))
    groups = per_case.groupBy("was_subscriber", "is_subscriber").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"))
    groups = groups.withColumn("change", F.col("mean_after") - F.col("mean_before"))
    stayed = F.max(F.when(F.col("was_subscriber") == F.col("is_subscriber"), F.col("change"))).over(Window.partitionBy("was_subscriber"))
    return groups.withColumn("effect", F.col("change") - stayed)


# Named jobs ---------------------------------------------------------------

def customer_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's attributes with its validity, written as a table."""
    return stored(customer_versions(tables.shopper_extract(spark, data_dir)), "customer-history")


def order_attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the customer attributes that held when it was ordered, written as a table."""
    lines = dedupe_lines(tables.order_lines(spark, data_dir)
                         .select("line_id", "order_id", "customer_id", "ordered_at", "purchase_amount"))
    return stored(with_attributes_of_the_day(lines, customer_history_build(spark, data_dir), "ordered_at"), "lines-as-of")


def subscription_switch_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend before and after customers start or stop subscribing, against those who don't switch."""
    return subscription_switch_report(tables.shopper_extract(spark, data_dir), tables.order_lines(spark, data_dir))
