"""Headline figures as they stood each Monday, from what was known by then.

Two clocks matter: an order line is known once it has been received, a customer
snapshot once it has been extracted.  Running the whole analysis once per week
would read everything again for each run.  Instead every fact is given the weeks
in which it counts: a snapshot from its extraction to the customer's next one, a
line from its receipt on.  Where the two meet, a line enters the figures in one
week and leaves them in another; adding these changes up week by week gives every
run's figures in one pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.functions.numeric import half_even_decimal, nan_to_null, safe_ratio
from basketlens.operators.common import run_folder, stored
from basketlens.operators.history import snapshots_in_time
from basketlens.operators.order_fact import dedupe_lines
from basketlens.operators.snapshot import latest_per_key
from basketlens.sources import tables

_DAY = 86_400_000_000
#: The first Monday after the epoch, and the length of a week.
_MONDAY, _WEEK = 4 * _DAY, 7 * _DAY

FIGURES = ["total_orders", "total_revenue", "total_customers", "est_annual_value", "subscriber_rate"]


def first_run_after(ts: Column) -> Column:
    """Number of the first weekly run later than ``ts``."""
    return F.floor((F.unix_micros(ts) - _MONDAY) / _WEEK).cast("int") + 1


def _ready_weeks(extract: DataFrame, end: int) -> DataFrame:
    """(customer_id, start, stop, is_subscriber, rate): weeks in which a customer counts as ready for analysis.

    A snapshot without a rating is ready only in weeks in which a current
    snapshot of its category has one, from which it could be filled.
    """
    in_time = Window.partitionBy("customer_id").orderBy("extracted_at")
    days = L.cadence_days(F.col("frequency_of_purchases"))
    current = (snapshots_in_time(extract, ["age", "category", "review_rating", "subscription_status", "frequency_of_purchases"])
               .select("customer_id", "category", nan_to_null(F.col("review_rating")).isNotNull().alias("rated"),
                       first_run_after(F.col("extracted_at")).alias("start"),
                       F.coalesce(F.lead(first_run_after(F.col("extracted_at"))).over(in_time), F.lit(end)).alias("stop"),
                       L.is_yes(F.col("subscription_status")).alias("is_subscriber"),
                       half_even_decimal(F.lit(365.0) / days.cast("double"), 6, 2).alias("rate"),
                       (L.age_band(F.col("age")).isNotNull() & days.isNotNull()).alias("usable"))
               .where("start < stop"))
    current = stored(current, "weekly-customers")
    weeks = F.explode(F.sequence("start", F.col("stop") - 1)).alias("week")
    fillable = current.where("rated and category is not null").select("category", "start", "stop").distinct() \
        .select("category", weeks).distinct()
    filled = current.where("not rated and usable").select("customer_id", "category", weeks, "is_subscriber", "rate").join(fillable, ["category", "week"])
    columns = ["customer_id", "start", "stop", "is_subscriber", "rate"]
    return current.where("rated and usable").select(*columns).unionByName(
        filled.withColumn("start", F.col("week")).withColumn("stop", F.col("week") + 1).select(*columns))


def weekly_figures(lines: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per Monday from the first to the last receipt of a line, with the figures known by then."""
    first, last = lines.agg(F.min(first_run_after(F.col("received_at"))), F.max(first_run_after(F.col("received_at")))).first()
    spark = lines.sparkSession
    if first is None:
        return spark.createDataFrame([], "run_at timestamp, total_orders bigint, total_revenue bigint, total_customers bigint, "
                                         "est_annual_value decimal(20,2), subscriber_rate double")
    ready = stored(_ready_weeks(extract, last + 1), "weekly-ready")
    bought = dedupe_lines(lines.select("line_id", "customer_id", "purchase_amount", "received_at")) \
        .groupBy("customer_id", first_run_after(F.col("received_at")).alias("week")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.count("purchase_amount").alias("amounts"), F.sum("purchase_amount").alias("revenue"))
    bought = stored(bought, "weekly-lines")
    counted = bought.join(ready, "customer_id").where("week < stop").select(
        F.greatest("week", "start").alias("start"), "stop", "orders", "amounts", F.coalesce("revenue", F.lit(0)).alias("revenue"),
        (F.coalesce("revenue", F.lit(0)).cast("decimal(18,0)") * F.col("rate")).cast("decimal(20,2)").alias("annual_value"))
    buyers = bought.groupBy("customer_id").agg(F.min("week").alias("week")).join(ready, "customer_id").where("week < stop").select(
        F.greatest("week", "start").alias("start"), "stop", F.lit(1).cast("bigint").alias("customers"),
        F.col("is_subscriber").cast("bigint").alias("subscribers"))

    def changes(df: DataFrame) -> DataFrame:
        sums = [c for c in df.columns if c not in ("start", "stop")]
        moves = F.explode(F.array(F.struct(F.col("start").alias("week"), F.lit(1).alias("sign")),
                                  F.struct(F.col("stop").alias("week"), F.lit(-1).alias("sign")))).alias("m")
        return df.select(*sums, moves).groupBy("m.week").agg(*[F.sum(F.col(c) * F.col("m.sign")).alias(c) for c in sums])

    # From here on there is one row per week.
    weeks = spark.range(first, last + 1).select(F.col("id").cast("int").alias("week"))
    moved = reduce(lambda a, b: a.join(b, "week", "left"), [changes(counted), changes(buyers)], weeks)
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    totals = moved.select("week", *[total(c).alias(c) for c in moved.columns if c != "week"])
    known = lambda c: F.when(F.col("amounts") > 0, F.col(c))
    return totals.select(F.timestamp_micros(F.col("week").cast("bigint") * _WEEK + _MONDAY).alias("run_at"),
                         F.col("orders").cast("bigint").alias("total_orders"), known("revenue").cast("bigint").alias("total_revenue"),
                         F.col("customers").cast("bigint").alias("total_customers"),
                         known("annual_value").cast("decimal(20,2)").alias("est_annual_value"),
                         safe_ratio(F.col("subscribers"), F.col("customers")).alias("subscriber_rate"))


def record_runs(figures: DataFrame, table_dir: str) -> DataFrame:
    """Add runs to the history table in ``table_dir`` and return the history.

    The table only grows; of several rows for one run the one recorded last
    counts, so repeating a run replaces its figures.
    """
    path = f"{table_dir}/weekly_runs"
    figures.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)
    return latest_per_key(figures.sparkSession.read.parquet(path), "run_at", ["recorded_at"], FIGURES).select("run_at", *FIGURES)


def weekly_warehouse_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Headline figures of every weekly run, kept in a history table.

    Without a ``table_dir`` the runs start a new table under the workspace.
    """
    figures = weekly_figures(tables.order_lines(spark, data_dir), tables.shopper_extract(spark, data_dir))
    return record_runs(figures, table_dir or run_folder(spark, "weekly"))
