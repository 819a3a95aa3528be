"""A randomised discount test: assigning customers to arms, checking their balance, and reading the result."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import safe_ratio
from basketlens.operators.common import run_folder, stored
from basketlens.operators.forecast import utc
from basketlens.operators.order_fact import dedupe_lines
from basketlens.operators.ordering import exclusive_prefix_sums
from basketlens.plans.pipeline import ready_rows
from basketlens.sources import tables
from basketlens.sources.tables import GUEST_ACCOUNT

STRATUM = ["is_subscriber", "gender"]
ARMS = ("discount", "holdout")
#: Parts into which each stratum is split while its customers are put in random order.
PARTS = 4096

TEST_START, TEST_DAYS = datetime(2026, 7, 1), timedelta(days=180)


def assign_arms(customers: DataFrame, seed: int, parts: int = PARTS) -> DataFrame:
    """Assign each customer to one of two arms at random, balanced within every stratum.

    A hash of seed and customer number puts each stratum in random order, and arms
    alternate along it, so their sizes differ by at most one.  The order is never sorted as
    a whole: the hash's range is cut into parts, each is sorted on its own, and a
    part's first position follows from the sizes of the parts before it.
    """
    draw = F.xxhash64(F.lit(seed), "customer_id")
    part = F.pmod(F.shiftrightunsigned(draw, 20), F.lit(parts)).alias("part")
    drawn = customers.select("customer_id", *STRATUM, draw.alias("draw"), part)
    within = Window.partitionBy(*STRATUM, "part").orderBy("draw", "customer_id")
    before = Window.partitionBy(*STRATUM).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = drawn.groupBy(*STRATUM, "part").agg(F.count(F.lit(1)).alias("n")) \
        .select(*[F.col(c).alias(f"_{c}") for c in STRATUM], F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    same = F.col("part") == F.col("_part")
    for c in STRATUM:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    first = F.pmod(F.xxhash64(F.lit(seed), *STRATUM), F.lit(2))  # which arm leads, and so takes an odd customer
    return drawn.withColumn("row", F.row_number().over(within)).join(offsets, same).select(
        "customer_id", *STRATUM, F.when((F.col("row") + F.col("offset") + first) % 2 == 0, ARMS[0]).otherwise(ARMS[1]).alias("arm"))


def balance_report(assignment: DataFrame, ready: DataFrame, measures=("age", "purchase_amount", "est_annual_value")) -> DataFrame:
    """Per measure both arms' sizes and means, and their difference in standard deviations."""
    rows = assignment.select("customer_id", "arm").join(ready.select("customer_id", *measures), "customer_id")
    long = rows.select("arm", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m"))
    of = lambda arm: F.when(F.col("arm") == arm, F.col("m.value"))
    return long.groupBy("m.measure").agg(
        *[F.count_if(F.col("arm") == a).alias(f"{a}_customers") for a in ARMS], *[F.avg(of(a)).alias(f"{a}_mean") for a in ARMS],
        safe_ratio(F.avg(of(ARMS[0])) - F.avg(of(ARMS[1])), F.stddev_pop("m.value")).alias("standardised_difference"))


def holdout_readout(spending: DataFrame) -> DataFrame:
    """Effect of the discount from ``spending`` (arm, before, after), plain and adjusted for earlier spend.

    The adjusted figures subtract what earlier spend predicts, which narrows the interval
    without moving the expected effect.  Everything follows from sums over arms, and
    Cliff's delta from a histogram of spend, so no arm is ever sorted or paired.
    """
    spending = stored(spending.select("arm", F.col("before").cast("double").alias("before"), F.col("after").cast("double").alias("after")), "spending")
    fit = spending.agg(F.avg("before").alias("mean"), F.covar_pop("after", "before").alias("cov"), F.var_pop("before").alias("var")).first()
    slope = fit["cov"] / fit["var"] if fit["var"] else 0.0
    adjusted = F.col("after") - slope * (F.col("before") - F.lit(fit["mean"] or 0.0))
    methods = F.explode(F.array(F.struct(F.lit("unadjusted").alias("method"), F.col("after").alias("y")),
                                F.struct(F.lit("adjusted").alias("method"), adjusted.alias("y")))).alias("m")
    of = lambda arm: F.when(F.col("arm") == arm, F.col("m.y"))
    size = lambda arm: F.count_if(F.col("arm") == arm)
    variance = lambda arm: safe_ratio(F.when(size(arm) > 1, F.var_samp(of(arm))), size(arm))
    figures = spending.select("arm", methods).groupBy("m.method").agg(
        size(ARMS[0]).alias("discount_customers"), size(ARMS[1]).alias("holdout_customers"),
        (F.avg(of(ARMS[0])) - F.avg(of(ARMS[1]))).alias("effect"), F.sqrt(variance(ARMS[0]) + variance(ARMS[1])).alias("standard_error"))
    held = spending.groupBy("after").agg(*[F.count_if(F.col("arm") == a).alias(a) for a in ARMS])
    below = exclusive_prefix_sums(held, "after", list(ARMS))
    wins = below.agg(F.sum(F.col(ARMS[0]) * F.col(f"before_{ARMS[1]}") - F.col(ARMS[1]) * F.col(f"before_{ARMS[0]}")).alias("w")).first()["w"]
    pairs = F.col("discount_customers").cast("double") * F.col("holdout_customers")
    return figures.select("*", (F.col("effect") - 1.96 * F.col("standard_error")).alias("ci_low"),
                          (F.col("effect") + 1.96 * F.col("standard_error")).alias("ci_high"),
                          safe_ratio(F.lit(wins), pairs).alias("cliffs_delta"))


def spend_around(lines: DataFrame, start: datetime, span: timedelta) -> DataFrame:
    """(customer_id, before, after): spend within ``span`` on either side of ``start``, of customers known by then."""
    lines = dedupe_lines(lines.select("line_id", "customer_id", "purchase_amount", "ordered_at")) \
        .where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_ACCOUNT))
    at, amount = F.col("ordered_at"), F.coalesce("purchase_amount", F.lit(0))
    spent = lambda low, high: F.sum(F.when((at >= utc(low)) & (at < utc(high)), amount).otherwise(0))
    return lines.groupBy("customer_id").agg(F.min("ordered_at").alias("first"), spent(start - span, start).alias("before"),
                                            spent(start, start + span).alias("after")).where(F.col("first") < utc(start)).drop("first")


# Named jobs ---------------------------------------------------------------

def discount_holdout_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Customers assigned to the discount or the holdout arm; assignment and balance are written as tables."""
    ready = stored(ready_rows(spark, data_dir).where(F.col("customer_id") != GUEST_ACCOUNT)
                   .select("customer_id", *STRATUM, "age", "purchase_amount", "est_annual_value"), "test-customers")
    out_dir = run_folder(spark, "discount-test")
    assign_arms(ready, seed).write.parquet(f"{out_dir}/assignment")
    assignment = spark.read.parquet(f"{out_dir}/assignment")
    balance_report(assignment, ready).write.parquet(f"{out_dir}/balance")
    return assignment


def discount_holdout_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of a discount test whose discount arm holds the odd customer numbers."""
    spending = spend_around(tables.order_lines(spark, data_dir), TEST_START, TEST_DAYS)
    return holdout_readout(spending.withColumn("arm", F.when(F.col("customer_id") % 2 != 0, ARMS[0]).otherwise(ARMS[1])))
