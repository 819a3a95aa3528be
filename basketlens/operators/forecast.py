"""What customers will spend, and whether they will come back, in the half-year after a given time.

A model for time T learns from T minus half a year: customers are described by what was
known then, and the half-year up to T says what came of it.  It is then applied to
what is known at T.  Nothing that happened at or after T enters, so a forecast
for a past T is an honest backtest of the same code that forecasts the future.

Features cover the latest year only, so that they mean the same at both times
however long a customer has been known.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.operators.common import stored
from basketlens.operators.snapshot import latest_per_key

HALF_YEAR, YEAR = timedelta(days=184), timedelta(days=365)
_DAY = 86_400_000_000
ORDER_FEATURES = ["orders_year", "orders_half", "revenue_year", "revenue_half", "freshness", "log_orders"]
SNAPSHOT_FEATURES = ["known", "subscribes", "stated_rate"]


def utc(moment: datetime) -> Column:
    """A literal of a naive UTC time, whatever the session's time zone."""
    return F.timestamp_micros(F.lit(round((moment - datetime(1970, 1, 1)).total_seconds() * 1e6)))


def buying_history(lines: DataFrame, at: datetime) -> DataFrame:
    """One row per customer with a line ordered before ``at``: recency, frequency, monetary value and features.

    ``lines`` holds each line once.  Orders are added up first, so counting them needs no distinct count.
    """
    orders = lines.where(F.col("ordered_at") < utc(at)).groupBy("customer_id", "order_id").agg(
        F.max(F.unix_micros("ordered_at")).alias("last"), F.coalesce(F.sum("purchase_amount"), F.lit(0)).alias("amount"))
    age = (F.unix_micros(utc(at)) - F.col("last")) / _DAY
    within = lambda span, what: F.sum(F.when(age <= span.days, what).otherwise(0)).cast("double")
    customers = orders.groupBy("customer_id").agg(
        F.min(F.floor(age)).cast("int").alias("recency_days"), F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("spent"),
        within(YEAR, F.lit(1)).alias("orders_year"), within(HALF_YEAR, F.lit(1)).alias("orders_half"),
        within(YEAR, F.col("amount")).alias("revenue_year"), within(HALF_YEAR, F.col("amount")).alias("revenue_half"))
    return customers.withColumn("monetary", F.col("spent") / F.col("frequency")) \
        .withColumn("freshness", F.exp(-F.col("recency_days") / 60)).withColumn("log_orders", F.log1p("orders_year")).drop("spent")


def outcome(lines: DataFrame, start: datetime, end: datetime | None = None) -> DataFrame:
    """(customer_id, revenue) of customers who ordered from ``start`` on, up to ``end`` if given."""
    later = lines.where(F.col("ordered_at") >= utc(start))
    if end is not None:
        later = later.where(F.col("ordered_at") < utc(end))
    return later.groupBy("customer_id").agg(F.coalesce(F.sum("purchase_amount"), F.lit(0)).alias("revenue"))


def with_snapshots(history: DataFrame, extract: DataFrame, at: datetime) -> DataFrame:
    """Add what the customer's latest snapshot before ``at`` says about subscription and cadence."""
    latest = latest_per_key(extract.where(F.col("extracted_at") < utc(at)), "customer_id", ["extracted_at", "extract_id", "source_row"],
                            ["subscription_status", "frequency_of_purchases"])
    days = L.cadence_days(F.col("frequency_of_purchases"))
    return history.join(latest.select(
        "customer_id", F.lit(1.0).alias("known"), L.is_yes(F.col("subscription_status")).cast("double").alias("subscribes"),
        F.coalesce(F.log1p(F.lit(365.0) / days), F.lit(0.0)).alias("stated_rate")), "customer_id", "left").fillna(0.0, SNAPSHOT_FEATURES)


def _vectors(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def forecast_revenue(lines: DataFrame, at: datetime) -> tuple[DataFrame, Model | None]:
    """``buying_history`` at ``at`` with ``predicted_revenue`` for the half-year from then on, and the model.

    A linear model with Huber's loss close to absolute error: it forecasts what a typical
    customer of this kind spends, and a few very large orders don't bend it.
    Without customers to learn from the forecast is 0 and there is no model.
    """
    past = at - HALF_YEAR
    known = buying_history(lines, past).join(outcome(lines, past, at), "customer_id", "left").fillna(0, ["revenue"])
    known = stored(known, "revenue-training")
    now = buying_history(lines, at)
    if known.isEmpty():
        return now.withColumn("predicted_revenue", F.lit(0.0)), None
    model = LinearRegression(labelCol="revenue", loss="huber", epsilon=1.01, maxIter=60, regParam=1e-3).fit(_vectors(known, ORDER_FEATURES))
    scored = model.transform(_vectors(now, ORDER_FEATURES))
    return scored.withColumn("predicted_revenue", F.greatest(F.col("prediction"), F.lit(0.0))).drop("prediction", "features"), model


def forecast_churn(lines: DataFrame, extract: DataFrame, at: datetime) -> tuple[DataFrame, Model | None]:
    """``buying_history`` at ``at`` with ``churn_probability``, that of no order in the next half-year, and the model.

    Logistic regression, whose mean probability equals the share of churned customers it learned from.
    Without customers to learn from the probability is 0.5 and there is no model.
    """
    past, features = at - HALF_YEAR, ORDER_FEATURES + SNAPSHOT_FEATURES
    known = with_snapshots(buying_history(lines, past), extract, past).join(outcome(lines, past, at), "customer_id", "left")
    known = stored(known.withColumn("churned", F.col("revenue").isNull().cast("double")), "churn-training")
    now = with_snapshots(buying_history(lines, at), extract, at)
    if known.isEmpty():
        return now.withColumn("churn_probability", F.lit(0.5)), None
    model = LogisticRegression(labelCol="churned", maxIter=60, regParam=1e-4).fit(_vectors(known, features))
    scored = model.transform(_vectors(now, features))
    return scored.withColumn("churn_probability", vector_to_array("probability")[1]) \
        .drop("prediction", "rawPrediction", "probability", "features"), model
