"""Jobs that forecast revenue and churn: a backtest on held-back months, and a forecast from the latest order on."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.common import run_folder, stored
from basketlens.operators.forecast import forecast_churn, forecast_revenue, outcome
from basketlens.operators.order_fact import dedupe_lines
from basketlens.sources import tables
from basketlens.sources.tables import GUEST_ACCOUNT

#: Lines from here on are held back from the backtested models.
CUTOFF = datetime(2026, 7, 1)


def customer_lines(lines: DataFrame) -> DataFrame:
    """Each line of a customer of their own once, stored: the models read them several times."""
    lines = lines.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_ACCOUNT))
    return stored(dedupe_lines(lines.select("line_id", "order_id", "customer_id", "purchase_amount", "ordered_at")), "customer-lines")


def after_latest_order(lines: DataFrame) -> datetime | None:
    """The first microsecond after all orders, in UTC."""
    latest = lines.agg(F.max(F.unix_micros("ordered_at"))).first()[0]
    return None if latest is None else datetime(1970, 1, 1) + timedelta(microseconds=latest + 1)


def ltv_job(lines: DataFrame, out_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Backtest the revenue model at ``cutoff``; store the latest model and everyone's next half-year in ``out_dir``."""
    lines = customer_lines(lines)
    now = after_latest_order(lines)
    if now is not None:
        upcoming, model = forecast_revenue(lines, now)
        upcoming.select("customer_id", "recency_days", "frequency", "monetary", "predicted_revenue").write.parquet(f"{out_dir}/next_half_year")
        if model is not None:
            model.save(f"{out_dir}/model")
    backtest, _ = forecast_revenue(lines, cutoff)
    return backtest.join(outcome(lines, cutoff), "customer_id", "left").select(
        "customer_id", "recency_days", "frequency", "monetary", F.coalesce("revenue", F.lit(0)).alias("actual_revenue"), "predicted_revenue")


def churn_job(lines: DataFrame, extract: DataFrame, out_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Backtest the churn model at ``cutoff``; store the latest model and everyone's probability in ``out_dir``."""
    lines = customer_lines(lines)
    now = after_latest_order(lines)
    if now is not None:
        upcoming, model = forecast_churn(lines, extract, now)
        upcoming.select("customer_id", "churn_probability").write.parquet(f"{out_dir}/next_half_year")
        if model is not None:
            model.save(f"{out_dir}/model")
    backtest, _ = forecast_churn(lines, extract, cutoff)
    return backtest.join(outcome(lines, cutoff), "customer_id", "left").select(
        "customer_id", F.col("revenue").isNull().alias("churned"), "churn_probability")


# Named jobs ---------------------------------------------------------------

def customer_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's forecast revenue of a half-year next to the actual one."""
    return ltv_job(tables.order_lines(spark, data_dir), run_folder(spark, "ltv"))


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability of not ordering for half a year next to what happened."""
    return churn_job(tables.order_lines(spark, data_dir), tables.shopper_extract(spark, data_dir), run_folder(spark, "churn"))
