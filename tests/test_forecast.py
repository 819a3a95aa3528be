"""Forecasts of revenue and churn: features by hand, no look ahead, and a backtest that beats the mean."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators.forecast import buying_history
from basketlens.plans.forecasts import CUTOFF, churn_job, ltv_job

LINE = "line_id long, order_id long, customer_id long, purchase_amount long, ordered_at timestamp"


def test_history_counts_orders_before_the_time_only(spark):
    at = datetime(2026, 1, 10)
    rows = [(1, 1, 7, 10, datetime(2026, 1, 8, 1)), (2, 1, 7, None, datetime(2026, 1, 8, 1)), (3, 2, 7, 30, datetime(2025, 1, 1)),
            (4, 3, 7, 99, at), (5, 4, 8, 99, at)]
    got = buying_history(spark.createDataFrame(rows, LINE), at).collect()
    assert [(r.customer_id, r.recency_days, r.frequency, r.monetary, r.orders_year, r.revenue_half) for r in got] == [(7, 1, 2, 20.0, 1.0, 10.0)]


def shoppers(spark, count=1_200):
    """Customers who order at a rate of their own, or stop at some time."""
    draw, rows = np.random.default_rng(3), []
    for customer in range(count):
        gap, stop = draw.gamma(2, 30) + 3, draw.exponential(700)
        day = draw.uniform(0, 200)
        while day < min(stop, 729):
            rows.append((len(rows), len(rows), customer, int(draw.integers(20, 100)), datetime(2025, 1, 1) + timedelta(days=day)))
            day += draw.exponential(gap)
    return spark.createDataFrame(rows, LINE)


def test_backtests_beat_the_mean_and_see_nothing_later(spark, data_root, scratch_dir):
    lines = shoppers(spark)
    extract = spark.read.parquet(os.path.join(data_root, "sf0.001", "shopper_extract.parquet"))
    folder = lambda name: os.path.join(scratch_dir, name)
    spent = ltv_job(lines, folder("a")).toPandas().set_index("customer_id").sort_index()
    error = (spent.actual_revenue - spent.predicted_revenue).abs().mean()
    assert error < 0.9 * (spent.actual_revenue - spent.actual_revenue.mean()).abs().mean() and (spent.predicted_revenue >= 0).all()
    left = churn_job(lines, extract, folder("b")).toPandas().set_index("customer_id").sort_index()
    gone, back = left.churn_probability[left.churned], left.churn_probability[~left.churned]
    assert np.mean(gone.to_numpy()[:, None] > back.to_numpy()[None, :]) > 0.65
    assert abs(left.churn_probability.mean() - left.churned.mean()) < 0.15
    # Other lines after the cutoff leave the forecasts as they are.
    changed = lines.withColumn("purchase_amount", F.when(F.col("ordered_at") >= F.lit(CUTOFF), 5_000).otherwise(F.col("purchase_amount")))
    again = ltv_job(changed, folder("c")).toPandas().set_index("customer_id").sort_index()
    assert np.allclose(again.predicted_revenue, spent.predicted_revenue) and again.actual_revenue.sum() > spent.actual_revenue.sum()
    assert spark.read.parquet(folder("a") + "/next_half_year").count() == lines.select("customer_id").distinct().count()


def test_without_history_there_is_no_model(spark, data_root, scratch_dir):
    empty = spark.createDataFrame([], LINE)
    assert ltv_job(empty, os.path.join(scratch_dir, "none")).count() == 0
    late = spark.createDataFrame([(1, 1, 1, 10, datetime(2026, 6, 1))], LINE)
    assert [tuple(r) for r in ltv_job(late, os.path.join(scratch_dir, "late")).collect()] == [(1, 30, 1, 10.0, 0, 0.0)]
