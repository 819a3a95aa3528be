"""Weekly figures against the whole analysis run on what was known by each Monday."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from basketlens.operators.order_fact import order_fact
from basketlens.operators.prepare import analysis_ready
from basketlens.operators.snapshot import current_snapshot
from basketlens.plans.dashboard import kpi_cards_report
from basketlens.plans.weekly import FIGURES, record_runs, weekly_figures
from basketlens.sources.tables import SNAPSHOT_COLUMNS

LINE = ("line_id long, order_id long, customer_id long, item_purchased string, category string, location string, season string, "
        "purchase_amount long, review_rating double, discount_applied string, received_at timestamp")


def test_each_run_equals_the_analysis_of_its_day(spark, data_root):
    lines, extract = (spark.read.parquet(os.path.join(data_root, "odd", f"{t}.parquet")) for t in ("order_lines", "shopper_extract"))
    runs = weekly_figures(lines, extract).orderBy("run_at").collect()
    busy = [r for r in runs if r.total_orders]
    assert all((b.run_at - a.run_at).days == 7 and a.run_at.weekday() == 0 for a, b in zip(runs, runs[1:]))
    for run in (busy[0], busy[len(busy) // 2], busy[-1]):
        known = current_snapshot(extract.where(F.col("extracted_at") < F.lit(run.run_at)))
        cards = kpi_cards_report(order_fact(lines.where(F.col("received_at") < F.lit(run.run_at)), analysis_ready(known))).first()
        assert [run[c] for c in FIGURES] == [cards[c] for c in FIGURES]


def test_late_data_count_from_the_next_run_and_leave_earlier_runs_alone(spark):
    # Mondays are 6, 13, 20 and 27 January 2025.
    def snapshot(customer, extract, at, rating, subscribed, cadence="Weekly"):
        row = dict.fromkeys(SNAPSHOT_COLUMNS) | {"customer_id": customer, "age": 30, "category": "Hats", "review_rating": rating,
                                                 "subscription_status": subscribed, "frequency_of_purchases": cadence}
        return (*row.values(), extract, 1, at)

    schema = ", ".join(f"{c} {'long' if c == 'customer_id' else 'int' if c == 'age' else 'double' if c == 'review_rating' else 'string'}"
                       for c in SNAPSHOT_COLUMNS) + ", extract_id long, source_row long, extracted_at timestamp"
    day = lambda d: datetime(2025, 1, d)
    taken = [snapshot(1, 1, day(1), 4.0, "Yes"), snapshot(2, 1, day(7), None, "No", "Monthly"),
             snapshot(1, 2, day(20), None, "No", "Unknown")]  # known only after the run of the 20th, and no longer ready
    line = lambda n, customer, amount, at: (n, n, customer, "Hat", "Hats", "Ohio", "Fall", amount, None, "No", at)
    lines = [line(1, 1, 100, day(5)), line(2, 2, 30, day(6)), line(3, 1, None, day(14)), line(4, 9, 5, day(26)), line(1, 1, 100, day(5))]
    figures = weekly_figures(spark.createDataFrame(lines, LINE), spark.createDataFrame(taken, schema))
    got = [tuple(r)[1:] for r in figures.orderBy("run_at").collect()]
    rate, monthly = 52.14, 12.17
    expected = [(1, 100, 1, 100 * rate, 1.0), (2, 130, 2, 100 * rate + 30 * monthly, 0.5), (3, 130, 2, 100 * rate + 30 * monthly, 0.5),
                (0, None, 0, None, None)]  # without customer 1 no hat has a rating to fill customer 2's from
    assert [tuple(float(x) if x is not None else None for x in r) for r in got] == \
        [tuple(round(float(x), 2) if x is not None else None for x in r) for r in expected]


def test_a_repeated_run_replaces_its_own_row(spark, scratch_dir):
    schema = "run_at timestamp, total_orders long, total_revenue long, total_customers long, est_annual_value decimal(20,2), subscriber_rate double"
    row = lambda d, n: (datetime(2025, 1, d), n, n, n, None, None)
    record_runs(spark.createDataFrame([row(6, 1), row(13, 2)], schema), scratch_dir)
    history = record_runs(spark.createDataFrame([row(13, 3), row(20, 4)], schema), scratch_dir)
    assert [(r.run_at.day, r.total_orders) for r in history.orderBy("run_at").collect()] == [(6, 1), (13, 3), (20, 4)]
