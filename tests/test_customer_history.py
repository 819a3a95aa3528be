"""Customer versions, orders as of their day, and spend around a switch, on rows made by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from basketlens.operators.history import customer_versions, with_attributes_of_the_day
from basketlens.plans.customer_history import subscription_switch_report

SNAPSHOT = ("customer_id long, extract_id long, source_row long, extracted_at timestamp, age int, gender string, "
            "subscription_status string, previous_purchases int, frequency_of_purchases string")
LINE = "line_id long, customer_id long, purchase_amount long, ordered_at timestamp"
START = datetime(2025, 1, 1)


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def snapshots(spark, rows):
    """Rows (customer, extract, day, subscription, age); the other attributes stay the same."""
    return spark.createDataFrame([(c, e, 1, day(d), age, None, sub, 3, "Weekly") for c, e, d, sub, age in rows], SNAPSHOT)


def versions(df):
    rows = df.orderBy("customer_id", "version").collect()
    return [(r.customer_id, r.version, r.subscription_status, r.age, (r.valid_from - START).days,
             r.valid_to and (r.valid_to - START).days, r.is_current) for r in rows]


def test_a_late_extract_splits_and_closes_versions(spark):
    first = [(1, 10, 0, "No", None), (1, 12, 20, "No", None), (2, 10, 0, "No", 40), (2, 12, 20, "Yes", 40)]
    assert versions(customer_versions(snapshots(spark, first))) == [
        (1, 1, "No", None, 0, None, True), (2, 1, "No", 40, 0, 20, False), (2, 2, "Yes", 40, 20, None, True)]
    late = [(1, 13, 10, "Yes", None), (2, 13, 10, "Yes", 40)]
    assert versions(customer_versions(snapshots(spark, first + late + first))) == [
        (1, 1, "No", None, 0, 10, False), (1, 2, "Yes", None, 10, 20, False), (1, 3, "No", None, 20, None, True),
        (2, 1, "No", 40, 0, 10, False), (2, 2, "Yes", 40, 10, None, True)]


def test_of_snapshots_at_one_time_the_last_extract_counts(spark):
    rows = [(1, 11, 0, "Yes", None), (1, 10, 0, "No", None), (1, 12, 5, None, None)]
    assert versions(customer_versions(snapshots(spark, rows))) == [(1, 1, "Yes", None, 0, 5, False), (1, 2, None, None, 5, None, True)]


def test_lines_take_the_version_that_held_when_they_were_ordered(spark):
    held = customer_versions(snapshots(spark, [(1, 10, 10, "No", 30), (1, 11, 20, "Yes", 31)]))
    lines = spark.createDataFrame([(1, 1, 5, day(9.9)), (2, 1, 5, day(10)), (3, 1, 5, day(19.9)), (4, 1, 5, day(20)), (5, 1, 5, day(99)),
                                   (6, 2, 5, day(15)), (7, None, 5, day(15))], LINE)
    got = with_attributes_of_the_day(lines, held, "ordered_at").orderBy("line_id").collect()
    assert [(r.line_id, r.version, r.age) for r in got] == [(1, None, None), (2, 1, 30), (3, 1, 30), (4, 2, 31), (5, 2, 31),
                                                            (6, None, None), (7, None, None)]


def test_switchers_are_compared_with_customers_who_stay(spark):
    guest = 99999999
    taken = snapshots(spark, [(1, 1, 50, "No", 1), (1, 2, 100, "Yes", 1), (2, 1, 50, "No", 1), (2, 2, 100, "No", 1),
                              (3, 1, 50, "Yes", 1), (3, 2, 100, None, 1), (4, 1, 0, "No", 1), (4, 2, 20, "Yes", 1),
                              (guest, 1, 50, "No", 1), (guest, 2, 100, "Yes", 1)])
    lines = [(1, 9, 0, day(0)), (2, 9, 0, day(200)),
             (10, 1, 7, day(9.99)), (11, 1, 10, day(10)), (12, 1, None, day(60)), (13, 1, 30, day(100)), (14, 1, 5, day(189.99)), (15, 1, 9, day(190)),
             (20, 2, 4, day(99)), (21, 2, 6, day(101)), (30, guest, 1000, day(101))]
    table = spark.createDataFrame(lines + lines[:5], LINE)
    got = {(r.was_subscriber, r.is_subscriber): tuple(r)[2:] for r in subscription_switch_report(taken, table).collect()}
    assert got == {(False, True): (1, 10.0, 35.0, 25.0, 23.0), (False, False): (1, 4.0, 6.0, 2.0, 0.0), (True, False): (1, 0.0, 0.0, 0.0, None)}
