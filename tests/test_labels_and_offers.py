"""Label spellings, drift between extracts and reminders, on rows made by hand and against plain Python."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from basketlens.plans.labels import drift_report, extract_drift_report, label_standardisation, standardise_labels
from basketlens.plans.offers import cadence_uplift_plan, uplift_plan
from basketlens.sources import tables


def test_variants_take_the_commonest_clean_spelling(spark, tmp_path):
    lines = spark.createDataFrame([(1, "Hat"), (1, "Hat"), (2, " hat"), (3, "hat"), (4, "big  Hat"), (5, " \t"), (6, None)], "line_id long, item string")
    extract = spark.createDataFrame([(1, 1, "HAT", "Hat"), (1, 2, "Big Hat", "x")], "extract_id long, source_row long, item string, size string")
    got = {(r.column_name, r.value): (r.standard_value, r.rows) for r in
           standardise_labels({"lines": lines, "extract": extract}, str(tmp_path)).collect()}
    assert got == {("item", "Hat"): ("hat", 1), ("item", " hat"): ("hat", 1), ("item", "hat"): ("hat", 1), ("item", "HAT"): ("hat", 1),
                   ("item", "big  Hat"): ("Big Hat", 1), ("item", "Big Hat"): ("Big Hat", 1), ("item", " \t"): (None, 1),
                   ("size", "Hat"): ("Hat", 1), ("size", "x"): ("x", 1)}
    written = [tuple(r) for r in spark.read.parquet(str(tmp_path / "lines")).collect()]
    assert sorted(written, key=str) == [(1, "hat"), (1, "hat"), (2, "hat"), (3, "hat"), (4, "Big Hat"), (5, None), (6, None)]
    again = standardise_labels({n: spark.read.parquet(str(tmp_path / n)) for n in ("lines", "extract")}, str(tmp_path / "again"))
    assert again.where("value <> standard_value").count() == 0


def plain_drift(rows):
    """The same report from rows (extract, row, value) of one column."""
    rows, out = set(rows), {}
    for extract in sorted({r[0] for r in rows}):
        now, before = (Counter(v for e, _, v in rows if keep(e)) for keep in (lambda e: e == extract, lambda e: e < extract))
        n, m = sum(now.values()), sum(before.values())
        out[extract] = (n, now[None] / n, *((len({*now} - {*before} - {None}), sum(abs(now[v] / n - before[v] / m) for v in {*now, *before}) / 2)
                                           if m else (None, None)))
    return out


def test_drift_compares_with_all_earlier_extracts(spark):
    values = {1: ["a", "a", "b", None], 2: ["a", "b", "a", None, None, None, "b", "a"], 4: ["c", "C"], 7: ["a", "c", None]}
    rows = [(e, n, v) for e, own in values.items() for n, v in enumerate(own)]
    got = {r.extract_id: tuple(r)[2:] for r in drift_report(spark.createDataFrame(rows + rows[:3], "extract_id long, source_row long, size string")).collect()}
    want = plain_drift(rows)
    assert got.keys() == want.keys() and got[1] == (4, 0.25, None, None) and got[4] == (2, 0.0, 2, 1.0)
    assert all(got[e] == pytest.approx(want[e]) for e in (2, 4, 7))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_over_whole_tables_agree_with_plain_python(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data):
        pytest.skip("no such tables")
    rows = tables.shopper_extract(spark, data).select("extract_id", "source_row", "season").collect()
    drift = extract_drift_report(spark, data)
    got = {r.extract_id: tuple(r)[2:] for r in drift.where("column_name = 'season'").collect()}
    want = plain_drift(tuple(r) for r in rows)
    assert got.keys() == want.keys() and all(a == pytest.approx(b) for e in got for a, b in zip(got[e], want[e]) if b is not None)
    labels = {r.value: r.standard_value for r in label_standardisation(spark, data).where("column_name = 'category'").collect()}
    assert {labels[v] for v in labels if v.strip().lower() == "clothing"} == {"Clothing"}
    plan = cadence_uplift_plan(spark, data)
    assert plan.count() == plan.select("customer_id").distinct().count() > 0


def test_reminders_follow_the_last_order_and_name_the_item_of_most_orders(spark):
    ready = spark.createDataFrame([(1, 365, 100, Decimal(100)), (2, 90, None, None), (3, 90, 10, Decimal("40.60")), (4, 7, 1, Decimal(52)),
                                   (99999999, 90, 1, Decimal("4.06"))],
                                  "customer_id long, purchase_frequency_days int, purchase_amount long, est_annual_value decimal(18,2)")
    day = lambda n: datetime(2025, 1, n)
    rows = [(1, 1, 1, "Hat", day(1)), (2, 1, 1, "Hat", day(1)), (3, 2, 1, "Cap", day(2)), (4, 3, 1, "Cap", day(3)), (5, 4, 1, "Hat", day(3)),
            (6, 5, 1, None, day(4)), (7, 6, 1, None, day(5)), (8, 7, 1, None, day(6)), (9, 8, 2, None, day(1))]
    lines = spark.createDataFrame(rows + rows[:1], "line_id long, order_id long, customer_id long, item_purchased string, ordered_at timestamp")
    got = {r.customer_id: tuple(r)[1:] for r in uplift_plan(ready, lines).collect()}
    assert got == {1: (365, 90, Decimal(100), Decimal(406), Decimal(306), day(6), datetime(2025, 4, 6), "Cap"),
                   2: (90, 30, None, None, None, day(1), day(31), None),
                   3: (90, 30, Decimal("40.60"), Decimal("121.70"), Decimal("81.10"), None, None, None)}
