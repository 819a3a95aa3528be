"""The line-level fact is taken from lines that were joined to their customers once."""

from __future__ import annotations

from basketlens.operators.order_fact import order_fact_split
from basketlens.operators.prepare import analysis_ready
from basketlens.operators.snapshot import current_snapshot
from basketlens.sources import tables
from tests.shop import write_shop


def test_lines_are_joined_to_customers_once(spark, scratch_dir):
    shop = write_shop(spark, scratch_dir + "/shop")
    ready = analysis_ready(current_snapshot(tables.shopper_extract(spark, shop)))
    fact, dropped = order_fact_split(tables.order_lines(spark, shop), ready)
    assert not [f for df in (fact, dropped) for f in df.inputFiles() if f.startswith(f"file://{shop}")]
    assert sorted(r.line_id for r in fact.collect()) == [1, 2, 3, 4, 5, 6]
    assert {r.reason: r.lines for r in dropped.collect()} == {"null_customer": 1, "unknown_customer": 2}
