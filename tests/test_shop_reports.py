"""Every report over the hand-made shop in ``shop``, against rows checked by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketlens.plans import dashboard, quality_reports
from basketlens.plans.pipeline import fact_rows
from tests.shop import write_shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def plain(row) -> tuple:
    """Decimals as floats, floats to four places."""
    return tuple(float(v) if isinstance(v, Decimal) else round(v, 4) if isinstance(v, float) else v for v in row)


def test_only_the_missing_location_violates_a_constraint(spark, shop):
    report = quality_reports.constraint_audit(spark, shop)
    assert [tuple(r) for r in report.where("violations > 0").collect()] == [("dim_location", "not_null:location", 1)]
    assert report.count() == 50


def test_kpis_under_a_selection(spark, shop):
    fact = fact_rows(spark, shop)
    got = dashboard.sliced_kpis_report(fact, {"category": ["Footwear"], "location": ["Texas"]}).collect()
    assert sorted(plain(r) for r in got) == [("18-24", 90, 1, 90.0, 1.0, 0.5294, 0.5, 1), ("65+", 80, 1, 80.0, 1.0, 0.4706, 0.5, 0)]
