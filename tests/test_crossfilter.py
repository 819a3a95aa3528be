"""Cards under a selection, on a fact made by hand."""

from __future__ import annotations

import pytest

from basketlens.plans.crossfilter import SLICERS, cards_under_selection, crossfilter_report

HIGH, MID = "High-value regulars", "Steady mid-tier"
FACT = ("customer_id long, category string, season string, segment string, age_band string, is_subscriber boolean, "
        "received_discount boolean, review_rating_imputed boolean, review_rating double, purchase_amount long")
ROWS = [(1, "Shoes", "Fall", HIGH, "18-24", True, True, False, 4.0, 10), (1, "Hats", "Fall", HIGH, "18-24", True, False, True, 3.0, 20),
        (2, "Shoes", None, MID, "25-34", False, True, False, 2.0, 40), (2, "Shoes", "Fall", MID, "25-34", False, True, True, 3.0, None),
        (3, "Hats", "Fall", HIGH, "25-34", False, False, False, None, 80)]


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(ROWS, FACT)


def test_a_measures_own_filter_replaces_the_selection_on_its_column(fact):
    got = {(r.slicer, r.value): tuple(r)[2:] for r in crossfilter_report(fact).collect()}
    # revenue, orders, customers, subscriber rate, discount rate, imputed, observed rating, high-value customers
    assert got["category", "Shoes"] == (50, 3, 2, 1 / 2, 1.0, 1, 3.0, 1)
    assert got["season", None] == (40, 1, 1, 0.0, 1.0, 0, 2.0, 0)
    assert got["is_subscriber", "false"] == (120, 3, 2, 1 / 2, 2 / 3, 1, 2.0, 1)
    assert got["received_discount", "false"] == (100, 2, 2, 1 / 2, 3 / 2, 1, None, 2)
    assert got["review_rating_imputed", "true"] == (20, 2, 2, 1 / 2, 1 / 2, 2, 3.0, 1)
    assert got["segment", MID] == (40, 2, 1, 0.0, 1.0, 1, 2.0, 2)
    assert len(got) == 2 + 2 + 2 + 2 + 2 + 2 + 2


def test_one_value_selected_gives_the_same_cards_as_all_at_once(fact):
    every = {(r.slicer, r.value): tuple(r)[2:] for r in crossfilter_report(fact).collect()}
    for slicer in SLICERS:
        for value in {r[slicer] for r in fact.collect()} - {None}:
            key = str(value).lower() if isinstance(value, bool) else value
            assert tuple(cards_under_selection(fact, {slicer: [value]}).first()) == every[slicer, key]


def test_selections_on_other_columns_still_apply(fact):
    got = cards_under_selection(fact, {"is_subscriber": [False], "category": ["Shoes"]}).first()
    assert (got.total_customers, got.subscriber_rate, got.discount_rate) == (1, 1.0, 1.0)
    nothing = cards_under_selection(fact, {"category": ["Gloves"]}).first()
    assert tuple(nothing) == (None, 0, 0, None, None, 0, None, 0)
    assert crossfilter_report(fact.limit(0)).count() == 0
