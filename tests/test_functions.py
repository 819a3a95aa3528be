import math

import pytest
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.functions.numeric import (
    chi2_upper_tail, erfc, half_even_decimal, ratio_half_up, regularized_gamma_q,
    round_half_even,
)
from basketlens.operators import common
from basketlens.operators.prepare import add_derived_columns
from basketlens.plans.quality_reports import duplicate_audit_report


def one(df):
    return df.collect()[0]


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(4562, 80)], "num long, den long")
    row = one(df.select(round_half_even(F.col("num") / F.col("den"), 2).alias("even"),
                        ratio_half_up(F.col("num"), F.col("den"), 2).alias("up")))
    assert row["even"] == pytest.approx(57.02)
    assert float(row["up"]) == pytest.approx(57.03)


def test_half_up_is_symmetric_and_null_safe(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (1, 0), (7, 3)], "num long, den long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("num"), F.col("den"), 0)).collect()]
    assert [None if g is None else float(g) for g in got] == [-3.0, 3.0, None, 2.0]


def test_half_up_exact_for_large_denominators(spark):
    # 10**7 + 5 halves exactly at 0.5 scaled; a 6-digit decimal quotient would misround
    df = spark.createDataFrame([(2 * 10**9 + 1, 4 * 10**9)], "num long, den long")
    got = one(df.select(ratio_half_up(F.col("num"), F.col("den"), 1).alias("q")))["q"]
    assert float(got) == 0.5


def test_annual_value_uses_rounded_rate(spark):
    df = spark.createDataFrame([(47, "Monthly", 30, 10, "Yes", "No")],
                               "purchase_amount long, frequency_of_purchases string, age int, "
                               "previous_purchases int, subscription_status string, "
                               "discount_applied string")
    row = one(add_derived_columns(df))
    assert float(row["purchases_per_year"]) == 12.17
    assert float(row["est_annual_value"]) == 571.99
    assert row["is_subscriber"] is True and row["received_discount"] is False


def test_age_and_loyalty_bins_are_right_closed(spark):
    ages = spark.createDataFrame([(a,) for a in [17, 18, 24, 25, 65, 120, 121, None]], "age int")
    got = [r[0] for r in ages.select(L.age_band(F.col("age"))).collect()]
    assert got == [None, "18-24", "18-24", "25-34", "65+", "65+", None, None]
    tiers = spark.createDataFrame([(p,) for p in [0, 10, 11, 25, 26, 40, 41, -1]], "p int")
    got = [r[0] for r in tiers.select(L.loyalty_tier(F.col("p"))).collect()]
    assert got == ["New", "New", "Developing", "Developing", "Established", "Established",
                   "Loyal", None]


def test_cadence_mapping_is_exact(spark):
    df = spark.createDataFrame([("Weekly",), ("weekly",), (" Monthly",), ("Quarterly",), (None,)],
                               "f string")
    got = [r[0] for r in df.select(L.cadence_days(F.col("f"))).collect()]
    assert got == [7, None, None, 90, None]


def test_yes_flag_is_case_sensitive(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("Y",), (None,)], "s string")
    assert [r[0] for r in df.select(L.is_yes(F.col("s"))).collect()] == [True, False, False, False]


def test_tail_functions(spark):
    df = spark.range(1)
    row = one(df.select(erfc(F.lit(1.0)).alias("e"),
                        regularized_gamma_q(F.lit(1.5), F.lit(2.0)).alias("q"),
                        chi2_upper_tail(F.lit(0.0), F.lit(3)).alias("zero"),
                        chi2_upper_tail(F.lit(3.84145882), F.lit(1)).alias("crit")))
    assert row["e"] == pytest.approx(0.157299, abs=1e-6)
    assert row["q"] == pytest.approx(0.261464, abs=1e-6)
    assert row["zero"] == 1.0
    assert row["crit"] == pytest.approx(0.05, abs=1e-6)


def test_half_even_decimal_type(spark):
    row = spark.range(1).select(half_even_decimal(F.lit(2.345), 6, 2).alias("x"))
    assert row.schema["x"].dataType.simpleString() == "decimal(6,2)"
    assert not math.isnan(float(one(row)["x"]))


def test_tables_are_dealt_in_more_parts_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(common, "PART_ROWS", 10)
    rows = spark.range(95).selectExpr("id % 19 as customer_id", "id as line_id")
    assert common.in_parts(rows, "line_id").rdd.getNumPartitions() == 10
    got = duplicate_audit_report(rows, rows.union(rows.limit(5))).collect()
    assert [r["surplus"] for r in sorted(got)] == [5, 5, 76, 0]
