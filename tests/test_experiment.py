"""Random assignment to arms, and the readout of a test with a known effect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketlens.plans.experiment import assign_arms, balance_report, holdout_readout


def customers(spark):
    strata = F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 3 == 0, "Female").otherwise("Male")
    return spark.range(5_001).select(F.col("id").alias("customer_id"), (F.col("id") % 2 == 0).alias("is_subscriber"), strata.alias("gender"),
                                     (F.col("id") / 50).cast("int").alias("age"))


def test_arms_are_even_in_every_stratum_and_random_within(spark):
    table = customers(spark)
    rows = assign_arms(table, 42, parts=16).toPandas().set_index("customer_id").sort_index()
    sizes = rows.groupby(["is_subscriber", "gender", "arm"], dropna=False).size().unstack()
    assert len(rows) == 5_001 and len(sizes) == 6 and (sizes.discount - sizes.holdout).abs().max() <= 1
    discount = (rows.arm == "discount").to_numpy()
    for own in (discount[::2], discount[1::2], discount[:2_500], discount[2_500:]):
        assert abs(own.mean() - 0.5) < 0.04
    assert abs(np.corrcoef(discount[:-6], discount[6:])[0, 1]) < 0.06
    balance = {r.measure: r for r in balance_report(assign_arms(table, 42), table, ["age"]).collect()}["age"]
    assert abs(balance.standardised_difference) < 0.1 and balance.discount_customers + balance.holdout_customers == 5_001


def test_assignment_depends_on_customers_and_seed_only(spark):
    table = customers(spark)
    arms = lambda df, seed: [r.arm for r in assign_arms(df, seed).orderBy("customer_id").collect()]
    first = arms(table, 42)
    assert first == arms(table.repartition(5, F.rand(3)), 42)
    assert 0.4 < np.mean(np.array(first) != np.array(arms(table, 43))) < 0.6


def test_readout_finds_a_planted_effect(spark):
    draw = np.random.default_rng(1)
    before = draw.gamma(2, 50, 4_000)
    arm = draw.random(4_000) < 0.5
    after = 0.8 * before + draw.normal(0, 10, 4_000) + 6 * arm
    rows = [("discount" if d else "holdout", float(b), float(round(a))) for d, b, a in zip(arm, before, after)]
    got = {r.method: r for r in holdout_readout(spark.createDataFrame(rows, "arm string, before double, after double")).collect()}
    adjusted, plain = got["adjusted"], got["unadjusted"]
    assert adjusted.ci_low < 6 < adjusted.ci_high and adjusted.standard_error < plain.standard_error / 4
    x, y = (np.array([r[2] for r in rows if r[0] == a]) for a in ("discount", "holdout"))
    assert abs(plain.effect - (x.mean() - y.mean())) < 1e-9
    assert abs(plain.cliffs_delta - np.sign(x[:, None] - y[None, :]).mean()) < 1e-12


def test_readout_of_tiny_arms(spark):
    rows = [("discount", 1, 5), ("holdout", 1, 3), ("holdout", 1, 5)]
    got = holdout_readout(spark.createDataFrame(rows, "arm string, before long, after long")).collect()
    assert {(r.effect, r.standard_error, r.cliffs_delta) for r in got} == {(1.0, None, 0.5)}
    assert holdout_readout(spark.createDataFrame([], "arm string, before long, after long")).count() == 0
