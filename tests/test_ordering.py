import random

import pandas as pd
from pyspark.sql import functions as F

from basketlens.operators.ordering import exclusive_prefix_sums, sequence_number
from basketlens.plans.customer_reports import top_fraction_share_report


def test_prefix_sums_match_pandas(spark):
    rnd = random.Random(11)
    rows = [(g, v, rnd.randint(1, 5)) for g in ["a", "b", None] for v in rnd.sample(range(500), 120)]
    df = spark.createDataFrame(rows, "g string, v long, c long")
    got = exclusive_prefix_sums(df, "v", ["c"], ["g"], buckets=7).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "v", "c"]).sort_values(["v"])
    exp["before"] = exp.groupby(exp["g"].fillna("<null>"))["c"].cumsum() - exp["c"]
    got_map = {(r.g, r.v): r.before_c for r in got.itertuples()}
    for r in exp.itertuples():
        assert got_map[(r.g, r.v)] == r.before


def test_prefix_sums_descending(spark):
    df = spark.createDataFrame([(v, 1) for v in [5, 3, 9, 1]], "v long, c long")
    got = {r["v"]: r["before_c"] for r in exclusive_prefix_sums(df, "v", ["c"], descending=True)
           .collect()}
    assert got == {9: 0, 5: 1, 3: 2, 1: 3}


def test_sequence_number_is_exact(spark):
    rnd = random.Random(5)
    keys = rnd.sample(range(10_000), 700)
    df = spark.createDataFrame([(k, None if k % 50 == 0 else str(k % 7)) for k in keys],
                               "k long, s string")
    got = sequence_number(df, [F.col("s").asc_nulls_first(), F.col("k").asc()], "n", 5).toPandas()
    exp = sorted(((s is not None, s or "", k) for k, s in
                  [(k, None if k % 50 == 0 else str(k % 7)) for k in keys]))
    order = [k for _, _, k in exp]
    assert got.sort_values("n")["k"].tolist() == order
    assert sorted(got["n"].tolist()) == list(range(1, 701))


def ntile_reference(amounts, tiles=10):
    """Revenue per bucket from a literal sort, for comparison."""
    order = sorted(amounts, key=lambda a: (a is None, -(a or 0)))
    n = len(order)
    q, r = divmod(n, tiles)
    out, pos = [], 0
    for d in range(tiles):
        size = q + (1 if d < r else 0)
        chunk = order[pos:pos + size]
        out.append(sum(a for a in chunk if a is not None) if chunk else None)
        pos += size
    return out
