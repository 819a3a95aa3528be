"""Exact global-order computations without funnelling rows into one task.

Deciles, top-fraction shares, rank-sum tests and surrogate keys all need a
row's position in a global order.  A window without ``partitionBy`` would
send every row to a single task, so the helpers here work in two levels:

* ``exclusive_prefix_sums`` works on a histogram (one row per distinct value
  and group).  Values are split into buckets at approximate quantile edges
  (a bounded array per group), running sums are taken inside each bucket
  with a partitioned window, and bucket offsets come from a small
  per-bucket total table.  The result is exact; the edges only balance work.
* ``sequence_number`` numbers rows 1..n by unique sort keys of any type:
  range partitioning plus a within-partition sort, per-partition counts as
  offsets (one row per partition), and the row's index inside its partition.

A value held by a third of all rows is a single histogram row, so skewed
values cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.common import stored


DEFAULT_BUCKETS = 64


def exclusive_prefix_sums(hist: DataFrame, value_col: str, sum_cols, group_cols=(),
                          descending: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``before_<c>``: sum of ``c`` over rows strictly earlier in value order.

    ``hist`` must hold one row per (group, value) with a non-null value.
    Order is ascending by ``value_col`` within each group, or descending.
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)
    key = F.col(value_col).cast("double")
    if descending:
        key = -key
    h = hist.withColumn("_k", key)
    # One non-null text key per group, so null group values join like any other.
    gk = ["_gk"] if group_cols else []
    if group_cols:
        h = h.withColumn("_gk", F.to_json(F.struct(*[F.col(c) for c in group_cols])))
    probs = [i / buckets for i in range(1, buckets)]
    edges_agg = F.percentile_approx(F.col("_k"), probs, 1000).alias("_edges")
    if group_cols:
        edges = h.groupBy("_gk").agg(edges_agg)
        h = h.join(edges, on="_gk", how="left")
    else:
        found = h.agg(edges_agg).first()[0] or []
        h = h.withColumn("_edges", F.array(*[F.lit(float(e)) for e in found])
                         if found else F.array().cast("array<double>"))
    h = (h.withColumn("_bucket", F.size(F.filter(F.col("_edges"), lambda e: e < F.col("_k"))))
          .drop("_edges"))
    totals = h.groupBy(*gk, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_bucket = (Window.partitionBy(*gk).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*gk, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_bucket), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    h = h.join(offsets, on=gk + ["_bucket"], how="left")
    w_in = (Window.partitionBy(*gk, "_bucket").orderBy(F.col("_k"))
            .rowsBetween(Window.unboundedPreceding, -1))
    for c in sum_cols:
        h = h.withColumn(f"before_{c}",
                         F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    return h.drop("_k", "_bucket", *gk, *[f"_o_{c}" for c in sum_cols])


def sequence_number(df: DataFrame, order: list[Column], out_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order``, which must be unique per row.

    Rows are range-partitioned and sorted within partitions; each row's
    number is its partition's offset plus its index inside the partition.
    Only per-partition counts (one row per partition) are combined.  The
    sorted rows are stored before they are counted: range partitioning
    samples its input, and a second run could draw other partition edges.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = stored(tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)), "numbered")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = tagged.join(offsets, on="_part", how="left")
    return (out.withColumn(out_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                           .cast("bigint"))
               .drop("_mid", "_part", "_first", "_offset"))


def decile_bounds(n: Column, tiles: int = 10):
    """Per tile d (1-based) its [start, end) row positions for ``ntile`` sizes.

    The first ``n mod tiles`` tiles take one extra row.  Returns an array of
    structs (tile, start, end) as a column expression.
    """
    q = F.floor(n / tiles).cast("bigint")
    r = (n % tiles).cast("bigint")
    items = []
    for d in range(1, tiles + 1):
        start = q * (d - 1) + F.least(F.lit(d - 1).cast("bigint"), r)
        size = q + F.when(F.lit(d) <= r, F.lit(1)).otherwise(F.lit(0))
        items.append(F.struct(F.lit(d).alias("tile"), start.alias("start"),
                              (start + size).alias("end")))
    return F.array(*items)
