"""Reports over the analysis-ready customer table (one row per customer).

These are the exploratory figures: revenue by category, season and
location, age and loyalty distributions, concentration of revenue, the
most valuable customers, a discount-by-subscription cross-tab and box-plot
numbers.  Means and shares use the notebook rule (round half to even).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.functions.numeric import half_even_decimal, safe_ratio
from basketlens.operators.common import for_each_group
from basketlens.operators.ordering import exclusive_prefix_sums
from basketlens.plans.pipeline import ready_rows


def label_frame(spark: SparkSession, name: str, order_name: str, labels) -> DataFrame:
    """A small (label, order) table listing every label, used to show empty groups."""
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)],
                                 f"{name} string, {order_name} int")


def counts_with_empty(spark: SparkSession, rows: DataFrame, col: str, order_name: str,
                      labels, out_name: str = "customers") -> DataFrame:
    counts = rows.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias(out_name))
    return (label_frame(spark, col, order_name, labels)
            .join(counts, col, "left")
            .select(col, order_name, F.coalesce(F.col(out_name), F.lit(0)).cast("bigint")
                    .alias(out_name))
            .orderBy(order_name))


def top_locations_report(ready: DataFrame, top: int = 10) -> DataFrame:
    per_loc = (ready.where(F.col("location").isNotNull())
               .groupBy("location").agg(F.sum("purchase_amount").alias("revenue")))
    head = per_loc.orderBy(F.desc_nulls_last("revenue"), F.asc("location")).limit(top)
    ascending = Window.orderBy(F.asc_nulls_first("revenue"), F.desc("location"))
    return (head.withColumn("position", F.row_number().over(ascending).cast("int"))
            .orderBy("position"))


def top_fraction_share_report(ready: DataFrame, fraction_denominator: int = 10) -> DataFrame:
    """Revenue share of the top floor(n/10) rows by amount; boundary ties cut."""
    amounts = ready.select("purchase_amount")
    stats = amounts.agg(F.count(F.lit(1)).alias("rows"),
                        F.sum("purchase_amount").alias("total_revenue")).first()
    n = int(stats["rows"])
    k = n // fraction_denominator
    hist = (amounts.where(F.col("purchase_amount").isNotNull())
            .groupBy("purchase_amount").agg(F.count(F.lit(1)).alias("c")))
    positioned = exclusive_prefix_sums(hist, "purchase_amount", ["c"], descending=True)
    take = F.greatest(F.lit(0), F.least(F.col("c"), F.lit(k) - F.col("before_c")))
    top = positioned.agg(F.sum(F.col("purchase_amount") * take).alias("top_revenue"))
    total = stats["total_revenue"]
    return top.select(
        F.lit(n).cast("bigint").alias("rows"),
        F.lit(k).cast("bigint").alias("top_rows"),
        F.coalesce(F.col("top_revenue"), F.lit(0)).cast("bigint").alias("top_revenue"),
        F.lit(total).cast("bigint").alias("total_revenue"),
        safe_ratio(F.coalesce(F.col("top_revenue"), F.lit(0)), F.lit(total)).alias("share"))


def most_valuable_customers_report(ready: DataFrame, top: int = 100) -> DataFrame:
    head = (ready.where(F.col("est_annual_value").isNotNull())
            .orderBy(F.desc("est_annual_value"), F.asc("customer_id")).limit(top))
    order = Window.orderBy(F.desc("est_annual_value"), F.asc("customer_id"))
    return (head.withColumn("value_rank", F.row_number().over(order).cast("int"))
            .select("customer_id", "value_rank", "est_annual_value", "purchase_amount",
                    "purchases_per_year",
                    L.segment_by_cadence(F.col("purchase_frequency_days")).alias("segment"))
            .orderBy("value_rank"))


def age_quartile_bands_report(spark: SparkSession, ready: DataFrame) -> DataFrame:
    """Four bands at the exact age quartiles; fails if two edges coincide."""
    ages = ready.where(F.col("age").isNotNull())
    edges = ages.agg(F.percentile(F.col("age"), [0.0, 0.25, 0.5, 0.75, 1.0]).alias("e")).first()["e"]
    schema = ("age_quartile_band string, band_order int, lower_edge double, upper_edge double, "
              "customers bigint")
    if not edges:
        return spark.createDataFrame([], schema)
    if len(set(edges)) < len(edges):
        raise ValueError(f"age quartile edges are not distinct: {edges}")
    band = None
    for i, label in enumerate(L.AGE_QUARTILE_LABELS):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = (F.col("age") <= hi) & ((F.col("age") > lo) if i else (F.col("age") >= lo))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counts = ages.groupBy(band.alias("age_quartile_band")).agg(
        F.count(F.lit(1)).alias("customers"))
    grid = spark.createDataFrame(
        [(lab, i + 1, float(edges[i]), float(edges[i + 1]))
         for i, lab in enumerate(L.AGE_QUARTILE_LABELS)],
        "age_quartile_band string, band_order int, lower_edge double, upper_edge double")
    return (grid.join(counts, "age_quartile_band", "left")
            .select("age_quartile_band", "band_order", "lower_edge", "upper_edge",
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("band_order"))


def category_revenue_share_report(ready: DataFrame) -> DataFrame:
    per_cat = (ready.where(F.col("category").isNotNull() & F.col("purchase_amount").isNotNull())
               .groupBy("category").agg(F.sum("purchase_amount").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_cat.withColumn("share_pct", half_even_decimal(
        F.lit(100.0) * F.col("revenue") / total, 5, 1))
        .orderBy(F.desc("revenue")))


def season_revenue_report(ready: DataFrame) -> DataFrame:
    return (ready.where(F.col("season").isin(*L.SEASONS))
            .groupBy("season").agg(F.sum("purchase_amount").alias("revenue"))
            .select("season", L.ordinal(F.col("season"), L.SEASONS).alias("season_order"),
                    "revenue")
            .orderBy("season_order"))


def demographic_value_report(ready: DataFrame) -> DataFrame:
    return (ready.where(F.col("age_band").isNotNull() & F.col("gender").isNotNull())
            .groupBy("age_band", "gender")
            .agg(F.count(F.lit(1)).alias("customers"),
                 half_even_decimal(F.avg("purchase_amount"), 10, 2).alias("avg_order"),
                 half_even_decimal(F.avg(F.col("est_annual_value").cast("double")), 18, 2)
                 .alias("avg_annual"))
            .orderBy("age_band", "gender"))


def discount_subscription_crosstab_report(spark: SparkSession, ready: DataFrame) -> DataFrame:
    """Zero-filled 3x3 cross-tab; null in a key column means the margin over it."""
    cells = (ready.cube("is_subscriber", "received_discount")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.grouping("is_subscriber").alias("gs"),
                  F.grouping("received_discount").alias("gd")))
    grid = spark.createDataFrame(
        [(s, d) for s in (True, False, None) for d in (True, False, None)],
        "is_subscriber boolean, received_discount boolean")
    cond = (grid.is_subscriber.eqNullSafe(cells.is_subscriber)
            & grid.received_discount.eqNullSafe(cells.received_discount)
            & ((cells.gs == 1) == grid.is_subscriber.isNull())
            & ((cells.gd == 1) == grid.received_discount.isNull()))
    return (grid.join(cells, cond, "left")
            .select(grid.is_subscriber, grid.received_discount,
                    F.coalesce(cells.n, F.lit(0)).cast("bigint").alias("customers")))


def box_summary_report(ready: DataFrame) -> DataFrame:
    long = (ready.select(F.lit("purchase_amount").alias("metric"),
                         F.col("received_discount").alias("flag"),
                         F.col("purchase_amount").cast("double").alias("value"))
            .unionByName(ready.select(F.lit("est_annual_value").alias("metric"),
                                      F.col("is_subscriber").alias("flag"),
                                      F.col("est_annual_value").cast("double").alias("value")))
            .where(F.col("value").isNotNull()))
    quart = long.groupBy("metric", "flag").agg(
        F.percentile(F.col("value"), [0.25, 0.5, 0.75]).alias("_q"))
    quart = quart.select("metric", "flag", F.col("_q")[0].alias("q1"),
                         F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    joined = long.join(quart, ["metric", "flag"], "inner")
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    found = (joined.groupBy("metric", "flag", "q1", "median", "q3")
            .agg(F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
                 F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
                 F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"))
            .select("metric", "flag", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    "outliers"))
    groups = [(metric, flag) for metric in ("purchase_amount", "est_annual_value") for flag in (True, False)]
    return for_each_group(found, groups, ["outliers"])


# Named jobs ---------------------------------------------------------------

def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-revenue locations, listed in ascending revenue for a bar chart."""
    return top_locations_report(ready_rows(spark, data_dir))


def top_fraction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue in the top tenth of customer rows by amount."""
    return top_fraction_share_report(ready_rows(spark, data_dir))


def most_valuable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers of highest estimated annual value."""
    return most_valuable_customers_report(ready_rows(spark, data_dir))


def age_quartile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per age-quartile band, a diagnostic next to the fixed bands."""
    return age_quartile_bands_report(spark, ready_rows(spark, data_dir))


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in each fixed age band, empty bands included."""
    return counts_with_empty(spark, ready_rows(spark, data_dir), "age_band", "band_order",
                             [b[0] for b in L.AGE_BANDS])


def loyalty_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in each loyalty tier, empty tiers included."""
    return counts_with_empty(spark, ready_rows(spark, data_dir), "loyalty_tier", "tier_order",
                             [t[0] for t in L.LOYALTY_TIERS])


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot revenue and share per category, highest first."""
    return category_revenue_share_report(ready_rows(spark, data_dir))


def season_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot revenue per known season in calendar order."""
    return season_revenue_report(ready_rows(spark, data_dir))


def demographic_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean order and mean annual value per age band and gender."""
    return demographic_value_report(ready_rows(spark, data_dir))


def discount_subscription_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription by discount counts with margins and zero-filled cells."""
    return discount_subscription_crosstab_report(spark, ready_rows(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts behind two box plots."""
    return box_summary_report(ready_rows(spark, data_dir))
