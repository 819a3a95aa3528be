"""Dashboard measures and the datasets behind each visual.

Measures are aggregates over the line-level fact under a slicer selection
(column -> allowed values, AND across columns).  A measure with its own
filter on a column replaces the caller's selection on that column.  Ratios
are fractions, never rounded; a zero denominator gives null.  Distinct
counts are never added up across groups: totals come from a rollup's own
grand-total row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.functions.numeric import safe_ratio
from basketlens.operators.common import for_each_group, in_parts, stored
from basketlens.operators.ordering import exclusive_prefix_sums
from basketlens.plans.pipeline import fact_rows, ready_rows

DEFAULT_SLICE = {"category": ["Clothing", "Footwear"], "season": ["Summer", "Winter"]}


def apply_selection(df: DataFrame, selection: dict | None, ignore=()) -> DataFrame:
    """Keep rows whose columns take the selected values (exact text)."""
    for col, values in (selection or {}).items():
        if col in ignore or values is None:
            continue
        df = df.where(F.col(col).isin(list(values)))
    return df


def revenue() -> Column:
    return F.sum("purchase_amount")


def avg_order_value() -> Column:
    return safe_ratio(F.sum("purchase_amount"), F.count(F.lit(1)))


def customers() -> Column:
    return F.count_distinct("customer_id")


def subscriber_rate() -> Column:
    return safe_ratio(F.count_distinct(F.when(F.col("is_subscriber"), F.col("customer_id"))),
                      F.count_distinct("customer_id"))


def avg_annual_value() -> Column:
    return safe_ratio(F.sum("est_annual_value"), F.count_distinct("customer_id"))


def kpi_cards_report(fact: DataFrame) -> DataFrame:
    imputed = F.col("review_rating_imputed")
    return fact.agg(
        revenue().alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        customers().alias("total_customers"),
        avg_order_value().alias("avg_order_value"),
        F.sum("est_annual_value").cast("decimal(20,2)").alias("est_annual_value"),
        avg_annual_value().alias("avg_annual_value"),
        F.avg(F.col("purchases_per_year").cast("double")).alias("avg_purchases_per_year"),
        F.avg("review_rating").alias("avg_review_rating"),
        subscriber_rate().alias("subscriber_rate"),
        safe_ratio(F.count_if(F.col("received_discount")), F.count(F.lit(1))).alias("discount_rate"),
        safe_ratio(F.sum("purchase_amount"), F.count_distinct("customer_id"))
        .alias("revenue_per_customer"),
        safe_ratio(F.count_if(imputed), F.count(F.lit(1))).alias("imputed_rating_share"),
        F.avg(F.when(~imputed, F.col("review_rating"))).alias("avg_rating_observed"))


def value_by_age_band_report(fact: DataFrame) -> DataFrame:
    bands = [b[0] for b in L.AGE_BANDS]
    return (fact.groupBy("age_band")
            .agg(avg_order_value().alias("avg_order_value"),
                 avg_annual_value().alias("avg_annual_value"))
            .select("age_band", L.ordinal(F.col("age_band"), bands).alias("band_order"),
                    "avg_order_value", "avg_annual_value")
            .orderBy(F.asc_nulls_last("band_order")))


def customer_value_points_report(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id", "segment").agg(
        F.avg(F.col("purchases_per_year").cast("double")).alias("avg_purchases_per_year"),
        F.avg(F.col("purchase_amount").cast("double")).alias("avg_order_value"))


def segment_age_matrix_report(fact: DataFrame) -> DataFrame:
    """Cells, segment subtotals and the grand total.

    Lines are first added up per customer and cell, then per customer at each
    level, so that counting customers needs no distinct count over lines.
    """
    sums = ["lines", "revenue", "annual_value"]
    per_cell = stored(fact.groupBy("customer_id", "segment", "age_band").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("purchase_amount").alias("revenue"),
        F.sum("est_annual_value").alias("annual_value"), F.max("is_subscriber").alias("subscribes")), "customer-cells")
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(segment.alias("segment"), band.alias("age_band"), F.lit(i).alias("level"))
                       for i, (segment, band) in enumerate([(F.col("segment"), F.col("age_band")), (F.col("segment"), none), (none, none)])])
    per_customer = (in_parts(per_cell, "customer_id").select("customer_id", *sums, "subscribes", F.explode(levels).alias("_l"))
                    .groupBy("_l.segment", "_l.age_band", "_l.level", "customer_id")
                    .agg(*[F.sum(c).alias(c) for c in sums], F.max("subscribes").alias("subscribes")))
    customers = F.count("customer_id")
    return per_customer.groupBy("segment", "age_band", "level").agg(
        customers.alias("customers"), safe_ratio(F.sum("revenue"), F.sum("lines")).alias("avg_order_value"),
        safe_ratio(F.sum("annual_value"), customers).alias("avg_annual_value"),
        safe_ratio(F.count_if(F.col("subscribes") & F.col("customer_id").isNotNull()), customers).alias("subscriber_rate"))


def engagement_value_report(fact: DataFrame) -> DataFrame:
    parts = []
    for flag in ("received_discount", "is_subscriber"):
        parts.append(fact.groupBy(F.col(flag).alias("flag_value"))
                     .agg(avg_order_value().alias("avg_order_value"),
                          avg_annual_value().alias("avg_annual_value"))
                     .select(F.lit(flag).alias("flag_name"), "flag_value", "avg_order_value",
                             "avg_annual_value"))
    flags = [(name, value) for name in ("received_discount", "is_subscriber") for value in (True, False)]
    return for_each_group(parts[0].unionByName(parts[1]), flags)


def category_item_matrix_report(fact: DataFrame) -> DataFrame:
    out = (fact.rollup("category", "item_purchased")
           .agg(F.grouping_id().alias("_gid"), revenue().alias("revenue"),
                F.avg("review_rating").alias("avg_review_rating")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    out = stored(out.withColumn("level", level.cast("int")).drop("_gid"), "category-items")
    grand = out.where(F.col("level") == 2).select("revenue").first()
    total = grand["revenue"] if grand else None
    return out.select("category", "item_purchased", "level", "revenue",
                      safe_ratio(F.col("revenue"), F.lit(total)).alias("revenue_share"),
                      "avg_review_rating")


def revenue_by_location_report(fact: DataFrame) -> DataFrame:
    return fact.groupBy("location").agg(revenue().alias("revenue"))


def with_grand_total(grouped: DataFrame, key: str, cols) -> DataFrame:
    """Rows of a one-column rollup, with the grand-total values as ``all_<c>``."""
    total = Window.partitionBy()
    out = grouped
    for c in cols:
        out = out.withColumn(f"all_{c}", F.max(F.when(F.col("_gid") == 1, F.col(c))).over(total))
    return out.where(F.col("_gid") == 0).drop("_gid")


def sliced_kpis_report(fact: DataFrame, selection: dict | None = None) -> DataFrame:
    sel = apply_selection(fact, DEFAULT_SLICE if selection is None else selection)
    grouped = (sel.rollup("age_band")
               .agg(F.grouping_id().alias("_gid"), revenue().alias("total_revenue"),
                    customers().alias("total_customers"),
                    avg_order_value().alias("avg_order_value"),
                    subscriber_rate().alias("subscriber_rate"),
                    F.count_distinct(F.when(F.col("segment") == L.HIGH_VALUE, F.col("customer_id")))
                    .alias("high_value_customers")))
    rows = with_grand_total(grouped, "age_band", ["total_revenue", "total_customers"])
    return rows.select(
        "age_band", "total_revenue", "total_customers", "avg_order_value", "subscriber_rate",
        safe_ratio(F.col("total_revenue"), F.col("all_total_revenue")).alias("revenue_share"),
        safe_ratio(F.col("total_customers"), F.col("all_total_customers")).alias("customer_share"),
        "high_value_customers")


def rates_by_category_report(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("category")
            .agg(customers().alias("customers"),
                 F.count_distinct(F.when(F.col("is_subscriber"), F.col("customer_id")))
                 .alias("subscribers"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("received_discount")).alias("discounted_lines"))
            .select("category", "customers", "subscribers",
                    safe_ratio(F.col("subscribers"), F.col("customers")).alias("subscriber_rate"),
                    "lines", "discounted_lines",
                    safe_ratio(F.col("discounted_lines"), F.col("lines")).alias("discount_rate")))


def prior_purchases_report(ready: DataFrame, fact: DataFrame,
                           selection: dict | None = None) -> DataFrame:
    """Dimension measure per age band, next to a fact measure under an item filter.

    The item selection filters the fact only; the dimension mean is taken
    over every customer of the band.
    """
    selection = {"item_purchased": ["Rain Parka"]} if selection is None else selection
    dim = ready.groupBy("age_band").agg(
        F.avg(F.col("previous_purchases").cast("double")).alias("avg_prior_purchases"))
    facts = apply_selection(fact, selection).groupBy("age_band").agg(
        F.avg(F.col("purchase_amount").cast("double")).alias("avg_order_value"))
    return dim.join(facts, dim.age_band.eqNullSafe(facts.age_band), "left").select(
        dim.age_band, "avg_prior_purchases", "avg_order_value")


def segment_shares_report(fact: DataFrame) -> DataFrame:
    grouped = (fact.rollup("segment")
               .agg(F.grouping_id().alias("_gid"), F.sum("est_annual_value").alias("eav"),
                    customers().alias("customers"), revenue().alias("revenue")))
    rows = with_grand_total(grouped, "segment", ["eav", "customers", "revenue"])
    return rows.select("segment",
                       safe_ratio(F.col("eav"), F.col("all_eav")).alias("annual_value_share"),
                       safe_ratio(F.col("customers"), F.col("all_customers")).alias("customer_share"),
                       safe_ratio(F.col("revenue"), F.col("all_revenue")).alias("revenue_share"))


def high_value_measures_report(fact: DataFrame, selection: dict | None = None) -> DataFrame:
    """Top-segment cards; a caller's segment selection is replaced, not applied."""
    selection = {"segment": [L.MID_TIER]} if selection is None else selection
    rows = apply_selection(fact, selection, ignore=("segment",))
    hv = F.col("segment") == L.HIGH_VALUE
    mid = F.col("segment") == L.MID_TIER
    ppy = F.col("purchases_per_year").cast("double")
    amount = F.col("purchase_amount").cast("double")
    return rows.agg(
        F.count_distinct(F.when(hv, F.col("customer_id"))).alias("high_value_customers"),
        safe_ratio(F.sum(F.when(hv, F.col("est_annual_value"))), F.sum("est_annual_value"))
        .alias("high_value_annual_share"),
        safe_ratio(F.avg(F.when(hv, ppy)), F.avg(F.when(mid, ppy))).alias("cadence_multiple"),
        safe_ratio(F.avg(F.when(hv, amount)), F.avg(F.when(mid, amount)))
        .alias("order_value_multiple"))


def revenue_scope_label_report(fact: DataFrame, categories=("Footwear", "Clothing")) -> DataFrame:
    if categories:
        rows = fact.where(F.col("category").isin(list(categories)))
        scope = F.array_join(F.sort_array(F.collect_set("category")), ", ")
    else:
        rows = fact
        scope = F.lit("all categories")
    money = F.format_number(F.coalesce(F.sum("purchase_amount"), F.lit(0)).cast("decimal(38,0)"), 0)
    return rows.agg(F.concat(F.lit("Revenue overview — "), scope, F.lit(" ($"), money,
                             F.lit(")")).alias("label"))


def cadence_insight_label_report(measures: DataFrame) -> DataFrame:
    cm = F.round(F.col("cadence_multiple"), 1).cast("decimal(20,1)").cast("string")
    om = F.round(F.col("order_value_multiple"), 2).cast("decimal(20,2)").cast("string")
    text = F.concat(F.lit("High-value customers buy "), cm,
                    F.lit("x more often, but spend only "), om, F.lit("x more per order."))
    return measures.select(F.when(F.col("cadence_multiple").isNotNull()
                                  & F.col("order_value_multiple").isNotNull(), text)
                           .alias("label"))


def subscriber_rate_dim_report(ready: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension subscribers (unfiltered by item) over each item's buyers."""
    subscribers = ready.agg(F.count_if(F.col("is_subscriber")).alias("n")).first()["n"]
    return (fact.where(F.col("item_purchased").isNotNull())
            .groupBy("item_purchased").agg(customers().alias("customers"))
            .select("item_purchased", "customers",
                    F.lit(subscribers).cast("bigint").alias("dim_subscribers"),
                    safe_ratio(F.lit(subscribers), F.col("customers")).alias("subscriber_rate_dim")))


def rating_quality_by_category_report(fact: DataFrame) -> DataFrame:
    imputed = F.col("review_rating_imputed")
    return fact.groupBy("category").agg(
        F.count_if(imputed).alias("imputed_ratings"),
        safe_ratio(F.count_if(imputed), F.count(F.lit(1))).alias("imputed_rating_share"),
        F.avg("review_rating").alias("avg_review_rating"),
        F.avg(F.when(~imputed, F.col("review_rating"))).alias("avg_rating_observed"))


def dense_revenue_rank(fact: DataFrame, member: str, rank_col: str) -> DataFrame:
    """Dense rank of non-null ``member`` values by revenue, descending.

    The rank of a revenue value is one more than the number of distinct
    larger revenue values, counted with an exact prefix sum over the
    distinct revenues rather than a single-task window.
    """
    per = stored(fact.where(F.col(member).isNotNull()).groupBy(member)
                 .agg(revenue().alias("revenue")), "member-revenue")
    values = (per.where(F.col("revenue").isNotNull()).groupBy("revenue")
              .agg(F.lit(1).alias("one")))
    ranked = exclusive_prefix_sums(values, "revenue", ["one"], descending=True)
    ranks = ranked.select("revenue", (F.col("before_one") + 1).cast("int").alias(rank_col))
    distinct_values = ranks.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    out = per.join(ranks, "revenue", "left")
    return out.select(member, "revenue", F.coalesce(F.col(rank_col), F.lit(distinct_values + 1))
                      .cast("int").alias(rank_col))


def top_ranked_members_report(fact: DataFrame, top_items: int = 10,
                              top_locations: int = 15) -> DataFrame:
    items = dense_revenue_rank(fact, "item_purchased", "r").where(F.col("r") <= top_items)
    locs = dense_revenue_rank(fact, "location", "r").where(F.col("r") <= top_locations)
    return (items.select(F.lit("item").alias("member_type"), F.col("item_purchased").alias("member"),
                         "revenue", F.col("r").alias("revenue_rank"))
            .unionByName(locs.select(F.lit("location").alias("member_type"),
                                     F.col("location").alias("member"), "revenue",
                                     F.col("r").alias("revenue_rank"))))


def top_share_by_cutoff(per_customer: DataFrame, n: int) -> dict:
    """Cutoff (the m-th largest revenue, m = ceil(n/10)) and the sums above it.

    Customers with null revenue rank below every customer with revenue.
    """
    m = -(-n // 10)
    hist = (per_customer.where(F.col("revenue").isNotNull()).groupBy("revenue")
            .agg(F.count(F.lit(1)).alias("c")))
    ranked = exclusive_prefix_sums(hist, "revenue", ["c"], descending=True)
    cut = (ranked.where((F.col("before_c") < m) & (F.col("before_c") + F.col("c") >= m))
           .select("revenue").first())
    cutoff = cut["revenue"] if cut else None
    totals = per_customer.agg(
        F.sum("revenue").alias("total"),
        F.count_if(F.col("revenue") >= F.lit(cutoff)).alias("top_customers"),
        F.sum(F.when(F.col("revenue") >= F.lit(cutoff), F.col("revenue"))).alias("top_revenue"),
    ).first()
    return {"m": m, "cutoff": cutoff, "total": totals["total"],
            "top_customers": totals["top_customers"] if cutoff is not None else 0,
            "top_revenue": totals["top_revenue"] if cutoff is not None else None}


def top_decile_customer_revenue_report(spark: SparkSession, fact: DataFrame) -> DataFrame:
    per = stored(fact.groupBy("customer_id").agg(revenue().alias("revenue")), "customer-revenue")
    n = per.count()
    r = top_share_by_cutoff(per, n)
    top_rev = r["top_revenue"] if r["top_revenue"] is not None else (0 if n else None)
    share = (top_rev / r["total"]) if (r["total"] and top_rev is not None and n) else None
    return spark.createDataFrame(
        [(n, r["cutoff"], r["top_customers"], top_rev, r["total"], share)],
        "customers bigint, cutoff bigint, top_customers bigint, top_revenue bigint, "
        "total_revenue bigint, share double")


def top_decile_customer_revenue_dim_report(spark: SparkSession, ready: DataFrame,
                                           fact: DataFrame) -> DataFrame:
    dim = ready.select("customer_id")
    per_line = fact.groupBy("customer_id").agg(revenue().alias("revenue"))
    per = stored(dim.join(per_line, "customer_id", "left"), "customer-revenue")
    n = per.count()
    r = top_share_by_cutoff(per, n)
    line_total = fact.agg(revenue().alias("t")).first()["t"]
    top_rev = r["top_revenue"]
    share = (top_rev / line_total) if (r["cutoff"] and line_total and top_rev is not None) else None
    return spark.createDataFrame(
        [(n, r["cutoff"], r["top_customers"] if r["cutoff"] is not None else None, share)],
        "customers bigint, cutoff bigint, top_customers bigint, share double")


def segment_drillthrough_report(fact: DataFrame, segment: str = L.HIGH_VALUE) -> DataFrame:
    return (fact.where(F.col("segment") == segment)
            .groupBy("customer_id", "age_band", "loyalty_tier", "is_subscriber")
            .agg(F.count(F.lit(1)).alias("lines"), revenue().alias("revenue"),
                 F.sum("est_annual_value").cast("decimal(20,2)").alias("est_annual_value")))


# Named jobs ---------------------------------------------------------------

def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cards over all order lines."""
    return kpi_cards_report(fact_rows(spark, data_dir))


def value_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value and annual value per customer by age band."""
    return value_by_age_band_report(fact_rows(spark, data_dir))


def customer_value_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scatter point per customer: cadence against order value."""
    return customer_value_points_report(fact_rows(spark, data_dir))


def segment_age_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment by age-band matrix with subtotals."""
    return segment_age_matrix_report(fact_rows(spark, data_dir))


def engagement_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and annual value per discount and subscriber flag value."""
    return engagement_value_report(fact_rows(spark, data_dir))


def category_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category to item matrix with revenue share, mean rating and subtotals."""
    return category_item_matrix_report(fact_rows(spark, data_dir))


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every ship-to location."""
    return revenue_by_location_report(fact_rows(spark, data_dir))


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive cards by age band under the default slicer selection."""
    return sliced_kpis_report(fact_rows(spark, data_dir))


def rates_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber and discount rates per category."""
    return rates_by_category_report(fact_rows(spark, data_dir))


def prior_purchases_under_item_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension prior purchases per band, unaffected by an item selection."""
    return prior_purchases_report(ready_rows(spark, data_dir), fact_rows(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's share of annual value, customers and revenue."""
    return segment_shares_report(fact_rows(spark, data_dir))


def high_value_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value cards that ignore a segment selection."""
    return high_value_measures_report(fact_rows(spark, data_dir))


def revenue_scope_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard title naming the selected categories and their revenue."""
    return revenue_scope_label_report(fact_rows(spark, data_dir))


def cadence_insight_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight sentence from the cadence and order-value multiples."""
    return cadence_insight_label_report(high_value_measures_report(fact_rows(spark, data_dir)))


def subscriber_rate_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, dimension subscribers over the item's buyers."""
    return subscriber_rate_dim_report(ready_rows(spark, data_dir), fact_rows(spark, data_dir))


def rating_quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed-rating counts and shares, observed vs overall mean rating."""
    return rating_quality_by_category_report(fact_rows(spark, data_dir))


def item_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of item names."""
    return dense_revenue_rank(fact_rows(spark, data_dir), "item_purchased", "item_rank")


def location_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of ship-to locations."""
    return dense_revenue_rank(fact_rows(spark, data_dir), "location", "location_rank")


def top_ranked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ranked up to ten and locations up to fifteen, ties included."""
    return top_ranked_members_report(fact_rows(spark, data_dir))


def top_decile_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top tenth of customers, cutoff ties included."""
    return top_decile_customer_revenue_report(spark, fact_rows(spark, data_dir))


def top_decile_customer_revenue_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-decile share ranking every dimension customer, buyers or not."""
    return top_decile_customer_revenue_dim_report(spark, ready_rows(spark, data_dir),
                                                  fact_rows(spark, data_dir))


def segment_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-value segment's customers with their purchase totals."""
    return segment_drillthrough_report(fact_rows(spark, data_dir))
