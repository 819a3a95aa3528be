"""Dashboard measures under a selection, where a measure's own filter replaces the selection on its column.

Some measures are defined with a filter of their own: the subscriber rate
counts customers who subscribe, whatever the dashboard's user has selected.
When the selection is on the very column that the measure filters, the
measure's filter takes its place; a selection on any other column still
applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.functions.numeric import safe_ratio
from basketlens.operators.common import in_parts, stored
from basketlens.plans.pipeline import fact_rows

SLICERS = ["category", "season", "segment", "age_band", "is_subscriber", "received_discount", "review_rating_imputed"]

#: Parts of measures that filter a column themselves, and that column.
OWN_FILTERS = {"subscribers": "is_subscriber", "discounted": "received_discount", "imputed_ratings": "review_rating_imputed",
               "observed_sum": "review_rating_imputed", "observed_ratings": "review_rating_imputed", "high_value_customers": "segment"}
#: Parts that count customers; all others add up over lines.
CUSTOMER_PARTS = ["subscribers", "high_value_customers"]


def _parts() -> dict[str, Column]:
    """What one line adds to each part of a measure."""
    observed = ~F.col("review_rating_imputed") & F.col("review_rating").isNotNull()
    whole = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    return {"total_revenue": F.col("purchase_amount"), "total_orders": F.lit(1).cast("bigint"),
            "discounted": whole(F.col("received_discount")), "imputed_ratings": whole(F.col("review_rating_imputed")),
            "observed_sum": F.when(observed, F.col("review_rating").cast("double")), "observed_ratings": whole(observed),
            "subscribers": whole(F.col("is_subscriber")), "high_value_customers": whole(F.col("segment") == L.HIGH_VALUE)}


def _measures(part) -> list[Column]:
    """The cards from their parts; ``part`` gives a part's value under the selection."""
    return [part("total_revenue").alias("total_revenue"), part("total_orders").alias("total_orders"),
            part("total_customers").alias("total_customers"),
            safe_ratio(part("subscribers"), part("total_customers")).alias("subscriber_rate"),
            safe_ratio(part("discounted"), part("total_orders")).alias("discount_rate"),
            part("imputed_ratings").alias("imputed_ratings"),
            safe_ratio(part("observed_sum"), part("observed_ratings")).alias("avg_rating_observed"),
            part("high_value_customers").alias("high_value_customers")]


def crossfilter_report(fact: DataFrame, slicers: list[str] | None = None) -> DataFrame:
    """One row of cards for every value of every slicer, as if that value alone were selected.

    Lines are first added up per customer and combination of slicer values, then
    per customer and single value, so that counting customers needs no distinct
    count and a customer with very many lines is combined before any shuffle.
    The row without a slicer holds the values that a replaced selection gives.
    """
    slicers = slicers or SLICERS
    sums = {name: F.sum(c) for name, c in _parts().items()}
    per_combination = stored(fact.groupBy("customer_id", *slicers).agg(*[c.alias(name) for name, c in sums.items()]), "combinations")
    selections = F.array(F.struct(F.lit(None).cast("string").alias("slicer"), F.lit(None).cast("string").alias("value")),
                         *[F.struct(F.lit(s).alias("slicer"), F.col(s).cast("string").alias("value")) for s in slicers])
    per_customer = (in_parts(per_combination, "customer_id").select("customer_id", *sums, F.explode(selections).alias("_s"))
                    .groupBy("_s.slicer", "_s.value", "customer_id").agg(*[F.sum(name).alias(name) for name in sums]))
    count = lambda name: F.count_if((F.col(name) > 0) & F.col("customer_id").isNotNull()) if name in CUSTOMER_PARTS else F.sum(name)
    cells = per_customer.groupBy("slicer", "value").agg(F.count("customer_id").alias("total_customers"),
                                                        *[count(name).alias(name) for name in sums])
    cells = stored(cells, "crossfilter")
    everything = cells.where(F.col("slicer").isNull()).first()

    def under_selection(name: str) -> Column:
        own = OWN_FILTERS.get(name)
        if own is None or everything is None:
            return F.col(name)
        return F.when(F.col("slicer") == own, F.lit(everything[name])).otherwise(F.col(name))
    return cells.where(F.col("slicer").isNotNull()).select("slicer", "value", *_measures(under_selection))


def cards_under_selection(fact: DataFrame, selection: dict[str, list]) -> DataFrame:
    """One row of cards under a selection on any columns (allowed values each), in one pass over the fact."""
    def keeps(without: str | None) -> Column:
        kept = F.lit(True)
        for column, values in selection.items():
            if column != without:
                kept = kept & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
        return kept

    parts = _parts()

    def part(name: str) -> Column:
        if name == "total_customers":
            return F.count_distinct(F.when(keeps(None), F.col("customer_id")))
        kept = keeps(OWN_FILTERS.get(name))
        if name in CUSTOMER_PARTS:
            return F.count_distinct(F.when(kept & (parts[name] > 0), F.col("customer_id")))
        total = F.sum(F.when(kept, parts[name]))
        return total if name in ("total_revenue", "observed_sum") else F.coalesce(total, F.lit(0))
    return fact.agg(*_measures(part))


def crossfilter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's cards for every single slicer value."""
    return crossfilter_report(fact_rows(spark, data_dir))
