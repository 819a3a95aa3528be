"""Line-level purchase fact built from order lines and cleaned customers.

Order lines are redelivered as exact copies, so lines are first reduced to
one row per ``line_id``: a distinct over the line columns the fact needs,
which equals one row per ``line_id`` because copies agree in every column.
A distinct is a hash aggregate with a map-side combine, and it shuffles only
the projected columns.
They are then joined to the analysis-ready customers on ``customer_id``, once:
the joined lines are stored, and the fact, its median ratings and the counts
of dropped lines are all taken from there.  Pass customers that are read from storage: adaptive
execution splits the guest account that holds a large share of lines only
where both sides of the join are shuffled for it, which is not so when the
customers come straight from the snapshot merge.  Missing line ratings take the
interpolated median of the category's line ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.labels import segment_by_cadence, is_yes
from basketlens.operators.common import stored
from basketlens.operators.prepare import annual_value, group_medians, impute_group_median

ORDER_FACT_COLUMNS = [
    "line_id", "order_id", "customer_id", "item_purchased", "category", "location", "season",
    "purchase_amount", "review_rating", "review_rating_imputed", "received_discount",
    "is_subscriber", "age_band", "gender", "loyalty_tier", "previous_purchases",
    "purchases_per_year", "segment", "est_annual_value",
]

CUSTOMER_ATTRIBUTES = ["customer_id", "is_subscriber", "age_band", "gender", "loyalty_tier",
                       "previous_purchases", "purchases_per_year", "purchase_frequency_days"]


# Order-line columns carried into the fact.
FACT_LINE_COLUMNS = ["line_id", "order_id", "customer_id", "item_purchased", "category",
                     "location", "season", "purchase_amount", "review_rating",
                     "discount_applied"]


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` of ``lines`` (which must include ``line_id``).

    Rows with the same ``line_id`` are copies, equal in every column, so a
    distinct over any projection that keeps ``line_id`` leaves exactly one
    row per line.
    """
    return lines.dropDuplicates()


def order_fact_split(lines: DataFrame, ready: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, dropped-line counts by reason) from raw lines and ready customers."""
    customers = ready.select(*CUSTOMER_ATTRIBUTES, F.lit(True).alias("_known"))
    joined = stored(dedupe_lines(lines.select(*FACT_LINE_COLUMNS)).join(customers, "customer_id", "left"), "customer-lines")
    known = joined.where(F.col("_known"))
    # Spark knows the size of stored medians, and need not shuffle all lines to join a few of them.
    medians = stored(group_medians(known, "review_rating", "category", "_group_median"), "line-medians")
    filled = impute_group_median(known, "review_rating", "category", "review_rating_imputed", medians)
    fact = (filled
            .withColumn("received_discount", is_yes(F.col("discount_applied")))
            .withColumn("segment", segment_by_cadence(F.col("purchase_frequency_days")))
            .withColumn("est_annual_value", annual_value(F.col("purchase_amount"),
                                                         F.col("purchases_per_year")))
            .select(*ORDER_FACT_COLUMNS))
    dropped = (joined.where(F.col("_known").isNull())
               .groupBy(F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
                        .otherwise(F.lit("unknown_customer")).alias("reason"))
               .agg(F.count(F.lit(1)).alias("lines")))
    return fact, dropped


def order_fact(lines: DataFrame, ready: DataFrame) -> DataFrame:
    return order_fact_split(lines, ready)[0]
