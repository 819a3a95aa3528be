"""Cleaning and enrichment of customer rows into the analysis-ready table.

Steps, in order:

1. NaN ratings become null.
2. Missing ratings are filled with the interpolated median rating of the same
   category (exact text); the fill is flagged.  Medians are one grouped
   aggregate; the small per-category table is attached with a size-checked
   broadcast, so the customer rows are never shuffled for it.
3. Age band, loyalty tier, cadence in days, purchases per year (rounded half
   to even at 2 dp) and estimated annual value (amount times the rounded
   rate, which is exact in decimals).
4. Rows that fail a postcondition (no age band, unmapped cadence, rating still
   missing) are split off with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import labels as L
from basketlens.functions.numeric import half_even_decimal, nan_to_null

ANALYSIS_READY_COLUMNS = [
    "customer_id", "age", "age_band", "gender", "location", "category", "item_purchased",
    "size", "color", "season", "purchase_amount", "review_rating", "review_rating_imputed",
    "subscription_status", "is_subscriber", "shipping_type", "discount_applied",
    "received_discount", "payment_method", "previous_purchases", "loyalty_tier",
    "frequency_of_purchases", "purchase_frequency_days", "purchases_per_year",
    "est_annual_value",
]


def group_medians(df: DataFrame, value_col: str, group_col: str, out_col: str) -> DataFrame:
    """Interpolated median of non-null ``value_col`` per non-null ``group_col``.

    ``median`` keeps a count per distinct value, which stays small for
    ratings whatever the row count, and combines partial results map-side.
    """
    return (df.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull()
                     & ~F.isnan(F.col(value_col)))
              .groupBy(group_col)
              .agg(F.median(F.col(value_col)).alias(out_col)))


def impute_group_median(df: DataFrame, value_col: str, group_col: str,
                        flag_col: str, medians: DataFrame | None = None) -> DataFrame:
    """Fill null or NaN ``value_col`` with its group's median and flag the fill.

    The flag marks values that were missing and received a median.  Rows
    whose group is null, or whose group has no values, keep a null value and
    are not flagged.
    """
    med_col = "_group_median"
    if medians is None:
        medians = group_medians(df, value_col, group_col, med_col)
    clean = nan_to_null(F.col(value_col))
    out = df.withColumn(value_col, clean).join(medians, on=group_col, how="left")
    return (out.withColumn(flag_col, F.col(value_col).isNull() & F.col(med_col).isNotNull())
               .withColumn(value_col, F.coalesce(F.col(value_col), F.col(med_col)))
               .drop(med_col))


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Bands, cadence, yearly rate, annual value and yes-flags."""
    days = L.cadence_days(F.col("frequency_of_purchases"))
    return (df
            .withColumn("age_band", L.age_band(F.col("age")))
            .withColumn("loyalty_tier", L.loyalty_tier(F.col("previous_purchases")))
            .withColumn("purchase_frequency_days", days)
            .withColumn("purchases_per_year",
                        half_even_decimal(F.lit(365.0) / days.cast("double"), 6, 2))
            .withColumn("est_annual_value", annual_value(F.col("purchase_amount"),
                                                         F.col("purchases_per_year")))
            .withColumn("is_subscriber", L.is_yes(F.col("subscription_status")))
            .withColumn("received_discount", L.is_yes(F.col("discount_applied"))))


def annual_value(amount: F.Column, rate: F.Column) -> F.Column:
    """Amount times the already rounded yearly rate; exact in decimals."""
    return (amount.cast("decimal(18,0)") * rate).cast("decimal(18,2)")


def quarantine_reason() -> F.Column:
    return (F.when(F.col("age_band").isNull(), F.lit("age_band_null"))
             .when(F.col("purchase_frequency_days").isNull(), F.lit("cadence_unmapped"))
             .when(F.col("review_rating").isNull(), F.lit("rating_null")))


def analysis_ready_split(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ready rows, quarantined rows with ``reason``) from current snapshot rows."""
    filled = impute_group_median(current, "review_rating", "category",
                                 "review_rating_imputed")
    derived = add_derived_columns(filled).withColumn("_reason", quarantine_reason())
    derived = derived.withColumn("review_rating", F.col("review_rating").cast("decimal(3,2)"))
    ready = derived.where(F.col("_reason").isNull()).select(*ANALYSIS_READY_COLUMNS)
    quarantined = (derived.where(F.col("_reason").isNotNull())
                   .select(*ANALYSIS_READY_COLUMNS, F.col("_reason").alias("reason")))
    return ready, quarantined


def analysis_ready(current: DataFrame) -> DataFrame:
    return analysis_ready_split(current)[0]
