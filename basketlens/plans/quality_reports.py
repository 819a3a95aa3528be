"""Data-quality audits of the snapshot, the order lines and the star tables.

Audits count problems and never fail the job.  Profiles unpivot every column
into (column, value) pairs once, so all columns share one scan and one
shuffle; approximate profiles use HyperLogLog sketches and refine low
cardinalities exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, ByteType, DateType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, StringType, TimestampNTZType, TimestampType,
)

from basketlens.functions import labels as L
from basketlens.functions.numeric import half_even_decimal, nan_to_null, safe_ratio
from basketlens.operators.common import in_parts
from basketlens.operators.order_fact import dedupe_lines
from basketlens.operators.prepare import impute_group_median
from basketlens.operators.star import Star
from basketlens.plans.pipeline import current_rows, star_tables
from basketlens.sources import tables
from basketlens.sources.tables import SNAPSHOT_COLUMNS

# Maximum text lengths of the warehouse columns.
LENGTH_LIMITS = {
    "age_band": 10, "gender": 10, "loyalty_tier": 20, "segment": 40, "item_purchased": 50,
    "category": 30, "location": 50, "season": 10, "size": 5, "color": 20,
    "shipping_type": 20, "payment_method": 20,
}


def _missing(df: DataFrame, col: str) -> F.Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(col).isNull() | F.isnan(F.col(col))
    return F.col(col).isNull()


def column_profile_report(df: DataFrame, columns, order_col: str = "customer_id") -> DataFrame:
    """Type, fill, distinct values, first example and cardinality class per column."""
    n = F.count(F.lit(1))
    long = df.select(F.col(order_col).alias("_order"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                 F.when(~_missing(df, c), F.col(c).cast("string")).alias("value"))
        for c in columns])).alias("_kv")).select("_order", "_kv.*")
    prof = long.groupBy("column_name", "dtype").agg(
        n.alias("_n"),
        F.count("value").alias("non_null"),
        F.count_distinct("value").alias("unique"),
        F.min_by(F.col("value"), F.when(F.col("value").isNotNull(), F.col("_order")))
        .alias("example"))
    missing = F.col("_n") - F.col("non_null")
    cardinality = (F.when(F.col("unique") == F.col("_n"), F.lit("identifier"))
                   .when(F.col("unique") <= 12, F.lit("categorical"))
                   .otherwise(F.lit("high-cardinality")))
    return (prof.select("column_name", "dtype", "non_null", missing.alias("missing"),
                        half_even_decimal(F.try_divide(missing * 100.0, F.col("_n")), 5, 2)
                        .alias("missing_pct"),
                        "unique", "example", cardinality.alias("cardinality"))
            .orderBy(F.desc("missing"), "column_name"))


def duplicate_audit_report(extract: DataFrame, lines: DataFrame) -> DataFrame:
    def audit(name: str, df: DataFrame, key: str) -> DataFrame:
        rows = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        whole = in_parts(df, *df.columns, rows=rows).distinct().agg(F.count(F.lit(1)).alias("d"))
        keys = in_parts(df.select(key), key, rows=rows).groupBy(key).agg(F.lit(1).alias("x")).agg(F.count(F.lit(1)).alias("d"))
        return (whole.select(F.lit(name).alias("table_name"), F.lit("whole_row").alias("check"),
                             (F.lit(rows) - F.col("d")).cast("bigint").alias("surplus"))
                .unionByName(keys.select(F.lit(name).alias("table_name"),
                                         F.lit("key").alias("check"),
                                         (F.lit(rows) - F.col("d")).cast("bigint")
                                         .alias("surplus"))))
    return audit("shopper_extract", extract, "customer_id").unionByName(
        audit("order_lines", lines, "line_id"))


def range_audit_report(current: DataFrame) -> DataFrame:
    rating = F.col("review_rating")
    counts = current.agg(
        F.count_if(F.col("purchase_amount") < 0).alias("negative_amount"),
        F.count_if(F.col("age").isNull() | ~F.col("age").between(18, 100)).alias("age_out_of_range"),
        F.count_if(~F.isnan(rating) & ~rating.between(1, 5)).alias("rating_out_of_range"))
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("violations"))
        for c in ["negative_amount", "age_out_of_range", "rating_out_of_range"]])).alias("_c"))
    return long.select("_c.*").withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("OK")).otherwise(F.lit("FLAG")))


def rating_missingness_report(current: DataFrame) -> DataFrame:
    missing = F.col("review_rating").isNull() | F.isnan(F.col("review_rating"))
    return (current.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"))
            .withColumn("missing_pct", F.col("missing") * 100.0 / F.col("rows")))


def imputation_shift_report(current: DataFrame) -> DataFrame:
    before = current.select("category", nan_to_null(F.col("review_rating")).alias("review_rating"))
    after = impute_group_median(before, "review_rating", "category", "_imputed")
    stats = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]

    def describe(df: DataFrame, phase: str) -> DataFrame:
        v = F.col("review_rating")
        agg = df.where(v.isNotNull()).agg(
            F.count(v).cast("double").alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"), F.max(v).alias("max"))
        agg = agg.select("count", "mean", "std", "min", F.col("_q")[0].alias("25%"),
                         F.col("_q")[1].alias("50%"), F.col("_q")[2].alias("75%"), "max")
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(s).alias("stat"), F.lit(i).alias("_pos"),
                     F.col(f"`{s}`").cast("double").alias(phase))
            for i, s in enumerate(stats)])).alias("_s")).select("_s.*")

    joined = describe(before, "before").join(describe(after, "after"), ["stat", "_pos"])
    return (joined.withColumn("shift", F.col("after") - F.col("before"))
            .orderBy("_pos").select("stat", "before", "after", "shift"))


def redundant_column_report(current: DataFrame, kept: str = "discount_applied",
                            candidate: str = "promo_code_used") -> DataFrame:
    agg = current.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(~F.col(kept).eqNullSafe(F.col(candidate))).alias("differing_rows"))
    agreement = safe_ratio(F.col("rows") - F.col("differing_rows"), F.col("rows"))
    return agg.select("rows", "differing_rows", agreement.alias("agreement"),
                      ((F.col("differing_rows") == 0) & (F.col("rows") > 0)).alias("dropped"))


def unmapped_cadence_report(current: DataFrame) -> DataFrame:
    mapped = [label for label, _ in L.CADENCE_DAYS]
    freq = F.col("frequency_of_purchases")
    return (current.where(freq.isNull() | ~freq.isin(mapped))
            .groupBy(freq.alias("frequency_label")).agg(F.count(F.lit(1)).alias("rows")))


def order_line_key_audit_report(lines: DataFrame, current: DataFrame, star: Star) -> DataFrame:
    unique = dedupe_lines(lines.select("line_id", "customer_id"))
    known = current.select("customer_id")
    customer_checks = (unique.join(known, "customer_id", "left_anti")
                       .agg(F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
                            F.count_if(F.col("customer_id").isNotNull()).alias("unknown_customer")))
    fact = star.fact_purchase
    item = fact.join(star.dim_item.select("item_key"), "item_key", "left_anti").agg(
        F.count(F.lit(1)).alias("unresolved_item"))
    loc = fact.join(star.dim_location.select("location_key"), "location_key", "left_anti").agg(
        F.count(F.lit(1)).alias("unresolved_location"))

    def rows(df: DataFrame, names) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("rows"))
            for c in names])).alias("_c")).select("_c.*")

    return (rows(customer_checks, ["null_customer", "unknown_customer"])
            .unionByName(rows(item, ["unresolved_item"]))
            .unionByName(rows(loc, ["unresolved_location"])))


def constraint_audit_report(star: Star) -> DataFrame:
    """Violations per (table, rule): keys, uniqueness, not-null, checks, lengths."""
    keys = {"dim_customer": "customer_id", "dim_item": "item_key",
            "dim_location": "location_key", "fact_purchase": "purchase_key"}
    uniques = {"dim_item": ["item_purchased", "category"], "dim_location": ["location"]}
    checks = {
        "dim_customer": [("check_age", ~F.col("age").between(18, 100))],
        "fact_purchase": [("check_amount", F.col("purchase_amount") < 0),
                          ("check_rating", ~F.col("review_rating").between(1, 5))],
    }
    parts = []
    for name, df in star.tables().items():
        exprs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in df.columns]
        exprs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(rule)
                  for rule, cond in checks.get(name, [])]
        exprs += [F.count_if(F.length(F.col(c)) > limit).alias(f"length:{c}")
                  for c, limit in LENGTH_LIMITS.items() if c in df.columns]
        exprs.append(F.count_if(F.col(keys[name]).isNull()).alias("_null_key"))
        flat = df.agg(*exprs)
        rules = [c for c in flat.columns if c != "_null_key"]
        parts.append(flat.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"),
                     F.col(f"`{r}`").cast("bigint").alias("violations")) for r in rules]))
            .alias("_r")).select("_r.*"))
        surplus = (df.where(F.col(keys[name]).isNotNull()).groupBy(keys[name]).count()
                   .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("s")))
        nulls = flat.select("_null_key")
        parts.append(surplus.select(F.lit(name).alias("table_name"),
                                    F.lit("primary_key").alias("rule"),
                                    F.col("s").cast("bigint").alias("violations"))
                     .unionByName(nulls.select(F.lit(name).alias("table_name"),
                                               F.lit("primary_key").alias("rule"),
                                               F.col("_null_key").cast("bigint")
                                               .alias("violations"))))
        if name in uniques:
            cols = uniques[name]
            dup = (df.groupBy(*cols).count()
                   .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("s")))
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                                    F.col("s").cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "rule").agg(F.sum("violations").cast("bigint")
                                                 .alias("violations"))


def approx_column_profile_report(df: DataFrame, exact_below: int = 1000,
                                 lg_config_k: int = 14) -> DataFrame:
    """Exact fill counts and sketch-based distinct counts per column.

    Distinct counts come from HLL sketches (``hll_sketch_agg``) with
    ``2**lg_config_k`` buckets, about 0.8% relative standard error at the
    default.  Columns whose estimate is small are recounted exactly in a
    second pass over those columns only, so low cardinalities are exact.
    """
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {c: F.when(~_missing(df, c), F.col(c)) for c in cols}
    first = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count(present[c]).alias(f"nn_{c}") for c in cols],
                   *[F.hll_sketch_estimate(F.hll_sketch_agg(
                       _sketch_input(present[c], types[c]), lg_config_k)).alias(f"ad_{c}")
                     for c in cols]
                   ).first()
    small = [c for c in cols if first[f"ad_{c}"] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(present[c]).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    n = first["_n"]
    data = [(c, first[f"nn_{c}"], n - first[f"nn_{c}"], exact.get(c, first[f"ad_{c}"]))
            for c in cols]
    return df.sparkSession.createDataFrame(
        data, "column_name string, non_null bigint, missing bigint, approx_unique bigint")


def _sketch_input(value: F.Column, data_type) -> F.Column:
    """The value in a type HLL sketches accept, one-to-one with the original."""
    if isinstance(data_type, (StringType, IntegerType, LongType, BinaryType)):
        return value
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.unix_micros(value.cast("timestamp"))
    if isinstance(data_type, DateType):
        return F.unix_date(value)
    if isinstance(data_type, (ShortType, ByteType, BooleanType)):
        return value.cast("int")
    return value.cast("string")


def approx_customers_by_location_report(lines: DataFrame, exact_below: int = 1000,
                                        rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct customers per location; small counts exact."""
    approx = lines.groupBy("location").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx"))
    approx = approx.withColumn("_lk", F.to_json(F.struct("location")))
    small = approx.where(F.col("approx") <= exact_below).select("_lk")
    keyed = lines.withColumn("_lk", F.to_json(F.struct("location")))
    exact = (keyed.join(small, "_lk", "left_semi").groupBy("_lk")
             .agg(F.count_distinct("customer_id").alias("exact")))
    out = approx.join(exact, "_lk", "left")
    return out.select("location", "lines",
                      F.coalesce(F.col("exact"), F.col("approx")).cast("bigint")
                      .alias("approx_customers"))


def approx_amount_deciles_report(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    amounts = dedupe_lines(lines.select("line_id", "purchase_amount")).where(
        F.col("purchase_amount").isNotNull())
    q = amounts.agg(F.percentile_approx("purchase_amount", [i / 10 for i in range(1, 10)],
                                        accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "boundary")).select(
        (F.col("pos") + 1).cast("int").alias("decile"), F.col("boundary").cast("bigint"))


def approx_median_by_category_report(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    unique = dedupe_lines(lines.select("line_id", "category", "purchase_amount"))
    return (unique.groupBy("category")
            .agg(F.count("purchase_amount").alias("lines"),
                 F.percentile_approx("purchase_amount", 0.5, accuracy).cast("bigint")
                 .alias("approx_median"))
            .where(F.col("lines") > 0))


# Named jobs ---------------------------------------------------------------

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the 18 snapshot columns of the current customer rows."""
    return column_profile_report(current_rows(spark, data_dir), SNAPSHOT_COLUMNS)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows and keys in the raw tables."""
    return duplicate_audit_report(tables.shopper_extract(spark, data_dir),
                                  tables.order_lines(spark, data_dir))


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range amounts, ages and ratings, marked OK or FLAG."""
    return range_audit_report(current_rows(spark, data_dir))


def rating_missingness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing ratings per category."""
    return rating_missingness_report(current_rows(spark, data_dir))


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating summary statistics before and after the median fill."""
    return imputation_shift_report(current_rows(spark, data_dir))


def redundant_promo_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the promo-code column duplicates the discount column."""
    return redundant_column_report(current_rows(spark, data_dir))


def unmapped_cadence_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency labels without a cadence mapping, with row counts."""
    return unmapped_cadence_report(current_rows(spark, data_dir))


def order_line_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolvable customers on lines and unresolved fact keys."""
    return order_line_key_audit_report(tables.order_lines(spark, data_dir),
                                       current_rows(spark, data_dir),
                                       star_tables(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse constraint violations in the built star tables."""
    return constraint_audit_report(star_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line profile with sketch-based distinct counts."""
    return approx_column_profile_report(tables.order_lines(spark, data_dir))


def approx_customers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and estimated distinct customers per location."""
    return approx_customers_by_location_report(tables.order_lines(spark, data_dir))


def approx_amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile boundaries of line amounts."""
    return approx_amount_deciles_report(tables.order_lines(spark, data_dir))


def approx_median_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median line amount and line count per category."""
    return approx_median_by_category_report(tables.order_lines(spark, data_dir))
