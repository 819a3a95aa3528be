"""Customer segmentation jobs.

``segment_customers`` is the model-selection run: it standardises the five
features once (persisted), fits k-means for k = 2..6 from ten seeds each,
scores every k's best fit with the exact silhouette in one shared pass, keeps
the best k (smallest on ties), names its clusters by mean annual value and
writes the labels to the workspace so that reports read them instead of
refitting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.labels import segment_id_by_cadence
from basketlens.operators.common import run_folder, stored
from basketlens.operators.segment import (
    assign, fit_kmeans, name_segments, silhouettes, standardise,
)
from basketlens.plans.pipeline import ready_rows

Z_COLS = ["z_age", "z_purchase_amount", "z_previous_purchases", "z_purchases_per_year",
          "z_est_annual_value"]


def segment_customers(spark: SparkSession, ready: DataFrame, ks=range(2, 7), starts: int = 10,
                      seed: int = 42, out_dir: str | None = None) -> dict:
    """Fit, score and name segments; returns labels, per-k scores and the best k."""
    z = standardise(ready)
    fitted = fit_kmeans(z, ks, starts, seed)
    labelled = stored(assign(fitted["models"], fitted["data"]), "segment-labels")
    label_cols = [f"label_{k}" for k in sorted(fitted["models"])]
    scores = silhouettes(labelled, Z_COLS, label_cols).collect()
    by_k = {int(r["label"].split("_")[1]): r for r in scores}
    best_k = min(by_k, key=lambda k: (-(by_k[k]["silhouette"] if by_k[k]["silhouette"]
                                        is not None else float("-inf")), k))
    labels = labelled.select("customer_id", F.col(f"label_{best_k}").cast("int")
                             .alias("segment_id"))
    with_value = labels.join(ready.select("customer_id", "est_annual_value"), "customer_id")
    names = name_segments(with_value, "segment_id").select("segment_id", "segment")
    named = labels.join(F.broadcast(names), "segment_id", "left").select(
        "customer_id", "segment_id", "segment")
    out_dir = out_dir or run_folder(spark, "segments")
    named.write.mode("overwrite").parquet(os.path.join(out_dir, "customer_segments"))
    labels = spark.read.parquet(os.path.join(out_dir, "customer_segments"))
    score_rows = [(k, by_k[k]["silhouette"], float(fitted["costs"][k]), k == best_k)
                  for k in sorted(by_k)]
    score_df = spark.createDataFrame(
        score_rows, "k int, silhouette double, training_cost double, selected boolean")
    return {"labels": labels, "scores": score_df, "best_k": best_k,
            "silhouette": by_k[best_k]["silhouette"]}


def feature_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the five segmentation features per customer."""
    return standardise(ready_rows(spark, data_dir))


def kmeans_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segments with k chosen by silhouette, named by annual value."""
    return segment_customers(spark, stored(ready_rows(spark, data_dir), "ready"))["labels"]


def select_k_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and training cost for each candidate k, the chosen one marked."""
    return segment_customers(spark, stored(ready_rows(spark, data_dir), "ready"))["scores"]


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the cadence-based two-way segmentation."""
    ready = stored(ready_rows(spark, data_dir), "ready")
    z = standardise(ready)
    labelled = z.join(ready.select("customer_id", segment_id_by_cadence(
        F.col("purchase_frequency_days")).alias("rule_label")), "customer_id", "inner")
    return silhouettes(labelled, Z_COLS, ["rule_label"]).select(
        "customers", "clusters", "silhouette")


def segment_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names for clusters given by cadence days, ranked by mean annual value."""
    ready = ready_rows(spark, data_dir)
    named = name_segments(ready.withColumn("cluster", F.col("purchase_frequency_days")),
                          "cluster")
    return named.select("cluster", "value_rank", "segment", "customers", "avg_annual_value")
