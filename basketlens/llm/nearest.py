"""Nearest neighbours by cosine from low-dimensional stable projections in kd-trees.

Unit vectors are projected onto a few Gaussian directions and kept in kd-tree leaves.
A query verifies leaves in the order of their projected distance. The square of a
projected distance, over that of the true one, follows a chi-square law, so the query
stops once a vector nearer than its current k-th best would hardly lie this far out.

Distinct vectors are indexed once, with the smallest ids that share them. All vectors
are indexed in blocks of bounded size, and every query meets every block.

Defined cases: vectors that are null, zero or hold null or non-finite components take
no part, nor do those of another length than most; ties go to the smaller id; with
fewer candidates than asked, all are returned; rows with equal id count once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.vectors import cosines, usable

#: Projected dimensions, vectors in a leaf, in a block, and queries that meet a block together.
DIMENSIONS, LEAF, BLOCK, QUERIES = 12, 64, 8_192, 2_048
#: Normal quantile of the certainty (0.99) with which a search ends.
CERTAINTY = 2.326
_FOUND = "query long, score double, ids array<long>"


def chi_square_quantile(freedom: int, normal: float) -> float:
    """The chi-square value at a normal quantile (Wilson-Hilferty approximation)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + normal * part ** 0.5) ** 3


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension at its median."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, 0).argmax()], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def _search(count: int):
    limit = chi_square_quantile(DIMENSIONS, CERTAINTY)

    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(queries) and len(points):
            rows, asked = (np.stack(x["embedding"]).astype(float) for x in (points, queries))
            sizes, asked_sizes = (np.sqrt((x * x).sum(1)) for x in (rows, asked))
            first = points["vec_id"].to_numpy()
            look = np.random.default_rng(3).normal(size=(rows.shape[1], DIMENSIONS))
            shadow, asked_shadow = (rows / sizes[:, None]) @ look, (asked / asked_sizes[:, None]) @ look
            leaves = kd_leaves(shadow, LEAF)
            low, high = (np.stack([f(shadow[x], 0) for x in leaves]) for f in (np.min, np.max))
            for n, query in enumerate(queries["vec_id"]):
                gap = np.maximum(np.maximum(low - asked_shadow[n], asked_shadow[n] - high), 0)
                far = (gap * gap).sum(1)
                best, score = np.zeros(0, np.int64), np.zeros(0)
                for leaf in np.argsort(far, kind="stable"):
                    # Copies project onto one point, up to rounding, and are never cut off.
                    if len(best) == count and far[leaf] > limit * max(0.0, 2 - 2 * score[-1]) + 1e-9:
                        break
                    at = leaves[leaf]
                    best = np.concatenate((best, at))
                    score = np.concatenate((score, cosines(rows[at], sizes[at], asked[n], asked_sizes[n])))
                    order = np.lexsort((first[best], -score))[:count]
                    best, score = best[order], score[order]
                out += [(query, s, points["ids"].iat[k]) for k, s in zip(best, score, strict=True)]
        return pd.DataFrame(out, columns=["query", "score", "ids"])
    return run


def nearest_neighbours(vectors: DataFrame, asked: str, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest others of each row that meets ``asked``."""
    rows = stored(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (length.n if length else 0))
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = stored(rows.withColumn("place", place).where(F.col("place") <= count + 1).groupBy("embedding")
                      .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .select("embedding", "ids", F.element_at("ids", 1).alias("vec_id")), "distinct-vectors")
    owners = stored(rows.where(asked).withColumnRenamed("vec_id", "query_id")
                    .join(distinct.select("embedding", F.col("vec_id").alias("query")), "embedding"), "queries")
    queries = owners.select(F.col("query").alias("vec_id"), "embedding").dropDuplicates(["vec_id"])
    blocks, parts = max(1, -(-distinct.count() // BLOCK)), max(1, -(-queries.count() // QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumn("part", deal(parts)).withColumn("block", every(blocks))
    right = distinct.withColumn("block", deal(blocks)).withColumn("part", every(parts))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(_search(count + 1), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return owners.select("query_id", "query").join(found, "query") \
        .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
