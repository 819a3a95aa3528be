"""Exact search for the largest inner products with a vector-approximation file.

Each dimension is cut into cells at quantiles of its values, so that a vector is
approximated by one byte per dimension. A query scans the approximations only: the cells'
edges bound each inner product from above and below. A vector stays a candidate unless
enough others are certain to beat it. Exact vectors are then read in waves, from the highest
bound down, until no unread bound reaches the worst of the best results found.

The scan runs on a grid of approximation blocks and query parts. Both sides have a bounded
size, and what is copied between machines is small beside the products computed from it:
a byte per dimension of each vector for every ``QUERIES`` queries.

Defined cases: vectors that ``grid_vectors`` leaves out take no part, nor do rows without
vec_id; a vec_id with several vectors keeps the least; ties go to the smaller vec_id; with
fewer candidates than asked, all are returned. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.vectors import as_matrix

#: Cells in each dimension, vectors in a block of approximations, and queries that meet a block together.
CELLS, BLOCK, QUERIES = 256, 8_192, 4_096
#: Scores held at a time in a task.
SCORES = 1 << 21
_CANDIDATES = "query long, id long, low long, high long"


def cell_edges(rows: DataFrame, cells: int = CELLS) -> np.ndarray:
    """First value of each cell by dimension, and the greatest value plus one; some cells may be empty."""
    shares = [k / cells for k in range(cells)]
    found = rows.select(F.posexplode("x").alias("at", "v")).groupBy("at") \
        .agg(F.percentile_approx("v", shares, 10_000).alias("q"), F.min("v").alias("least"), F.max("v").alias("most")) \
        .toPandas().sort_values("at")
    return np.array([[low, *np.maximum(q, low)[1:], most + 1]
                     for q, low, most in zip(found["q"], found["least"], found["most"], strict=True)], np.int64)


def _approximate(edges: np.ndarray) -> Callable:
    def run(batches):
        for batch in batches:
            x = as_matrix(batch.column("x"))
            cells = np.stack([np.searchsorted(e[1:-1], v, "right") for e, v in zip(edges, x.T, strict=True)], 1)
            packed = np.ascontiguousarray(cells.astype(np.uint8))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "cells": pa.array([c.tobytes() for c in packed], pa.binary())})
    return run


def certain_limit(low: np.ndarray, need: int) -> tuple[np.ndarray, np.ndarray]:
    """By row, the ``need``-th greatest of ``low`` and its column, where of equal values the first column leads."""
    order = np.argsort(-low, axis=1, kind="stable")[:, need - 1]
    return low[np.arange(len(low)), order], order


def _scan(edges: np.ndarray, need: int) -> Callable:
    """Candidates of a part of the queries within a block of approximations."""
    least, most = edges[:, :-1], np.maximum(edges[:, 1:] - 1, edges[:, :-1])

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and block.num_rows:
            block = block.sort_by("id")
            ids, asked = block["id"].to_numpy(), queries["id"].to_numpy()
            cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(len(ids), -1)
            dims = np.arange(cells.shape[1])
            low, high = least[dims, cells].astype(float), most[dims, cells].astype(float)
            middle, width = (low + high).T.copy(), (high - low).T.copy()
            points = as_matrix(queries["x"])
            step = max(1, SCORES // len(ids))
            for at in range(0, len(points), step):
                some = points[at:at + step]
                # Twice the bounds of each product: whole numbers, exact in double precision.
                centre, slack = some @ middle, np.abs(some) @ width
                under, over = centre - slack, centre + slack
                if len(ids) > need:
                    limit, column = certain_limit(under, need)
                    stay = (over > limit[:, None]) | ((over == limit[:, None]) & (np.arange(len(ids)) <= column[:, None]))
                else:
                    stay = np.ones(under.shape, bool)
                query, vector = np.nonzero(stay)
                out.append((asked[at + query], ids[vector], under[stay], over[stay]))
        parts = [np.concatenate(x).astype(np.int64) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("query", "id", "low", "high"), parts, strict=True)))
    return run


def _prune(found: DataFrame, need: int) -> DataFrame:
    """Drop candidates that ``need`` others, from whatever block, are certain to beat."""
    best = Window.partitionBy("query").orderBy(F.desc("low"), "id")
    limits = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= need) \
        .where(F.col("place") == need).select("query", F.col("low").alias("limit"), F.col("id").alias("limit_id"))
    return found.join(limits, "query", "left") \
        .where("limit is null or high > limit or (high = limit and id <= limit_id)").select("query", "id", "high")


def largest_products(rows: DataFrame, asked: str, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` others with the largest inner product.

    ``rows`` has vec_id and x, a vector of whole numbers; ``asked`` is the SQL condition that
    marks the queries.
    """
    need = count + 1  # one may be the query itself
    rows = rows.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("x").alias("x"))
    place = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    rows = stored(rows, "search-rows")
    distinct = stored(rows.withColumn("place", place).where(F.col("place") <= need).groupBy("x")
                      .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .select(F.element_at("ids", 1).alias("id"), "ids", "x"), "search-vectors")
    owners = stored(rows.where(asked).withColumnRenamed("vec_id", "query_id")
                    .join(distinct.select("x", F.col("id").alias("query")), "x").select("query_id", "query"), "search-owners")
    queries = distinct.join(owners.select(F.col("query").alias("id")).distinct(), "id", "left_semi").select("id", "x")
    total, wanted = distinct.count(), queries.count()
    if not wanted:
        return owners.selectExpr("query_id", "0 as rank", "query as vec_id", "0L as score")
    edges = cell_edges(distinct)
    cells = distinct.select("id", "x").mapInArrow(_approximate(edges), "id long, cells binary")
    blocks, parts = -(-total // BLOCK), -(-wanted // QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("part", deal(parts)).withColumn("block", every(blocks))
    right = cells.withColumn("block", deal(blocks)).withColumn("part", every(parts))
    found = stored(left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
                   .applyInArrow(_scan(edges, need), _CANDIDATES), "search-candidates")
    best = _read_in_waves(stored(_prune(found, need), "search-candidates"), distinct, need)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return owners.join(best, "query").join(distinct.select("id", "ids"), "id") \
        .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")


def _read_in_waves(left: DataFrame, distinct: DataFrame, need: int) -> DataFrame:
    """(query, id, score): the ``need`` best products, from exact vectors read in order of their bounds."""
    best, size = None, 2 * need
    order = Window.partitionBy("query").orderBy(F.desc("high"), "id")
    top = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    exact = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, v: s + v)
    while True:
        wave = left.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
        read = wave.join(distinct.select("id", "x"), "id") \
            .join(distinct.select(F.col("id").alias("query"), F.col("x").alias("y")), "query") \
            .select("query", "id", exact.alias("score"))
        best = read if best is None else best.unionByName(read)
        best = stored(best.withColumn("place", F.row_number().over(top)).where(F.col("place") <= need), "search-best")
        # A query is done once its unread bounds lie below its worst result; bounds are doubled.
        worst = best.where(F.col("place") == need).select("query", (2 * F.col("score")).alias("worst"), F.col("id").alias("worst_id"))
        best = best.drop("place")
        left = stored(left.join(wave.select("query", "id"), ["query", "id"], "left_anti").join(worst, "query", "left")
                      .where("worst is null or high > worst or (high = worst and id < worst_id)")
                      .select("query", "id", "high"), "search-candidates")
        if left.isEmpty():
            return best
        size *= 4
