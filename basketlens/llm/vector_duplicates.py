"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

Each table turns the vectors by fast Hadamard rotations with random signs. The largest
coordinate and its sign name the nearest corner of the cross-polytope; two rotations
make a bucket. A vector stands in its own bucket and in those of its second-best
corners, and meets every vector whose own bucket is among them, or the other way
round. All that meet are compared in double precision.

Large buckets are cut into parts that meet pair by pair, so no task holds more than two
parts. A pair is counted in the first table where it meets. Tasks return counts and one
link per vector and component, never all pairs.

Defined cases: vectors that are null, zero or hold null or non-finite components link
with nothing; vectors of unequal length never link; copies link with each other; rows
with equal vec_id count as copies of one vector each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.groups import byte_rows, whole_groups
from basketlens.llm.storage import stored
from basketlens.llm.vectors import as_matrix, usable

#: Hash tables, and vectors of a bucket that are held together.
TABLES, PART = 16, 1_000
_PROBES = 4


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row."""
    size, step = rows.shape[1], 1
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(rows), size)
        step *= 2
    return rows


def buckets(rows: np.ndarray) -> np.ndarray:
    """Own bucket and probed buckets of each row in each table (rows, tables, probes)."""
    size = 1 << max(1, int(np.ceil(np.log2(rows.shape[1]))))
    padded = np.zeros((len(rows), size))
    padded[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(5).choice([-1.0, 1.0], (TABLES, 2, 3, size))
    out = np.zeros((len(rows), TABLES, _PROBES), np.int32)
    line = np.arange(len(rows))
    for table in range(TABLES):
        corners = []
        for half in range(2):
            turned = padded
            for sign in signs[table, half]:
                turned = hadamard(turned * sign) / size ** 0.5
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[line, top[:, 0]]) < np.abs(turned[line, top[:, 1]])
            top[swap] = top[swap, ::-1]
            corners.append(2 * top + (turned[line[:, None], top] < 0))
        a, b = corners
        for probe, (x, y) in enumerate(((0, 0), (0, 1), (1, 0), (1, 1))):
            out[:, table, probe] = a[:, x] * 2 * size + b[:, y]
    return out


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.asarray(batch["embedding"].value_lengths())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            codes = buckets(as_matrix(part["embedding"]))
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], part["copies"], part["embedding"],
                 pa.array(codes.reshape(len(codes), -1).tolist(), pa.list_(pa.int32())),
                 pa.array([x.tobytes() for x in codes], pa.binary())],
                ["vec_id", "copies", "embedding", "buckets", "codes"])


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of codes (pairs, probes) put either vector into the other's own bucket."""
    return (a[:, :1] == b).any(1) | (b[:, :1] == a).any(1)


def _links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "cell"):
            ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
            part, one, two = (table[x].to_numpy() for x in ("part", "one", "two"))
            at_table, bucket = table["table"].to_numpy(), table["bucket"].to_numpy()
            codes = byte_rows(table["codes"], 4 * TABLES * _PROBES).view(np.int32).reshape(-1, TABLES, _PROBES)
            found = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a < 2:
                    continue
                rows = as_matrix(table["embedding"].slice(a, b - a))
                size = np.sqrt((rows * rows).sum(1))
                left, right = np.flatnonzero(part[a:b] == one[a]), np.flatnonzero(part[a:b] == two[a])
                for at in range(0, len(left), 256):
                    own = left[at:at + 256]
                    i, j = np.nonzero((rows[own] @ rows[right].T) / np.outer(size[own], size[right]) >= least - 1e-9)
                    i, j = own[i], right[j]
                    if one[a] == two[a]:
                        i, j = i[i < j], j[i < j]
                    exact = (rows[i] * rows[j]).sum(1) / (size[i] * size[j]) >= least
                    i, j = i[exact] + a, j[exact] + a
                    i, j = np.where(ids[i] < ids[j], (i, j), (j, i))
                    found.append(_first_meetings(i, j, codes, int(at_table[a]), int(bucket[a])))
            i, j = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
            yield _summary(ids, copies, i, j)
    return run


def _first_meetings(i: np.ndarray, j: np.ndarray, codes: np.ndarray, table: int, bucket: int) -> np.ndarray:
    """Pairs that meet in this bucket of this table and nowhere before."""
    x, y = codes[i, table], codes[j, table]
    here = np.where((x[:, :1] == y).any(1), x[:, 0], y[:, 0]) == bucket
    here &= _meet(x, y)
    i, j = i[here], j[here]
    for before in range(table):
        new = ~_meet(codes[i, before], codes[j, before])
        i, j = i[new], j[new]
    return np.stack((i, j))


def _summary(ids: np.ndarray, copies: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Links of each vector, and the smallest id that these links connect it with."""
    size = len(ids)
    count = np.bincount(i, copies[j], size) + np.bincount(j, copies[i], size)
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        if (before == least).all():
            break
    keep = count > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(least[keep]), pa.array(count[keep].astype(np.int64))],
                                      ["vec_id", "least", "links"])


def vector_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row; vectors link at cosine ``least`` or more."""
    rows = usable(vectors)
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    hashed = stored(classes.mapInArrow(_hash, "vec_id long, copies long, embedding array<float>, buckets array<int>, "
                                       "codes binary"), "hashed-vectors")
    spread = hashed.select("vec_id", F.size("embedding").alias("length"), F.posexplode("buckets").alias("place", "bucket")) \
        .select("vec_id", "length", F.floor(F.col("place") / _PROBES).cast("int").alias("table"), "bucket").distinct()
    key = ["length", "table", "bucket"]
    sizes = spread.groupBy(*key).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    split = spread.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other"))
    cells = split.join(hashed.drop("buckets"), "vec_id").withColumn("cell", F.xxhash64(*key, "one", "two"))
    found = stored(cells.select("cell", "vec_id", "copies", "embedding", "codes", "table", "bucket", "part", "one", "two")
                   .repartition("cell").sortWithinPartitions("cell")
                   .mapInArrow(_links(least), "vec_id long, least long, links long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    merged = classes.join(counts, "vec_id", "left").join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left") \
        .select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
    linked = rows.join(merged, F.col("embedding") == F.col("same")).select("vec_id", "n_links", "component_id")
    alone = vectors.select("vec_id").join(rows.select("vec_id"), "vec_id", "left_anti") \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
