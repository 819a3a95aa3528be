"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets form a class,
and one member of each class goes on. Every tree sends each document down the path
of its minwise tokens: documents that share the token chosen at a node meet again
below it. Small nodes are compared exhaustively by sketches. In large nodes every
document is compared with a few pivots and branches again, by the tokens that fewest
pivots have. So texts from one template part by what they have besides it, and those
that share more than the template stay together. Copies that were each edited on their
own often resemble only their original, so every document of a large node is also
compared with the node's hubs: the members nearest to what most pivots have in common.
Candidate pairs are confirmed on the
full shingle sets, and links join into components. Independent trees repeat the search.
Outside large nodes the chance to miss a pair at the threshold t is about (1 - t) to the
power of their number; in a large family it grows as a pair shares less of its own.

Defined cases: null or empty text has an empty set and links with nothing; fewer
words than a shingle has form one shingle; rows with equal doc_id count as one
document for links; rows without doc_id come back as components of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.groups import byte_rows, whole_groups
from basketlens.llm.storage import stored
from basketlens.llm.words import mix, text_slices, words_of

#: Independent trees of the search.
TREES = 10
#: Minwise tokens kept per document, whole for branching and one byte each for sketches.
TOKENS = 128
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 200
#: Documents that every member of a large node is compared with.
PIVOTS = 8
#: Members nearest to the common ground of the pivots that every member is compared with too.
HUBS = 3
#: Ways by which a document that resembles a pivot goes on.
BRANCHES = 3
#: A sketch may show this much less similarity than the pair really has.
SKETCH_SLACK = 0.12

_FACTORS = np.random.default_rng(11).integers(1, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, sketch binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    words = words_of(data, offsets)
    count = np.diff(words.firsts)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    edges = np.concatenate(([0], np.cumsum(made)))
    first = np.repeat(words.firsts[:-1] - edges[:-1], made) + np.arange(edges[-1])
    last = np.repeat(words.firsts[1:], made)
    hashes = np.append(words.hashes, np.uint64(1))
    codes = np.zeros(edges[-1], np.uint64)
    for k in range(width):
        at = first + k
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + hashes[np.where(at < last, at, -1)]
    codes = mix(codes)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        codes[a:b].sort()
    fresh = np.ones(len(codes), bool)
    fresh[1:] = codes[1:] != codes[:-1]
    fresh[edges[:-1][made > 0]] = True
    return codes[fresh], np.concatenate(([0], np.cumsum(fresh)))[edges]


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch["text"]):
                codes, edges = shingle_sets(data, offsets, width)
                full = np.flatnonzero(np.diff(edges))
                n, begin = stop - row, edges[:-1][full]
                keys, tokens = np.zeros((2, n), np.int64), np.zeros((n, TOKENS), np.uint32)
                if len(full):
                    keys[0, full] = np.add.reduceat(codes, begin).view(np.int64)
                    keys[1, full] = np.add.reduceat(mix(codes), begin).view(np.int64)
                    short = (codes >> np.uint64(32)).astype(np.uint32)
                    for k in range(TOKENS):
                        tokens[full, k] = np.minimum.reduceat(short * _FACTORS[k], begin)
                sketch = ((tokens * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, n), pa.array(np.diff(edges)), pa.array(keys[0]), pa.array(keys[1]),
                    pa.array([x.tobytes() for x in tokens], pa.binary()),
                    pa.array([x.tobytes() for x in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "sketch"])
    return run


def _token(tokens, place):
    """The minwise token at a place of the packed tokens."""
    return F.substring(tokens, place * 4 + 1, F.lit(4))


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal sketch bytes, for all rows of ``a`` against all of ``b``."""
    return np.stack([(a == x).mean(1) for x in b], 1)


def _node_pairs(least: float, spanning: bool):
    """Pairs inside small nodes that look similar enough and aren't in one component yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, "path"):
            ids, parts = table["doc_id"].to_numpy(), table["component_id"].to_numpy()
            sketch = byte_rows(table["sketch"], TOKENS)
            out: list[np.ndarray] = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if (parts[a:b] == parts[a]).all():
                    continue
                like = np.triu(_alike(sketch[a:b], sketch[a:b]), 1)
                i, j = np.nonzero(like >= least)
                keep = parts[a + i] != parts[a + j]
                i, j = i[keep], j[keep]
                if spanning and len(i):
                    order = np.argsort(-like[i, j], kind="stable")
                    i, j = _forest(i[order], j[order], b - a)
                out.append(np.stack([ids[a + i], ids[a + j]]))
            pairs = np.concatenate(out, 1) if out else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(0)), pa.array(pairs.max(0))], ["a", "b"])
    return run


def _forest(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that connect what earlier pairs did not."""
    top = np.arange(size)
    kept = []
    for k, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
        if top[a] != top[b]:
            top[top == top[b]] = top[a]
            kept.append(k)
            if len(kept) == size - 1:
                break
    return i[kept], j[kept]


def _common_ground(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each large node the sketch byte that most of its pivots have, place by place."""
    for batch in batches:
        pivots = byte_rows(pa.chunked_array([batch["pivot_sketches"]]), PIVOTS * TOKENS).reshape(-1, PIVOTS, TOKENS)
        votes = np.stack([(pivots == pivots[:, k:k + 1]).sum(1) for k in range(PIVOTS)], 1)
        ground = np.take_along_axis(pivots, votes.argmax(1)[:, None], 1)[:, 0]
        yield pa.RecordBatch.from_arrays([batch["path"], pa.array([x.tobytes() for x in ground], pa.binary())],
                                         ["path", "ground"])


def _nearness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much of its node's common ground each member has."""
    for batch in batches:
        own, ground = (byte_rows(pa.chunked_array([batch[c]]), TOKENS) for c in ("sketch", "ground"))
        yield pa.RecordBatch.from_arrays([batch["path"], batch["doc_id"], pa.array((own == ground).sum(1))],
                                         ["path", "doc_id", "nearness"])


def _branches(least: float):
    """The pivot and the hubs that each member of a large node is like, and the nodes it goes on to.

    Members with the tokens of all pivots go no further: they are as like the pivots as each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)
        for whole in batches:
            for at in range(0, whole.num_rows, 1_000):
                batch = whole.slice(at, 1_000)
                own = byte_rows(pa.chunked_array([batch["sketch"]]), TOKENS)
                tokens = byte_rows(pa.chunked_array([batch["tokens"]]), 4 * TOKENS).copy().view(np.uint32)
                pivots = byte_rows(pa.chunked_array([batch["pivot_sketches"]]), PIVOTS * TOKENS)
                same = pivots.reshape(-1, PIVOTS, TOKENS) == own[:, None]
                like, rows = same.mean(2), np.arange(len(own))
                best = like.argmax(1)
                ids = np.array(batch["pivots"].to_pylist(), np.int64).reshape(-1, PIVOTS)
                # Tokens in an order of the node's own, after the number of pivots that have them.
                path = mix(batch["path"].to_numpy().view(np.uint64))[:, None]
                held = same.sum(1).astype(np.uint64)
                order = np.partition((held << np.uint64(60)) | (mix(path ^ (place | tokens)) >> np.uint64(4)),
                                     range(BRANCHES), 1)[:, :BRANCHES]
                goes = (order >> np.uint64(60) == 0) & (like.max(1) >= least)[:, None]
                goes[:, 0] = order[:, 0] >> np.uint64(60) < PIVOTS
                hubs = byte_rows(pa.chunked_array([batch["hub_sketches"]]), HUBS * TOKENS).reshape(-1, HUBS, TOKENS)
                near = np.column_stack(((hubs == own[:, None]).mean(2) >= least, like[rows, best] >= least))
                others = np.column_stack((np.array(batch["hubs"].to_pylist(), np.int64).reshape(-1, HUBS), ids[rows, best]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], _lists(others, near), _lists(mix(order).view(np.int64), goes)],
                    ["doc_id", "like", "paths"])
    return run


def _lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
    """The chosen values of each row as a list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(chosen.sum(1)))), pa.int32()), pa.array(values[chosen]))


def _packed(rows: DataFrame, name: str) -> DataFrame:
    """Per path the ids of a few documents, and their sketches in one value."""
    return rows.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("doc_id", "sketch"))).alias("all")) \
        .select("path", F.col("all.doc_id").alias(f"{name}s"),
                F.expr("aggregate(all.sketch, cast('' as binary), (x, y) -> concat(x, y))").alias(f"{name}_sketches"))


def _search(reps: DataFrame, least: float) -> tuple[DataFrame, list[DataFrame]]:
    """Members of small nodes, and tables of pairs from large nodes."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    members = reps.select("doc_id", "tokens", tree.alias("tree")) \
        .select("doc_id", F.xxhash64("tree", _token(F.col("tokens"), F.col("tree"))).alias("path"))
    small, pairs = [], []
    while True:
        sizes = members.groupBy("path").count().where("count > 1")
        members = stored(members.join(sizes, "path"), "nodes")
        small.append(members.where(F.col("count") <= SMALL_NODE).select("path", "doc_id"))
        large = members.where(F.col("count") > SMALL_NODE).select("path", "doc_id")
        if large.isEmpty():
            break
        first = Window.partitionBy("path").orderBy(F.xxhash64("path", "doc_id"))
        sketches = reps.select("doc_id", "sketch")
        pivots = stored(_packed(large.withColumn("place", F.row_number().over(first)).where(F.col("place") <= PIVOTS)
                                .join(sketches, "doc_id"), "pivot"), "pivots")
        near = large.join(sketches, "doc_id").join(pivots.mapInArrow(_common_ground, "path long, ground binary"), "path") \
            .mapInArrow(_nearness, "path long, doc_id long, nearness long")
        nearest = Window.partitionBy("path").orderBy(F.desc("nearness"), "doc_id")
        hubs = _packed(near.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= HUBS)
                       .join(sketches, "doc_id"), "hub")
        compared = stored(large.join(reps.select("doc_id", "tokens", "sketch"), "doc_id").join(pivots.join(hubs, "path"), "path")
                          .mapInArrow(_branches(least), "doc_id long, like array<long>, paths array<long>"), "compared")
        pairs.append(compared.select("doc_id", F.explode("like").alias("other")).where("doc_id <> other")
                     .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
        members = compared.select("doc_id", F.explode("paths").alias("path"))
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.union(more)
    return nodes, pairs


def _confirmed(width: int, percent: int):
    """Pairs of texts whose shingle sets are as similar as asked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                both = []
                for name in ("text_a", "text_b"):
                    sets = []
                    for _, _, data, offsets in text_slices(part[name]):
                        codes, edges = shingle_sets(data, offsets, width)
                        sets += np.split(codes, edges[1:-1])
                    both.append(sets)
                for x, y in zip(*both, strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``width`` is a shingle's words; sets link when 100 * intersection >= percent * union.
    """
    least = percent / 100 - SKETCH_SLACK
    docs = docs.select("doc_id", "text")
    profiles = stored(docs.mapInArrow(_profiles(width), _PROFILE), "profiles")
    same = ["set_a", "set_b", "n_shingles"]
    classes = profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    reps = stored(profiles.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "classes")
    nodes, pairs = _search(reps, least)
    sketches = reps.select("doc_id", "sketch")
    links = components = tested = None
    for spanning in (True, False):
        found = nodes.join(sketches, "doc_id")
        found = found.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left") if components else \
            found.withColumn("component_id", F.lit(None).cast("long"))
        new = found.select("path", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"), "sketch") \
            .repartition("path").sortWithinPartitions("path") \
            .mapInArrow(_node_pairs(least, spanning), "a long, b long")
        if spanning:
            for more in pairs:
                new = new.union(more)
        new = new.distinct()
        new = stored(new.join(tested, ["a", "b"], "left_anti") if tested else new, "candidates")
        tested = new
        sure = new.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
            .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b") \
            .mapInArrow(_confirmed(width, percent), "a long, b long")
        sure = stored(sure, "links")
        links = links.union(sure) if links else sure
        components = connected_components(links)
    key = F.when(F.col("n_shingles") > 0, F.col("set_a"))
    grouped = classes.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select(*[F.col(c).alias("c_" + c) for c in same], F.coalesce("component_id", "doc_id").alias("component_id"))
    return profiles.select("doc_id", *same).join(
        grouped, (key == F.col("c_set_a")) & (F.col("set_b") == F.col("c_set_b"))
        & (F.col("n_shingles") == F.col("c_n_shingles")), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the document of smallest doc_id of each group, and every document alone."""
    dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
