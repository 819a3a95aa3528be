"""The trie of conversation beginnings, counted in node tables with minimal perfect hashes.

Conversations that start with the same turns share the nodes of a trie. A node is known by a
128-bit digest of its turns: a sum of hashes of each turn and its place, so that digests along
a conversation are running sums. Conversations are dealt to shards in segments of bounded
length. A shard enumerates the distinct digests of its segments, gives each a slot by a
minimal perfect hash, scatters the nodes' counts into flat arrays, and adds them up through
an array of parent slots, deepest nodes first. The hash gives any key some slot, so every
lookup compares the digest stored there.

A node's own count enters in one place only, the path of its smallest conversation. So sums
over subtrees add up across shards, and a beginning that a third of all conversations share
costs each shard one node. What later segments of a long conversation hold is added to the
last turn of the segment before.

Defined cases: turns are ordered by turn (null first), then role and text; null role or text
is empty; rows without conv_id belong to no conversation; repeated rows are turns of their
own; with no conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.words import mix

#: Turns of a conversation that stay together, and the mean number of turns in a shard.
SEGMENT, SHARD_ROWS = 4_096, 50_000
#: Slots tried for each key on one level of the hash.
ROOM = 2
#: Separators of words: space, and tab to carriage return.
WORD = "[^\\x20\\x09-\\x0D]+"
_LOW = 0xFFFFFFFF


class NodeTable:
    """Slots 0 to n-1 of n distinct 128-bit digests.

    Each level hashes the digests that are left into a bit map. Those that meet no other get
    the rank of their bit as slot, the rest go on to the next level.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.high, self.low = np.zeros_like(high), np.zeros_like(low)
        left, used = np.arange(len(high)), 0
        while len(left):
            size = ROOM * len(left)
            at = self._places(high[left], low[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            left = left[~alone[at]]
        slots = self._first_slots(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(mix(high ^ salt) + low) % np.uint64(size)).astype(np.int64)

    def _first_slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = np.full(len(high), -1)
        for level, ranks in enumerate(self.levels):
            left = np.flatnonzero(slots < 0)
            slots[left] = ranks[self._places(high[left], low[left], level, len(ranks))]
        return slots

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where the table doesn't hold it."""
        slots = self._first_slots(high, low)
        return np.where((slots >= 0) & (self.high[slots] == high) & (self.low[slots] == low), slots, -1)


def subtree_sums(shard: pa.Table, segment: int) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over each node's subtree within one shard and segment."""
    column = lambda name: shard[name].to_numpy()
    high, low, up_high, up_low = (column(x).view(np.uint64) for x in ("high", "low", "up_high", "up_low"))
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    first = order[new]
    nodes = NodeTable(high[first], low[first])
    at = nodes.slots(high, low)
    sums = {name: np.zeros(len(first), np.int64) for name in ("leaves", "saved")}
    for name, values in sums.items():
        np.add.at(values, at, column(name))
    depth, parent = np.zeros(len(first), np.int64), np.full(len(first), -1)
    depth[at] = column("depth")
    parent[at] = np.where(column("depth") % segment > 0, nodes.slots(up_high, up_low), -1)
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        for values in sums.values():
            np.add.at(values, parent[level], values[level])
    return pa.table({"high": nodes.high.view(np.int64), "low": nodes.low.view(np.int64)} | sums)


def numbered_turns(turns: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """Turns of every conversation with their ``place`` (from 1) and the columns to ``keep``.

    Rows are sorted in ranges, so that a long conversation is spread over several tasks; a
    turn's place is its place in its range plus what earlier ranges hold of its conversation.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    ranged = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    ranged = stored(ranged.select("conv_id", F.monotonically_increasing_id().alias("row"), *[c.alias(n) for n, c in keep.items()]),
                    "turns").withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return ranged.join(pieces, ["conv_id", "part"]).select("conv_id", (F.col("row") + F.col("shift")).alias("place"), *keep)


def _paths(turns: DataFrame, segment: int) -> DataFrame:
    """Every turn as a step of its conversation's path: its node's digest and its parent's."""
    rows = numbered_turns(turns, {"a": F.xxhash64(F.lit(1), "role", "text"), "b": F.xxhash64(F.lit(2), "role", "text"),
                                  "words": F.regexp_count("text", F.lit(WORD)).cast("long")})
    halves = {}
    for n in (0, 1):
        term = F.xxhash64(F.lit(n), "place", "a", "b")
        halves |= {f"t{2 * n}": F.shiftrightunsigned(term, 32), f"t{2 * n + 1}": term.bitwiseAND(F.lit(_LOW))}
    rows = stored(rows.select("conv_id", "place", "words", F.floor(F.col("place") / segment).alias("segment"),
                              *[c.alias(n) for n, c in halves.items()]), "turn-hashes")
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "segment").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    passed = rows.groupBy("conv_id", "segment").agg(*[F.sum(n).alias(n) for n in halves]) \
        .select("conv_id", "segment", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"before_{n}") for n in halves])
    sums = rows.select("*", *[F.sum(n).over(within).alias(f"sum_{n}") for n in halves]).join(passed, ["conv_id", "segment"])

    def digest(n: int, less: bool) -> Column:
        part = [F.col(f"sum_t{k}") + F.col(f"before_t{k}") - (F.col(f"t{k}") if less else F.lit(0)) for k in (2 * n, 2 * n + 1)]
        return F.shiftleft(part[0].bitwiseAND(F.lit(_LOW)), 32).bitwiseOR(part[1].bitwiseAND(F.lit(_LOW)))
    return sums.select("conv_id", F.col("place").alias("depth"), digest(0, False).alias("high"), digest(1, False).alias("low"),
                       digest(0, True).alias("up_high"), digest(1, True).alias("up_low"), "words")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows sorted by node and id."""
    node, digest = None, None
    kinds = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        keys = np.stack([batch[c].to_numpy() for c in ("high", "low")], 1)
        ids = batch["conv_id"].to_pylist()
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            own, text = tuple(keys[start].tolist()), ",".join(map(str, ids[start:stop])).encode()
            if own == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append({"high": node[0], "low": node[1], "ends_sha256": digest.hexdigest()})
            node, digest = own, hashlib.sha256(text)
        yield pa.RecordBatch.from_pylist(done, kinds)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"high": node[0], "low": node[1], "ends_sha256": digest.hexdigest()}], kinds)


def _with_later_segments(path: DataFrame, segment: int) -> DataFrame:
    """Add what a conversation's later segments hold to the last turn of the segment before them."""
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, 0)
    carried = path.where(F.col("depth") >= segment).groupBy("conv_id", F.floor(F.col("depth") / segment).alias("segment")) \
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")) \
        .select("conv_id", (F.col("segment") * segment - 1).alias("depth"), F.sum("leaves").over(later).alias("more_leaves"),
                F.sum("saved").over(later).alias("more_saved"))
    more = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
    return path.join(carried, ["conv_id", "depth"], "left") \
        .select("conv_id", "depth", "high", "low", "up_high", "up_low", more("leaves"), more("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names them all where some have no turn. Columns: conv_id (the
    smallest that starts so), depth (turns), parent_conv_id, n_convs, n_children, n_leaves
    (beginnings in its subtree that no conversation continues), saved_tokens (words that need
    not be processed again if the subtree's turns are each processed once), and ends_sha256
    (digest of the ids of conversations that end here, in order).
    """
    every = (turns if conversations is None else conversations).where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    zero = F.lit(0).cast("long")
    roots = every.select("conv_id", *[zero.alias(c) for c in ("depth", "high", "low", "up_high", "up_low", "words")])
    path = stored(_paths(turns, segment).unionByName(roots), "trie-paths")
    nodes = path.groupBy("high", "low").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                            *[F.max(c).alias(c) for c in ("depth", "up_high", "up_low", "words")])
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["high", "low"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")
    counts = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    path_counts = path.join(counts, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    weighted = stored(_with_later_segments(stored(path_counts.drop("words"), "trie-counts"), segment), "trie-counts")
    shards = max(1, -(-weighted.count() // shard_rows))
    deal = F.pmod(F.xxhash64("conv_id", F.floor(F.col("depth") / segment)), F.lit(shards))
    sums = weighted.withColumn("shard", deal).groupBy("shard").applyInArrow(lambda shard: subtree_sums(shard, segment), "high long, low long, leaves long, saved long") \
        .groupBy("high", "low").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = path.groupBy("conv_id").agg(F.max(F.struct("depth", "high", "low")).alias("end")) \
        .select("end.high", "end.low", "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id") \
        .mapInArrow(_ends, "high long, low long, ends_sha256 string")
    top = nodes.where("depth = 0").first()
    parents = nodes.where("depth > 0 and n_children > 0") \
        .select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent"))
    parent = F.when(F.col("depth") == 1, F.lit(top.conv_id if top else None)).when(F.col("depth") > 1, F.col("parent"))
    return nodes.join(sums, ["high", "low"]).join(ends, ["high", "low"], "left").join(parents, ["up_high", "up_low"], "left") \
        .select("conv_id", "depth", parent.cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
