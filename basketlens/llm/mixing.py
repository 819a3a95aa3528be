"""A mix of sources near target shares, drawn by blocks of a fixed number of words.

Each source's words are packed into blocks. Every output shard gets its whole expected
number of blocks from each source, and multinomial draws settle the fractions. A
source's slots run through pseudorandom permutations of its blocks, one permutation per
pass, so no block comes a third time before all came twice, and none more than
``MOST`` times. Blocks then join the slots by their index. The draws depend only on the
rows, so a rerun gives the same mix.

Targets: sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
words of all documents; none gets more than ``MOST`` times its own words, and what it
can't take goes to the others by weight.

Defined cases: null and empty texts have size 0 and are never taken; a source without
words has target 0; rows with equal doc_id count as one document of their summed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.words import mix, text_slices, words_of

#: Words in a block; blocks in an output shard; passes over a source at most.
BLOCK_WORDS = 64
SHARD_BLOCKS = 65_536
MOST = 3
#: Words of one source that are laid out in blocks together.
BUCKET_WORDS = 65_536
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_no, source_size, target) from (source, size)."""
    everything = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("source_no", F.row_number().over(everything)) \
        .withColumn("weight", 1 + F.pmod(F.col("source_no") - 1, F.lit(3)))
    left = F.sum("source_size").over(all_rows) - F.coalesce(MOST * F.sum("source_size").over(before), F.lit(0))
    # What a unit of weight gets if just the sources with lower limits take all they can.
    # This rises while sources reach their limits and falls after; the top is the answer.
    level = left / F.sum("weight").over(onward)
    sources = sources.withColumn("level", level).withColumn("share", F.max("level").over(all_rows))
    return sources.select("source", "source_no", "source_size", F.least(
        (MOST * F.col("source_size")).cast("double"),
        F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0))).alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0..size-1 sends each index."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        low, high, h, m = value[todo] & mask[todo], value[todo] >> half[todo], half[todo], mask[todo]
        for step in range(4):
            low, high = high ^ (mix(low + key[todo] + np.uint64(step << 40)) & m), low
        value[todo] = low | (high << h)
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block of each slot, from ranges of slots."""
    for batch in batches:
        cols = {name: batch[name].to_numpy() for name in ("shard", "source_no", "blocks", "first", "count")}
        for at in range(0, len(cols["first"]), 16):
            part = {k: v[at:at + 16] for k, v in cols.items()}
            times = part["count"]
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            shard, source, blocks, slot = (np.repeat(part[k], times) for k in ("shard", "source_no", "blocks", "first"))
            slot = slot + place
            keep = slot < MOST * blocks
            shard, source, blocks, slot = shard[keep], source[keep], blocks[keep], slot[keep]
            turn = slot // blocks
            key = mix(source.astype(np.uint64) * np.uint64(MOST) + turn.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (shard, source, turn, permuted(slot % blocks, blocks, key))],
                ["shard", "source_no", "turn", "block"])


def mixed_blocks(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and what the mix takes of them.

    The second table has a row per output shard, turn and block for each document in
    that block: the words from ``first_word`` up to ``last_word`` are taken.
    """
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD))
                               .cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    named = sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    buckets = F.ceil(F.col("source_size") / BUCKET_WORDS)
    laid = named.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), buckets))
    earlier = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = stored(laid.select("source_no", "bucket", "doc_id", "size",
                              F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")), "layout")
    by_bucket = Window.partitionBy("source_no").orderBy("bucket")
    runs = laid.groupBy("source_no", "bucket").agg(F.ceil(F.sum("size") / BLOCK_WORDS).alias("n")) \
        .withColumn("base", F.sum("n").over(by_bucket) - F.col("n"))
    runs = stored(runs, "buckets")
    sources = runs.groupBy("source_no").agg(F.sum("n").alias("blocks")).join(targets, "source_no") \
        .withColumn("expected", F.col("target") * F.col("blocks") / F.col("source_size"))
    everything = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("shards", F.ceil(F.sum("expected").over(everything) / SHARD_BLOCKS)) \
        .withColumn("whole", F.floor(F.col("expected") / F.col("shards"))) \
        .withColumn("part", F.col("expected") / F.col("shards") - F.col("whole")) \
        .withColumn("upto", F.sum("part").over(Window.orderBy("source_no"))) \
        .withColumn("parts", F.sum("part").over(everything))
    sources = stored(sources, "sources")
    shard = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    sure = sources.select("source_no", "blocks", "whole", shard.alias("shard")).where("whole > 0") \
        .select("shard", "source_no", "blocks", (F.col("shard") * F.col("whole")).alias("first"), F.col("whole").alias("count"))
    # Multinomial draws: a uniform point on the line of all fractions falls into one source's part.
    draws = sources.groupBy("shards", "parts").agg(F.lit(1)).select("parts", shard.alias("shard")) \
        .withColumn("draw", F.explode(F.expr("sequence(1, cast(round(parts) as int))"))) if not \
        sources.where("round(parts) >= 1").isEmpty() else None
    slots = sure
    if draws is not None:
        point = F.pmod(F.xxhash64("shard", "draw"), F.lit(1 << 52)) / float(1 << 52) * F.col("parts")
        draws = draws.withColumn("point", point).withColumn("cell", F.floor("point"))
        lanes = sources.where("part > 0").withColumn("cell", F.explode(F.sequence(
            F.floor(F.col("upto") - F.col("part")), F.floor("upto")))).drop("parts")
        hit = draws.join(lanes, "cell").where((F.col("point") < F.col("upto")) & (F.col("point") >= F.col("upto") - F.col("part")))
        order = Window.partitionBy("source_no").orderBy("shard", "draw")
        slots = sure.union(hit.select(
            "shard", "source_no", "blocks", (F.col("shards") * F.col("whole") + F.row_number().over(order) - 1).alias("first"),
            F.lit(1).cast("long").alias("count")))
    # Stored, so that the join below is planned by the number of slots, not by that of the rows they come from.
    slots = stored(slots.repartition("shard", "source_no")
                   .mapInArrow(_slots, "shard long, source_no long, turn long, block long"), "slots")
    begin, end = F.col("start"), F.col("start") + F.col("size")
    edge = F.col("inner") * BLOCK_WORDS
    spans = laid.join(runs, ["source_no", "bucket"]) \
        .withColumn("inner", F.explode(F.sequence(F.floor(begin / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))) \
        .select("source_no", (F.col("base") + F.col("inner")).alias("block"), "doc_id",
                (F.greatest(edge, begin) - begin).alias("first_word"), (F.least(edge + BLOCK_WORDS, end) - begin).alias("last_word"))
    return named, slots.join(spans, ["source_no", "block"])


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, its source's source_size and target, and the words taken."""
    named, taken = mixed_blocks(docs)
    words = taken.groupBy("doc_id").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    return named.join(words, "doc_id", "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the taken words of each text, with the white space after them."""
    for batch in batches:
        texts: list[bytes] = []
        spans = batch["__spans"].to_pylist()
        for row, stop, data, offsets in text_slices(batch["text"]):
            words = words_of(data, offsets)
            whole = data.tobytes()
            for k in range(stop - row):
                starts = [*words.starts[words.firsts[k]:words.firsts[k + 1]].tolist(), int(offsets[k + 1])]
                starts[0] = int(offsets[k])
                last = len(starts) - 1
                texts.append(b"".join(whole[starts[min(x["first_word"], last)]:starts[min(x["last_word"], last)]]
                                      for x in spans[row + k]))
        columns = [pa.array([x.decode("utf-8", "replace") for x in texts], pa.string()) if name == "text" else batch[name]
                   for name in batch.schema.names if name != "__spans"]
        yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "__spans"])


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row per turn in which a document is taken, with the words taken.

    Columns are those of ``docs``. Rows with equal doc_id each give their own words.
    """
    _, taken = mixed_blocks(docs.select("doc_id", "source", "text"))
    span = F.struct("first_word", "last_word")
    parts = taken.groupBy("doc_id", "turn").agg(F.sort_array(F.collect_list(span)).alias("__spans")).drop("turn")
    return docs.join(parts, "doc_id").select(*docs.columns, "__spans").mapInArrow(_cut, docs.schema)
