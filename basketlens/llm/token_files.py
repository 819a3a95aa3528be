"""A corpus as files of token ids: patched frame-of-reference blocks in doc_id order.

Defined cases: null text counts as empty and leaves only the end id; rows without
doc_id come first, under the id -1; rows with equal doc_id stay separate documents; an
empty table gives no file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.block_codec import decode_file, encode_file
from basketlens.llm.storage import stored
from basketlens.llm.tokens import encoder

#: Token ids after which a task starts its next file.
FILE_IDS = 2_000_000
_FILE = "partition int, number int, n_ids long"
_DOCS = "partition int, number int, doc_id long, place int, start long, n_tokens long, ids_crc32 long"


def _writer(folder: str, tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        ids, encoded, size, number = [], [], 0, 0

        def write() -> pa.RecordBatch:
            content = encode_file(np.array(ids, np.int64), np.array([len(x) // 4 for x in encoded]),
                                  np.frombuffer(b"".join(encoded), np.uint32))
            name = f"{base}/ids-{part:06d}-{number:06d}"
            # A task that runs twice writes the same bytes; the move makes each file appear whole.
            with store.open_output_stream(f"{base}/_{part}-{number}-{attempt}") as out:
                out.write(content)
            store.move(f"{base}/_{part}-{number}-{attempt}", name + ".pfor")
            return pa.RecordBatch.from_pylist([{"partition": part, "number": number, "n_ids": size}], pa.schema(
                [("partition", pa.int32()), ("number", pa.int32()), ("n_ids", pa.int64())]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(-1 if (key := doc_id.as_py()) is None else key)
                encoded.append(encoder(tokenizer).encode([text.as_py()])[0] + end.to_bytes(4, "little"))
                size += len(encoded[-1]) // 4
                if size >= FILE_IDS:
                    yield write()
                    ids, encoded, size, number = [], [], 0, number + 1
        if ids:
            yield write()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; one row per file, in order."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_writer(folder, tokenizer, end), _FILE), "token-files")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            _, part, number = os.path.basename(path.as_py()).removesuffix(".pfor").split("-")
            doc_ids, counts, ids = decode_file(content.as_py())
            starts = np.concatenate(([0], np.cumsum(counts)))
            data = memoryview(ids.tobytes())
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, int(part), np.int32)), pa.array(np.full(n, int(number), np.int32)),
                pa.array(doc_ids), pa.array(np.arange(n, dtype=np.int32)), pa.array(starts[:-1]), pa.array(counts),
                pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts[:-1], starts[1:], strict=True)],
                         pa.int64())],
                ["partition", "number", "doc_id", "place", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and ids_crc32 of every document."""
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("partition", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    if files.isEmpty():
        return spark.createDataFrame([], _DOCS).select("doc_id", "start", "n_tokens", "ids_crc32")
    found = spark.read.format("binaryFile").option("pathGlobFilter", "ids-*.pfor").load(folder) \
        .select("path", "content").mapInArrow(_digests, _DOCS)
    return found.join(offsets, ["partition", "number"]) \
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
