"""Whole groups of rows inside Arrow tasks, without one pandas call per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows gathered before the groups among them are handed on.
GATHER_ROWS = 4_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with each group's first row and, last, the number of rows.

    The rows must come sorted by ``key``, with no group spread over two tasks.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, GATHER_ROWS):
            held.append(batch.slice(at, GATHER_ROWS))
            if sum(x.num_rows for x in held) < GATHER_ROWS:
                continue
            table = pa.Table.from_batches(held)
            edges = _edges(table[key].to_numpy())
            if len(edges) > 2:
                yield table.slice(0, edges[-2]), edges[:-1]
                held = table.slice(edges[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _edges(table[key].to_numpy())


def _edges(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def byte_rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long binary values as rows of bytes."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    if not len(column):
        return np.zeros((0, width), np.uint8)
    wide = pa.types.is_large_binary(column.type)
    first = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8, len(column) * width, int(first)).reshape(-1, width)
