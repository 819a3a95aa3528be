"""Token ids in patched frame-of-reference blocks, with an index of block starts.

A file holds, in little-endian order: eight magic bytes; the numbers of documents, ids,
blocks and exceptions; each document's id and number of token ids; each block's
smallest id, bit width, first exception and start among the packed words; the packed
words; and the exceptions' places and high bits. Each block packs 128 ids, less the
smallest of them, at the width that holds most of them; the high bits of the rest are
exceptions.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: The width of a block is that of its value at this percentile.
PERCENTILE = 90
MAGIC = b"PFORIDS1"
_ALL_BITS = np.uint64(0xFFFFFFFF)


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Low bits of each row's values, one after the other, as 32-bit words."""
    columns = np.ascontiguousarray(values.T).astype(np.uint64) & np.uint64((1 << width) - 1)
    out = np.zeros((4 * width, len(values)), np.uint64)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        moved = columns[i] << np.uint64(shift)
        out[word] |= moved & _ALL_BITS
        if shift + width > 32:
            out[word + 1] |= moved >> np.uint64(32)
    return out.T.astype(np.uint32)


def _unpacked(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.ascontiguousarray(words.T).astype(np.uint64)
    out = np.zeros((BLOCK, len(words)), np.uint32)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        value = columns[word] >> np.uint64(shift)
        if shift + width > 32:
            value |= columns[word + 1] << np.uint64(32 - shift)
        out[i] = value & np.uint64((1 << width) - 1)
    return out.T


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file with these documents' token ids."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros(blocks * BLOCK, np.uint32)
    values[:len(ids)] = ids
    values[len(ids):] = ids[-1] if len(ids) else 0
    values = values.reshape(-1, BLOCK)
    least = values.min(1) if blocks else np.zeros(0, np.uint32)
    values = values - least[:, None]
    place = BLOCK * PERCENTILE // 100
    typical = np.partition(values, place, axis=1)[:, place] if blocks else least
    widths = np.ceil(np.log2(typical.astype(float) + 1)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(4 * widths.astype(np.int64))))
    words = np.zeros(starts[-1], np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        of = np.flatnonzero(widths == width)
        words[starts[of][:, None] + np.arange(4 * width)] = _packed(values[of], width)
    high = values.astype(np.uint64) >> widths[:, None].astype(np.uint64)
    row, at = np.nonzero(high)
    first = np.searchsorted(row, np.arange(blocks + 1)).astype(np.int64)
    head = np.array([len(doc_ids), len(ids), blocks, len(row)], np.int64)
    parts = [head, doc_ids.astype(np.int64), counts.astype(np.int64), least, widths, first, starts,
             words, at.astype(np.uint8), high[row, at].astype(np.uint32)]
    return MAGIC + b"".join(x.tobytes() for x in parts)


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, their numbers of ids, and all token ids of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of token-id blocks")
    at = 8

    def take(count: int, kind: type) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    docs, size, blocks, odd = take(4, np.int64).tolist()
    doc_ids, counts = take(docs, np.int64), take(docs, np.int64)
    least, widths = take(blocks, np.uint32), take(blocks, np.uint8)
    first, starts = take(blocks + 1, np.int64), take(blocks + 1, np.int64)
    words = take(int(starts[-1]), np.uint32)
    places, high = take(odd, np.uint8), take(odd, np.uint32)
    values = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        of = np.flatnonzero(widths == width)
        values[of] = _unpacked(words[starts[of][:, None] + np.arange(4 * width)], width)
    row = np.repeat(np.arange(blocks), np.diff(first))
    values[row, places] |= (high.astype(np.uint64) << widths[row].astype(np.uint64)).astype(np.uint32)
    return doc_ids, counts, (values + least[:, None]).reshape(-1)[:size]
