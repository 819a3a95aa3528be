"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes from a given set. Texts are handled in slices of a few
megabytes, so memory stays bounded by the slice, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time.
SLICE_BYTES = 1_000_000


def byte_set(*members: int) -> np.ndarray:
    """A lookup table over all byte values, true for the members."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Space and the control characters from tab to carriage return separate words.
WORD_BYTES = ~byte_set(0x20, *range(0x09, 0x0E))
#: Letters of the Latin alphabet, and every byte of a character beyond ASCII.
LETTER_BYTES = byte_set(*range(65, 91), *range(97, 123), *range(128, 256))

_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_VALUES = _byte_values()
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, up to ``size``."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, _MODULUS))):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of an unsigned 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """Words of some texts, in order. ``firsts`` has each text's first word and, last, their number."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    prefixes: list[np.ndarray]

    def texts(self) -> np.ndarray:
        """The text of each word, by its place in the slice."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WORD_BYTES,
             prefixes: tuple[int, ...] = ()) -> Words:
    """Words of texts that lie one after the other in ``data``; A-Z hash as a-z.

    ``prefixes`` asks for hashes of each word's first so many bytes as well.
    """
    size = len(data)
    member = np.zeros(size + 2, bool)
    member[1:-1] = inside[data]
    begins = member[1:] & ~member[:-1]
    begins[offsets[:-1]] |= member[1:][offsets[:-1]]
    stops = member[:-1] & ~member[1:]
    cut = offsets[1:]
    stops[cut] |= member[:-1][cut]
    starts, ends = np.flatnonzero(begins[:size]), np.flatnonzero(stops)
    power, inverse = _power_tables(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[:size], out=sums[1:])
    code = lambda to: mix((sums[to] - sums[starts]) * inverse[starts] + (to - starts).astype(np.uint64))
    return Words(code(ends), starts, ends, np.searchsorted(starts, offsets),
                 [code(np.minimum(ends, starts + k)) for k in prefixes])


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices: first row, row after the last, bytes, offsets. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop
