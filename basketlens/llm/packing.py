"""Documents packed into sequences of a fixed number of tokens.

Best-fit packing, then local search: underfull sequences give single pieces away, swap
one for one or two for one with others, always making the fuller one fuller, so the
sum of squared fills rises until sequences run empty.

Pieces are dealt at random to groups of bounded size that pack on their own; each group
wastes less than a sequence beyond what its pieces force.

Defined cases: null text counts as empty and leaves only the end id; rows with equal or
null doc_id are packed as separate documents; an empty table gives no sequence.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.tokens import encoder

#: Tokens that are packed together in one task.
GROUP_TOKENS = 8_000_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer: str, end: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder(tokenizer).encode([text.as_py()])[0] + end.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    for column, value in zip(rows, (doc_id.as_py(), k, at // 4, len(part) // 4, zlib.crc32(part)),
                                             strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(rows, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Pieces by index in bins; each goes, largest first, where it leaves the least room."""
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[i], -1))
        if at == len(free):
            bins.append([i])
            insort(free, (room - sizes[i], len(bins) - 1))
        else:
            left, k = free.pop(at)
            bins[k].append(i)
            if left > sizes[i]:
                insort(free, (left - sizes[i], k))
    return bins


def _gifts(source: list[int], sizes: list[int]) -> dict[int, list[int]]:
    """One piece or two of a bin for each number of tokens that they can have together."""
    one = {sizes[a]: a for a in source}
    several = {size: [a for a in source if sizes[a] == size][:2] for size in one}
    two = {x + y: [one[x], one[y]] for x in one for y in one if x < y}
    two |= {2 * size: own for size, own in several.items() if len(own) == 2}
    return two | {size: [a] for size, a in one.items()}


class _Targets:
    """Bins with room, as flat arrays: every size of piece that a bin could give back, zero included."""

    def __init__(self, bins: list[list[int]], sizes: list[int], room: int):
        self.sizes, self.room = sizes, room
        self.owner, self.back, self.free = np.zeros((3, 0), np.int64)
        self.put(bins, range(len(bins)))

    def put(self, bins: list[list[int]], changed: Iterable[int]) -> None:
        """Enter the bins' pieces anew; bins that are full or empty have no entry."""
        changed = list(changed)
        keep = ~np.isin(self.owner, changed)
        rows = []
        for k in changed:
            free = self.room - sum(self.sizes[i] for i in bins[k])
            if bins[k] and free:
                rows += [(k, size, free) for size in {0, *(self.sizes[i] for i in bins[k])}]
        new = np.array(rows, np.int64).reshape(-1, 3).T
        self.owner, self.back, self.free = (np.concatenate((old[keep], add)) for old, add in
                                            zip((self.owner, self.back, self.free), new, strict=True))

    def exchange(self, source: int, fill: int, gifts: np.ndarray) -> tuple[int, int, int] | None:
        """The target, tokens given and tokens taken back that leave a fuller bin with the least room."""
        gain = gifts[:, None] - self.back
        good = (gain > 0) & (gain <= self.free) & (self.owner != source) & (self.room - self.free >= fill)
        if not good.any():
            return None
        gift, entry = np.unravel_index(np.where(good, self.free - gain, self.room + 1).argmin(), gain.shape)
        return int(self.owner[entry]), int(gifts[gift]), int(self.back[entry])


def swap_search(bins: list[list[int]], sizes: list[int], room: int) -> list[list[int]]:
    """Empty bins by moves and swaps that raise the sum of squared fills.

    The least filled bin gives pieces away until it is empty or no other bin can gain
    from it. All of a bin's exchanges with all others are looked up at once. Once every
    bin had its turn, all are tried again for as long as that empties bins.
    """
    bins = [list(b) for b in bins]
    fill = [sum(sizes[i] for i in b) for b in bins]
    least = -(-sum(fill) // room)
    targets = _Targets(bins, sizes, room)
    todo: set[int] = set()
    alive, before = len(bins), len(bins) + 1
    while alive > least:
        if not todo:
            if alive == before:
                break
            before, todo = alive, {k for k in range(len(bins)) if 0 < fill[k] < room}
            continue
        source = min(todo, key=lambda k: (fill[k], k))
        gifts = _gifts(bins[source], sizes)
        found = targets.exchange(source, fill[source], np.array(list(gifts)))
        if found is None:
            todo.discard(source)
            continue
        target, given, taken = found
        back = [next(i for i in bins[target] if sizes[i] == taken)] if taken else []
        bins[source] = [i for i in bins[source] if i not in gifts[given]] + back
        bins[target] = [i for i in bins[target] if i not in back] + gifts[given]
        fill[source], fill[target] = fill[source] - given + taken, fill[target] + given - taken
        targets.put(bins, (source, target))
        if not bins[source]:
            todo.discard(source)
            alive -= 1
    return [b for b in bins if b]


def _packer(room: int):
    def run(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sizes = table["length"].tolist()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for k, pieces in enumerate(swap_search(best_fit(sizes, room), sizes, room)):
            sequence[pieces] = k
            offset[pieces] = np.cumsum([0, *(sizes[i] for i in pieces)])[:-1]
        return table.assign(sequence_id=table["pack"] * (1 << 32) + sequence, offset=offset).drop(columns="pack")
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, size: int = 4096) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): its ids' place, length and digest, and its sequence and offset.

    Documents of more than ``size`` tokens are cut into pieces of that size; the last may be shorter.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, end, size), _PIECE), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // GROUP_TOKENS) or 1
    deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("pack", deal).groupBy("pack") \
        .applyInPandas(_packer(size), _PIECE + ", sequence_id long, offset long")
