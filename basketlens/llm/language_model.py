"""Text scores from a log-bilinear word model trained with noise-contrastive estimation.

The model predicts each word from the last frequent word before it. Both have vectors,
whose product and a bias give the word's score. Training sets observed pairs against
noise drawn from the word frequencies, over the pair counts of the whole training
corpus; the expectation over the noise is computed, not sampled. Matrix products then
give normalised log-probabilities for all contexts at once.

The vocabulary is the most frequent words. Other words share one class, in which each
has its smoothed relative frequency. Counts cover every training text.

Defined cases: null and empty texts consist of the end token; a word that training
lacks counts 0; rows with equal doc_id are scored one by one; without training texts
every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.words import text_slices, words_of

#: Words with vectors of their own, and the vectors' length.
VOCABULARY, LENGTH = 1_500, 32
#: Noise samples per observed word; steps and rate of the training.
NOISE, STEPS, RATE = 10, 150, 0.05
#: Counts that every task holds; the counts of rarer words are joined.
HELD_COUNTS = 1_000_000
#: The code of the end token, which no word hashes to but by a chance of 2 to the -64.
END = np.uint64(1)


class Model(NamedTuple):
    """Sorted codes and log-probabilities [context, word]; the last two words are the rare class and the end."""

    codes: np.ndarray
    log10: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words and one end per text, and where each text's begin."""
    words = words_of(data, offsets)
    return np.insert(words.hashes, words.firsts[1:], END), words.firsts + np.arange(len(words.firsts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(_tokens(data, offsets)[0], return_counts=True)
                 for _, _, data, offsets in text_slices(batch["text"])]
        if found:
            codes, place = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])


def _places(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each code stands among sorted known codes, or their number if it doesn't."""
    if not len(known):
        return np.zeros(len(codes), np.int64)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, at, len(known))


def _contexts(words: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """The last vocabulary word before each token of its text, or ``size`` where there's none."""
    place = np.arange(len(words))
    last = np.maximum.accumulate(np.where(words < size, place, -1))
    last = np.concatenate(([-1], last[:-1]))
    start = np.repeat(begins[:-1], np.diff(begins))
    return np.where(last >= start, words[np.maximum(last, 0)], size)


def _as_words(codes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    return np.where(codes == END, len(vocabulary) + 1, _places(codes, vocabulary))


def _pairs(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        seen = np.zeros((size + 1) * (size + 2), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                codes, begins = _tokens(data, offsets)
                words = _as_words(codes, vocabulary)
                pair, times = np.unique(_contexts(words, begins, size) * (size + 2) + words, return_counts=True)
                seen[pair] += times
        pair = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(seen[pair])], ["pair", "n"])
    return run


def train(pairs: np.ndarray) -> np.ndarray:
    """Normalised log10 probabilities [context, word] from pair counts of the same shape."""
    contexts, words = pairs.shape
    noise = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * words)
    seen = pairs / max(pairs.sum(), 1)
    expected = NOISE * seen.sum(1, keepdims=True) * noise
    draw = np.random.default_rng(1)
    values = [draw.normal(0, 0.1, (contexts, LENGTH)), draw.normal(0, 0.1, (words, LENGTH)), np.log(noise)]
    speed, size = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    for step in range(1, STEPS + 1):
        context, word, bias = values
        true = 1 / (1 + NOISE * noise * np.exp(-np.clip(context @ word.T + bias, -40, 40)))
        error = expected * true - seen * (1 - true)
        for k, slope in enumerate((error @ word, error.T @ context, error.sum(0))):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            size[k] = 0.99 * size[k] + 0.01 * slope ** 2
            values[k] = values[k] - RATE * speed[k] / (1 - 0.9 ** step) / (np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-10)
    score = values[0] @ values[1].T + values[2]
    score -= score.max(1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


def _score(model: Model, codes: np.ndarray, counts: np.ndarray):
    """Per text: tokens, known tokens, sums of log10(c + 0.5) over all and over rare words, and what's left to join."""
    logs = np.append(np.log10(counts + 0.5), 0.0)
    size = len(model.codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch["text"]):
                found, begins = _tokens(data, offsets)
                n, owner = stop - row, np.repeat(np.arange(stop - row), np.diff(begins))
                words, held = _as_words(found, model.codes), _places(found, codes)
                likely = model.log10[_contexts(words, begins, size), words]
                add = lambda x: np.add.reduceat(x.astype(float), begins[:-1])
                open_ = np.flatnonzero(held == len(codes))
                order = open_[np.lexsort((found[open_], owner[open_]))]
                a, b = found[order].view(np.int64), owner[order]
                new = np.ones(len(order), bool)
                new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(order)))
                cuts = pa.array(np.searchsorted(b[at], np.arange(n + 1)), pa.int32())
                rare = words == size
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, n), pa.array(np.diff(begins)), pa.array(add(held < len(codes)).astype(np.int64)),
                    pa.array(add(logs[held])), pa.array(add(likely)), pa.array(add(np.where(rare, logs[held], 0))),
                    pa.array(add(rare).astype(np.int64)), pa.ListArray.from_arrays(cuts, pa.array(a[at])),
                    pa.ListArray.from_arrays(cuts, pa.array(times))],
                    ["doc_id", "n_tokens", "n_held", "logs", "likely", "rare_logs", "n_rare", "codes", "times"])
    return run


_SCORED = ("doc_id long, n_tokens long, n_held long, logs double, likely double, rare_logs double, n_rare long, "
           "codes array<long>, times array<long>")


def held_out() -> Column:
    """Texts kept away from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def _columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    """Columns of a table of bounded size."""
    table = df.toArrow()
    return [table[name].to_numpy() for name in names]


def language_scores(docs: DataFrame) -> DataFrame:
    """Model and base log10 probability of every whole text of ``docs`` (doc_id, text)."""
    docs = docs.select("doc_id", "text")
    train_docs = docs.where(~held_out())
    counts = stored(train_docs.mapInArrow(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("code") != int(END)).orderBy(F.desc("n"), "code").limit(VOCABULARY)
    vocabulary, frequent = _columns(top, "code", "n")
    vocabulary = np.sort(vocabulary.view(np.uint64))
    size = len(vocabulary)
    cells = train_docs.mapInArrow(_pairs(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pair, times = _columns(cells, "pair", "n")  # at most the square of the vocabulary
    table = np.zeros((size + 1) * (size + 2))
    table[pair] = times
    model = Model(vocabulary, train(table.reshape(size + 1, size + 2)))
    # The smallest count that no more than HELD_COUNTS words reach.
    reach = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    least = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(reach)) \
        .where(F.col("words") <= HELD_COUNTS).agg(F.min("n")).first()[0]
    codes, held = _columns(counts.where(F.col("n") >= (least or 0)), "code", "n")
    order = np.argsort(codes.view(np.uint64))
    scored = stored(docs.mapInArrow(_score(model, codes.view(np.uint64)[order], held[order]), _SCORED)
                    .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    known = F.col("n").isNotNull()
    rest = scored.select("row", F.explode(F.arrays_zip("codes", "times")).alias("x")) \
        .select("row", F.col("x.codes").alias("code"), F.col("x.times").alias("times")).join(counts, "code", "left") \
        .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                            F.sum(F.when(known, F.col("times")).otherwise(0)).alias("n_more"))
    more = F.coalesce("more", F.lit(0.0))
    ended = int(table.reshape(size + 1, size + 2)[:, size + 1].sum())
    rare_total = total - int(frequent.sum()) - ended
    rare_distinct = max(distinct - size - (ended > 0), 0)
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    rare_share = float(np.log10(rare_total + 0.5 * (rare_distinct + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens",
        (F.col("n_held") + F.coalesce("n_more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * share).alias("base_score"),
        (F.col("likely") + F.col("rare_logs") + more - F.col("n_rare") * rare_share).alias("score"))
