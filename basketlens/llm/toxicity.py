"""Toxicity scores from a counterfactual-regularised word classifier.

The classifier is a logistic regression on which words, and beginnings of words, a text
has. Labelled texts that mention a group of people are also read with the mention
swapped for another of its kind, and the training penalises every change this makes to
the score, so that neutral mentions don't count as toxic.

The model is fitted on a bounded sample of labelled rows (``SAMPLE``); scoring covers
every whole text. Only the text enters a score. Features are counted in tasks, and only
those tied to the label, or to a mention, reach the driver.

Defined cases: null and empty texts get the score of a text without known words; rows
with equal doc_id are scored one by one; without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.words import LETTER_BYTES, Words, text_slices, words_of

#: Labelled rows used for fitting, at most, chosen by a hash of doc_id.
SAMPLE = 8_000
#: Bytes of the word beginnings that are features too.
BEGINNINGS = (4, 5, 6)
#: Chi-square value from which a feature's tie to the label counts as more than chance.
EVIDENCE = 30.0
#: Weight of the penalty on score changes under swapped mentions, and of the squared weights.
SWAP_PENALTY, RIDGE = 4.0, 1e-4
STEPS, RATE = 400, 0.3
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Words that name groups of people, by kind; words of one kind stand in for each other.
MENTIONS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"), ("immigrants", "refugees", "natives"),
    ("deaf", "blind", "disabled"), ("elderly", "young"),
)


class Classifier(NamedTuple):
    """Sorted feature codes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _codes(words: Words) -> np.ndarray:
    return np.concatenate([words.hashes, *words.prefixes])


def _word_codes(word: str) -> np.ndarray:
    data = np.frombuffer(word.encode(), np.uint8)
    return np.unique(_codes(words_of(data, np.array([0, len(data)]), LETTER_BYTES, BEGINNINGS)))


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, _, data, offsets in text_slices(batch["text"]):
            words = words_of(data, offsets, LETTER_BYTES, BEGINNINGS)
            for a, b in zip(words.firsts[:-1], words.firsts[1:], strict=True):
                found.append(np.unique(np.concatenate([x[a:b] for x in (words.hashes, *words.prefixes)])).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int64()))], ["toxic", "features"])


def _places(features: np.ndarray):
    """Where each text's features stand among the sorted ``features``; others are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch["features"]:
                codes = row.values.to_numpy().view(np.uint64)
                place = np.searchsorted(features, codes)
                found.append(place[place < np.searchsorted(features, codes, "right")].tobytes())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.binary())], ["toxic", "places"])
    return run


def _telling_features(texts: DataFrame, rate: float, named: np.ndarray) -> np.ndarray:
    """Sorted codes of the features that are tied to the label, and of those in ``named`` that occur."""
    seen = F.col("seen")
    excess = F.col("toxic") - seen * rate
    rows = texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature") \
        .agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("toxic")) \
        .where((excess * excess / (seen * rate * (1 - rate)) >= EVIDENCE) | F.col("feature").isin(named.view(np.int64).tolist())) \
        .select("feature").collect()
    return np.sort(np.array([r.feature for r in rows], np.int64).view(np.uint64))


def fit(texts: DataFrame, mentions: tuple[tuple[str, ...], ...] = MENTIONS, swap_penalty: float = SWAP_PENALTY) -> Classifier:
    """Fit on (text, toxic), a table of bounded size."""
    texts = stored(texts.select("text", "toxic").mapInArrow(_text_features, "toxic int, features array<long>"), "labelled-features")
    rate = texts.agg(F.avg("toxic")).first()[0]
    if rate is None:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    swaps = {word: _word_codes(word) for kind in mentions for word in kind}
    features = _telling_features(texts, rate, np.concatenate([np.zeros(0, np.uint64), *swaps.values()]))
    rows = texts.mapInArrow(_places(features), "toxic int, places binary").collect()
    labels = np.array([r.toxic for r in rows], float)
    places = [np.frombuffer(r.places, np.int64) for r in rows]
    owner, place = np.repeat(np.arange(len(rows)), [len(x) for x in places]), np.concatenate(places)
    changes = _changes(swaps, mentions, features, owner, place)
    weights, bias = np.zeros(len(features)), float(np.log(rate / (1 - rate)))
    speed, size = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1):
        score = bias + np.bincount(owner, weights[place], len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(place, error[owner], len(features)) / len(rows) + RIDGE * weights
        for change, share in changes:
            slope += 2 * swap_penalty * share / len(rows) * (change @ weights) * change
        slope = np.append(slope, error.mean())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        move = RATE * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6) / np.sqrt(step)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(features, weights, float(bias))


def _changes(swaps: dict[str, np.ndarray], mentions: tuple[tuple[str, ...], ...], features: np.ndarray,
             owner: np.ndarray, place: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """What each swap does to a text's features, and the number of texts that have the mention."""
    marks = {word: np.isin(features, codes).astype(float) for word, codes in swaps.items()}
    found = []
    for kind in mentions:
        for word in kind:
            own = np.flatnonzero(marks[word])
            if not len(own):
                continue
            hits = np.bincount(owner[np.isin(place, own)], minlength=1)
            texts = float((hits >= len(swaps[word])).sum())
            found += [(marks[other] - marks[word], texts / (len(kind) - 1)) for other in kind if other != word and texts]
    return found


def _scores(model: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.uint64(44)
        likely = np.zeros(1 << 20, bool)
        likely[model.features >> top] = True
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, stop, data, offsets in text_slices(batch["text"]):
                words = words_of(data, offsets, LETTER_BYTES, BEGINNINGS)
                texts = words.texts()
                hits, owners = [], []
                for codes in (words.hashes, *words.prefixes):
                    at = np.flatnonzero(likely[codes >> top])
                    hits.append(codes[at])
                    owners.append(texts[at])
                hit, own = np.concatenate(hits), np.concatenate(owners)
                if len(hit):
                    place = np.minimum(np.searchsorted(model.features, hit), len(model.features) - 1)
                    known = model.features[place] == hit
                    pairs = np.unique(own[known] * len(model.features) + place[known])
                    scores[row:stop] = np.bincount(pairs // len(model.features),
                                                   model.weights[pairs % len(model.features)], stop - row)
            scores = 1 / (1 + np.exp(-np.clip(scores + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])
    return run


def held_out() -> Column:
    """Rows kept away from fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fitted(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on labelled rows of ``docs`` that aren't held out."""
    chosen = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # at most SAMPLE rows of two numbers


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", "text").mapInArrow(_scores(fitted(docs, labels)), "doc_id long, score double") \
        .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that score below ``threshold``, by a classifier fitted on ``labelled`` texts."""
    score = _scores(fitted(labelled, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scored in score(iter([batch])):
                yield batch.filter(pc.less(scored["score"], threshold))

    return docs.mapInArrow(run, docs.schema)
