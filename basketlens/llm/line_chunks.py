"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines chooses where chunks end, so the
same passage is cut alike wherever it stands. A chunk shares its last line with the next
one, so every two neighbouring lines lie in one chunk. Chunks that occur before are copies
as a whole. Those that remain are compared by pairs of lines, which finds passages that are
shorter than a chunk and the lines at the edges of longer ones.

A passage is two or more neighbouring lines, or one line of more than 50 words or at least
250 characters. Its first occurrence by doc_id and line stays. Lines without letters or
digits never begin, end or make a passage; they go where they stand inside one. Lines are
compared by hash first, and go only if all lines with their hash have the same bytes.

Defined cases: null text stays null; a document whose lines all go keeps an empty text;
rows without doc_id stay as they are; equal rows count as one document, and rows that share
only their doc_id as several; any names of further columns are fine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Lines in a chunk on average.
MEAN_LINES = 8
#: A line with more words, or as many characters, is a passage by itself.
PASSAGE_WORDS, PASSAGE_CHARACTERS = 50, 250
#: What tells a document from others: its id, and a hash of its text.
DOCUMENT = ["doc_id", "version"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column) -> Column:
    return F.xxhash64(line)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once, also if lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _worded_lines(text: Column) -> Column:
    """Hash and number, from 1, of each line with letters or digits, and whether it's a passage by itself."""
    alone = lambda x: (F.length(x) >= PASSAGE_CHARACTERS) | (
        (F.length(x) > 2 * PASSAGE_WORDS) & (F.regexp_count(x, F.lit(r"\S+")) > PASSAGE_WORDS))
    found = F.transform(_lines(text), lambda x, i: F.when(
        x.rlike(r"[\p{L}\p{N}]"), F.struct(_hash(x).alias("h"), (i + 1).alias("at"), alone(x).alias("alone"))))
    return F.filter(found, lambda x: x.isNotNull())


def _chunks(lines: Column) -> Column:
    """``lines`` cut into chunks, each of which ends with the line that the next begins with."""
    size = F.size(lines)
    edges = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (i == size) | (
        F.pmod(F.xxhash64(F.get(lines, i - 2).h, F.get(lines, i - 1).h), F.lit(MEAN_LINES)) == 0))
    return F.when(size == 1, F.array(lines)).when(size > 1, _given(edges, lambda e: F.transform(
        F.slice(e, 2, F.size(e)), lambda end, k: F.slice(lines, F.get(e, k), end - F.get(e, k) + 1))))


def _spans(lines: Column) -> Column:
    """The shortest passages in a chunk: pairs of neighbouring lines, and lines that are passages by themselves."""
    span = lambda a, b, second: F.struct(a.h.alias("a"), second.alias("b"), a["at"].alias("first"), b["at"].alias("last"))
    pairs = F.transform(F.slice(lines, 2, F.size(lines)), lambda x, i: span(F.get(lines, i), x, x.h))
    # No line follows one by itself; the inverted hash stands in for it.
    return F.concat(pairs, F.transform(F.filter(lines, lambda x: x.alone), lambda x: span(x, x, F.bitwise_not(x.h))))


def _repeated(parts: DataFrame) -> DataFrame:
    """``parts`` (a, b, first and the document), and whether the same (a, b) occurs before (again) or at all (shared)."""
    place = F.struct(*DOCUMENT, "first")
    known = parts.groupBy("a", "b").agg(F.min(place).alias("origin"), F.max(place).alias("end"))
    return parts.join(known, ["a", "b"]).withColumn("again", place != F.col("origin")) \
        .withColumn("shared", F.col("origin") != F.col("end")).drop("a", "b", "origin", "end")


def passages(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans): first and last line of what occurs more than once, and whether it occurs before."""
    chunks = docs.where("doc_id is not null and text is not null") \
        .select("doc_id", F.xxhash64("text").alias("version"), _worded_lines(F.col("text")).alias("lines")) \
        .select(*DOCUMENT, F.explode_outer(_chunks(F.col("lines"))).alias("lines")) \
        .where((F.size("lines") > 1) | F.get("lines", F.lit(0)).alone) \
        .select(*DOCUMENT, "lines", F.get("lines", F.lit(0))["at"].alias("first"), F.element_at("lines", -1)["at"].alias("last"),
                F.xxhash64("lines.h").alias("a"), F.xxhash64(F.lit("second"), "lines.h").alias("b"))
    chunks = stored(_repeated(stored(chunks, "line-chunks")), "compared-chunks")
    spans = chunks.where("not again").select(*DOCUMENT, F.explode_outer(_spans(F.col("lines"))).alias("x")).select(*DOCUMENT, "x.*")
    found = _repeated(stored(spans, "line-pairs")).unionByName(chunks.drop("lines")).where("shared")
    return found.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("first", "last", "again")).alias("spans"))


def _numbers(spans: Column) -> Column:
    """The numbers of the lines in ``spans``."""
    return F.array_distinct(F.flatten(F.transform(spans, lambda x: F.sequence(x["first"], x["last"]))))


def _ambiguous(marked: DataFrame) -> DataFrame:
    """(doc_id, version, spare): lines in spans whose hash stands for different texts, found by comparing their bytes."""
    texts = _given(_lines(F.col("doc.text")), lambda all_: F.transform(
        _numbers(F.col("spans")), lambda i: F.struct(i.alias("line"), F.get(all_, i - 1).alias("text"))))
    lines = marked.where("spans is not null").select(*DOCUMENT, F.explode_outer(texts).alias("x")) \
        .select(*DOCUMENT, "x.*").withColumn("h", _hash(F.col("text")))
    false = lines.select("h", "text").distinct().groupBy("h").count().where("count > 1").select("h")
    return stored(lines.join(false, "h").groupBy(*DOCUMENT).agg(F.collect_set("line").alias("spare")), "ambiguous-lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; n_chars, where there is one, follows the text."""
    # Each document moves once, next to its spans, whatever their number.
    whole = docs.select(F.struct("*").alias("doc")).select("doc", F.col("doc.doc_id"), F.xxhash64("doc.text").alias("version"))
    marked = stored(whole.join(passages(docs).hint("merge"), DOCUMENT, "left"), "marked-lines")
    spare = _ambiguous(marked)
    none = F.array().cast("array<int>")
    marked = marked.withColumn("spare", none) if spare.isEmpty() else marked.join(spare, DOCUMENT, "left")
    drop = F.array_except(_numbers(F.filter("spans", lambda x: x.again)), F.coalesce("spare", none))
    kept = _given(_lines(F.col("doc.text")), lambda all_: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(1), F.size(all_)), F.col("drop")), lambda i: F.get(all_, i - 1)), "\n"))
    text = F.when(F.size("drop") > 0, kept).otherwise(F.col("doc.text"))
    marked = marked.select("doc", drop.alias("drop")).select("doc", text.alias("text"), (F.size("drop") > 0).alias("changed"))
    columns = {name: F.col("doc")[name] for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("doc.n_chars"))
    return marked.select(*(value.alias(name) for name, value in columns.items()))
