"""Operators on documents, against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import block_codec, language_model, line_chunks, mixing, near_duplicates, packing, token_files, toxicity
from basketlens.llm.tokens import WordCachedEncoder, tokenizer_path
from basketlens.operators.common import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, marks string"


def some_words(seed: int, count: int) -> list[str]:
    """Words made up for the tests."""
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(count)]


def table(spark, texts: dict, source: str | None = "a"):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", source, len(t or ""), "x") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    base = some_words(1, 400)
    near = base[:200] + ["changed"] + base[201:]
    return table(spark, {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "One  TWO", 6: " ".join(base), 7: " ".join(near),
                         8: " ".join(base), 9: " ".join(some_words(2, 30_000)), 10: "é ǘ <|endoftext|>  x"})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    own = WordCachedEncoder(tokenizer_path(name))
    texts = ["", "a", " a  b\n\nc ", "It's we'll O'S", "é ́x İ ΑΣ ΑΣ.", "the&&& 12a3 ½x", "<|endoftext|> x", "a<|endoftext|>b <|startoftext|>", "日本 語，a b",
             "İ. Melih İ, İİ' x İ", "a\tb c\0d", " ".join(some_words(3, 500))]
    found = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
    assert own.encode([*texts, None]) == [np.array(x.ids, "<u4").tobytes() for x in found] + [b""]


def test_block_files_round_trip():
    ids = np.random.default_rng(0).integers(0, 200, 1_000).astype(np.uint32)
    ids[::97] = 4_294_967_295  # outliers
    for size in (0, 1, 128, 1_000):
        docs, counts, back = block_codec.decode_file(block_codec.encode_file(np.array([5]), np.array([size]), ids[:size]))
        assert docs.tolist() == [5] and counts.tolist() == [size] and (back == ids[:size]).all()


def test_token_files_hold_every_document_in_order(spark, odd):
    path, folder = tokenizer_path("byte_bpe_50k.json"), run_folder(spark, "test-ids")
    files = token_files.write_token_files(odd, folder, path, 2)
    start, plain = 0, Tokenizer.from_file(path)
    for row, got in zip(odd.orderBy("doc_id").collect(),
                        token_files.read_token_digests(spark, folder, files).orderBy("doc_id").collect(), strict=True):
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(odd.limit(0), run_folder(spark, "test-ids"), path, 2)
    assert token_files.read_token_digests(spark, folder, empty).count() == 0


def test_near_duplicates_of_odd_texts(spark, odd):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(odd, 3, 85).collect()}
    assert {k: r.component_id for k, r in got.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10}
    assert [got[k].n_shingles for k in (1, 2, 3, 4, 6)] == [0, 0, 0, 1, 398]
    assert near_duplicates.without_near_duplicates(odd).count() == 7
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_large_groups_of_near_copies_join(spark):
    base = some_words(4, 120)
    texts = {k: " ".join([*base[:k % 100], f"w{k}", *base[k % 100 + 1:]]) for k in range(700)}
    texts |= {1_000 + k: " ".join(some_words(50 + k, 60)) for k in range(40)}
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()}
    assert all(got[k] == (0 if k < 700 else k) for k in texts)


def test_linked_pairs_inside_a_large_family_are_found(spark):
    form = some_words(5, 120)
    # Any two texts share 83% of their shingles, and those of a pair 93%.
    texts = {k: " ".join([*form, *some_words(10_000 + k // 2, 7), *some_words(20_000 + k, 5)]) for k in range(800)}
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()}
    assert all(got[k] in (k, k - k % 2) for k in texts)
    assert sum(got[k] == k - 1 for k in range(1, 800, 2)) >= 396


def test_copies_that_resemble_only_their_original_join_it(spark):
    original = some_words(6, 300)
    # Seven words of each copy are its own: 87% of shingles shared with the original, 76% with another copy.
    texts = {500: " ".join(original)}
    for k in range(500):
        own = {40 * i + (k + 3 * i) % 37: f"w{k}x{i}" for i in range(7)}
        texts[k] = " ".join(own.get(i, word) for i, word in enumerate(original))
    got = near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.component_id for r in got} == {0}


def lines_left(texts: dict[int, str]) -> dict[int, str]:
    """What stays of each text, by comparing every passage with all before it."""
    seen, left = set(), {}
    for k in sorted(texts):
        lines = texts[k].split("\n")
        worded = [i for i, line in enumerate(lines) if re.search(r"[^\W_]", line)]
        spans = [*zip(worded, worded[1:]), *((i, i) for i in worded if len(lines[i]) >= 250 or len(lines[i].split()) > 50)]
        drop = set()
        for i, j in spans:
            passage = (lines[i],) if i == j else (lines[i], lines[j])
            if passage in seen:
                drop |= set(range(i, j + 1))
            seen.add(passage)
        left[k] = "\n".join(line for i, line in enumerate(lines) if i not in drop)
    return left


def test_repeated_passages_go_and_the_first_stays(spark):
    draw = np.random.default_rng(4)
    passages = [[" ".join(some_words(50 * n + i, 5)) for i in range(n)] for n in (2, 3, 5, 8, 40)]
    passages += [["a b " * 26], ["", "---", ""], ["x" * 260]]  # by themselves: 52 short words, no words, one long word
    texts = {}
    for k in range(1, 121):
        own = [" ".join(some_words(1_000 * k + i, 4)) for i in range(12)]
        for at in draw.integers(0, 12, 2):
            own[at:at] = passages[draw.integers(len(passages))]
        texts[k] = "\n".join(own)
    texts |= {200: texts[7], 201: "same\nsame\nsame", 202: "", 203: "one line", 204: "one line", 205: "\n\n", 206: "\n\n"}
    docs = table(spark, texts | {300: None}).withColumnsRenamed({"marks": "spans", "lang": "doc"})
    got = {r.doc_id: r for r in line_chunks.without_repeated_lines(docs).collect()}
    assert got.pop(300).text is None
    assert {k: r.text for k, r in got.items()} == lines_left(texts)
    assert all(r.n_chars == len(r.text) and (r.spans, r.doc) == ("x", "en") for r in got.values())
    assert got[200].text == "" and got[204].text == "one line"
    assert line_chunks.without_repeated_lines(docs.limit(0)).columns == docs.columns


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    docs = table(spark, {1: "a\nb\nc", 2: "d\na\nb"})
    docs = docs.union(docs).union(table(spark, {2: "e\nf\ng", None: "a\nb"}))
    got = sorted((r.doc_id or 0, r.text) for r in line_chunks.without_repeated_lines(docs).collect())
    assert got == [(0, "a\nb"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d"), (2, "d"), (2, "e\nf\ng")]


def test_lines_with_equal_hashes_and_other_bytes_stay(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_hash", lambda line: F.length(line).cast("long"))
    texts = {1: "aaa\nbbbb\nccccc", 2: "ddd\nbbbb\nccccc"}
    got = {r.doc_id: r.text for r in line_chunks.without_repeated_lines(table(spark, texts)).collect()}
    assert got == {1: texts[1], 2: "ddd"}


def test_mix_comes_near_its_targets(spark, odd):
    docs = table(spark, {k: " ".join(some_words(k, 150)) for k in range(300)}).drop("source") \
        .withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 6)))
    rows = mixing.mix_report(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_report(docs).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken = {}
    for r in rows:
        taken[r.target] = taken.get(r.target, 0) + r["taken"]
    # Five sources weigh 1, 2, 3, 1 and 2 and share 45,000 words.
    assert {round(t): round(n / t) for t, n in taken.items()} == {5_000: 2, 10_000: 2, 15_000: 1}
    assert all(abs(n / t - round(n / t)) < 0.05 for t, n in taken.items())
    whole = {r.text for r in mixing.mix_documents(odd).collect()}
    assert all(text for text in whole) and mixing.mix_report(odd.limit(0)).count() == 0


def test_classifier_finds_insults_and_spares_mentions(spark):
    texts, labels = {}, []
    for k in range(800):
        words = some_words(k, 20)
        toxic = k % 4 == 0
        words[3] = "idiots" if toxic else words[3]
        words[5] = "muslims" if k % 8 == 0 or k % 80 == 1 else words[5]  # a biased sample, made up for the test
        texts[k] = " ".join(words)
        labels.append((k, int(toxic)))
    docs, labels = table(spark, texts | {900: None, 901: ""}), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out")
    assert got.where("predicted <> toxic").count() == 0 and toxicity.toxicity_scores(docs, labels).count() == 802
    pairs = docs.join(labels, "doc_id")
    weight = {}
    for penalty in (0.0, 50.0):
        model = toxicity.fit(pairs, swap_penalty=penalty)
        weight[penalty] = model.weights[np.isin(model.features, toxicity._word_codes("muslims"))].sum()
    assert weight[50.0] < 0.5 * weight[0.0]


def test_classifier_keeps_words_that_tell_nothing_off_the_driver(spark):
    toxic = F.col("id") % 4 == 0
    word = lambda i: F.translate(F.md5(F.concat_ws("-", "id", i)), "0123456789", "ghijklmnop")  # made up for the test
    texts = spark.range(400).select(toxic.cast("int").alias("toxic"), F.concat_ws(
        " ", F.when(toxic, "idiots"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_000)), word), " ")).alias("text"))
    toxicity._word_codes("idiots")  # fills tables that stay in memory
    tracemalloc.start()
    model = toxicity.fit(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.isin(toxicity._word_codes("idiots"), model.features).all() and len(model.features) < 1_000
    assert peak < 5_000_000  # the texts have 1.6 million features, of 8 bytes each


def test_packing_places_every_token_once(spark, odd):
    rows = packing.pack_documents(odd, tokenizer_path("word_bpe_49k.json"), size=512).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 512
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[:-1] == 512).all()
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 512) + 1


def test_swaps_empty_a_bin_that_best_fit_leaves():
    bins = packing.swap_search([[0, 1], [2, 3], [4]], [7, 1, 6, 2, 3], 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(5))


def fewest_bins(sizes: list[int], room: int) -> int:
    """The true optimum: for each subset of pieces, the fewest bins and then the least filled last one."""
    best = [(0, room)]
    for subset in range(1, 1 << len(sizes)):
        options = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                bins, fill = best[subset ^ 1 << i]
                options.append((bins, fill + size) if fill + size <= room else (bins + 1, size))
        best.append(min(options))
    return best[-1][0]


def test_packing_comes_near_the_optimum():
    draw, more = np.random.default_rng(6), 0
    for _ in range(150):
        sizes = draw.integers(1, 60, draw.integers(1, 9)).tolist()
        bins = packing.swap_search(packing.best_fit(sizes, 100), sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes))) and all(sum(sizes[i] for i in b) <= 100 for b in bins)
        more += len(bins) - fewest_bins(sizes, 100)
    assert 0 <= more <= 3


def test_short_documents_fill_their_sequences():
    sizes = np.random.default_rng(7).integers(20, 41, 60_000).tolist()
    assert len(packing.swap_search(packing.best_fit(sizes, 4_096), sizes, 4_096)) == -(-sum(sizes) // 4_096)


def test_language_scores_match_plain_counts(spark, odd):
    texts = {k: " ".join(np.random.default_rng(k).choice(["red fox", "blue sea", "old tree"], 30)) for k in range(200)}
    docs = table(spark, texts).union(odd.withColumn("doc_id", F.col("doc_id") + 1_000))
    rows = docs.collect()
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(low)), None] for r in rows}
    counts: dict = {}
    for k, own in tokens.items():
        for word in own if zlib.crc32(str(k).encode()) % 5 != 1 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.language_scores(docs).collect()}
    for k, own in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert got[k].base_score == pytest.approx(base) and got[k].n_known == sum(w in counts for w in own)
    assert all(got[k].score > got[k].base_score for k in range(200) if got[k].held_out)


def test_model_probabilities_sum_to_one():
    found = language_model.train(np.random.default_rng(0).integers(0, 50, (6, 7)).astype(float))
    assert np.allclose((10.0 ** found).sum(1), 1, atol=1e-4)
