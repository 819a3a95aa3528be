"""Whitening, the prefix trie and exact search against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketlens.llm.conversation_trie import NodeTable, prefix_trie
from basketlens.llm.exact_search import largest_products
from basketlens.llm.grid_vectors import grid_vectors
from basketlens.llm.whitening import whitened

EMBEDDINGS = "vec_id long, embedding array<float>, x string, rank int"


def embeddings(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, v, "x", 1) for k, v in rows], EMBEDDINGS)


ODD = [(9001, None), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, []), (9005, [1.0]), (9006, [float("inf")] * 24),
       (9007, [1e30] * 24)]


def test_grid_rounds_down_and_leaves_odd_vectors_out(spark):
    rows = [(1, [0.26, -0.26]), (2, [0.0, 1.0]), (4, [0.5, -0.5]), (3, [1.0]), *ODD]
    assert {r.vec_id: r.x for r in grid_vectors(embeddings(spark, rows), 4).where("vec_id < 9").collect()} == \
        {1: [1, -2], 2: [0, 4], 4: [2, -2]}


@pytest.mark.parametrize("rank", [24, 5])
def test_whitening_matches_eigenvectors_of_distinct_vectors(spark, rank):
    draw = np.random.default_rng(2)
    data = np.round(draw.normal(size=(400, rank)) * 2.0 ** -np.arange(rank)[None, :].clip(0, 6) * 40) @ np.eye(rank, 24)
    rows = [(k, (v / 64).tolist()) for k, v in enumerate(data)] + [(1000 + k, (data[7] / 64).tolist()) for k in range(300)]
    got = whitened(grid_vectors(embeddings(spark, rows + ODD), 64), 8).toPandas()
    fit = np.unique(data, axis=0)
    gaps = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(gaps.T @ gaps / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    own = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    real = min(8, rank)
    expected = np.vstack([data, np.tile(data[7], (300, 1))]) - fit.mean(0)
    expected = expected @ vectors[:, :real] / np.sqrt(values[:real])
    assert np.allclose(np.abs(own[:, :real]), np.abs(expected), atol=1e-8) and np.isnan(own[:, real:]).all()
    assert (np.sign(own[:, :real] * expected).sum(0).__abs__() > 690).all()
    assert (got.n == len(fit)).all() and got.identity_error.max() < 1e-10
    shares = got.drop_duplicates("component").sort_values("component").explained
    assert np.allclose(shares, values[:8] / values.sum(), atol=1e-12)
    exact = ((len(fit) * data[3] - fit.sum(0)) ** 2).sum()
    assert got[got.vec_id == 3].deviation.iloc[0] == int(exact)


def test_whitening_without_rows_or_variance(spark):
    assert whitened(grid_vectors(embeddings(spark, ODD[:1]), 64)).count() == 0
    same = whitened(grid_vectors(embeddings(spark, [(1, [1.0, 2.0]), (None, [1.0, 2.0])]), 64)).collect()
    assert len(same) == 4 and all(r[2:] == (1, 0, None, None, None) for r in same)


def nearest_by_product(rows: dict[int, list[int]], asked, count: int = 5):
    out = []
    for query in filter(asked, rows):
        scores = sorted((-int(np.dot(rows[query], v)), k) for k, v in rows.items() if k != query)[:count]
        out += [(query, n, k, -score) for n, (score, k) in enumerate(scores, 1)]
    return sorted(out)


def test_search_is_exact_with_ties_copies_and_long_vectors(spark):
    draw = np.random.default_rng(4)
    rows = {k: v.tolist() for k, v in enumerate(draw.integers(-40, 40, (700, 6)))}
    rows |= {700 + k: rows[20] for k in range(200)}        # copies of a query
    rows |= {900 + k: rows[33] for k in range(60)}         # copies of a likely result
    rows |= {0: [0] * 6, 40: [0, 0, 1, 0, 0, 0], 961: [4000, -3000, 0, 0, 0, 0]}  # ties throughout, one far out
    table = spark.createDataFrame([(k, v) for k, v in rows.items()] + [(None, [1] * 6)], "vec_id long, x array<long>")
    got = largest_products(table, "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, got)) == nearest_by_product(rows, lambda k: k % 20 == 0)


def test_search_with_few_or_no_rows(spark):
    table = spark.createDataFrame([(1, [1, 0]), (2, [0, 3]), (3, [2, 2])], "vec_id long, x array<long>")
    assert sorted(map(tuple, largest_products(table, "vec_id = 1").collect())) == [(1, 1, 3, 2), (1, 2, 2, 0)]
    assert largest_products(table, "vec_id = 9").collect() == [] == largest_products(table.limit(0), "true").collect()


@given(st.sets(st.tuples(st.integers(0, 9), st.integers(0, 1 << 63)), max_size=200))
def test_node_table_gives_each_digest_its_own_slot(digests):
    high, low = (np.array([d[k] for d in digests], np.uint64) for k in (0, 1))
    table = NodeTable(high, low)
    assert sorted(table.slots(high, low)) == list(range(len(digests)))
    assert (table.slots(high + np.uint64(10), low) == -1).all()


def trie(conversations: dict[int, list[tuple[str, str]]]):
    """Every node's row, from all beginnings of all conversations."""
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(conv)
    for node in members:
        for k in range(len(node) + 1):
            below[node[:k]].append(node)
    rows = []
    for node, own in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = [x for x in below[node] if len(below[x]) == 1]
        saved = sum((len(members[x]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", x[-1][1])) for x in below[node] if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("segment, shard", [(4_096, 50_000), (3, 40)])
def test_trie_matches_all_beginnings(spark, segment, shard):
    # Turns made up for the test: few different ones, so that beginnings are shared.
    draw = np.random.default_rng(5)
    said = [("user", "a b"), ("user", "a b"), ("assistant", ""), ("", "one\ttwo three")]
    conversations = {int(c): [said[k] for k in draw.integers(0, 4, draw.integers(0, 12))] for c in draw.permutation(80) - 5}
    conversations |= {200 + c: [("user", "same")] * 7 for c in range(40)} | {300: [], 301: [("user", "a b")] * 30}
    rows = [(c, n or None, r or None, t or None, 0) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(table.repartition(5), every, segment, shard).collect()
    assert sorted(map(tuple, got), key=repr) == trie(conversations)


def test_trie_orders_equal_turns_by_role_and_text_and_may_be_empty(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = [(1, None, "b", "x"), (1, 0, "b", "y"), (1, 0, "a", "z"), (1, 0, "a", "z")]
    two = [(2, 1, "b", "x"), (2, 2, "a", "z"), (2, 3, "a", "z"), (2, 4, "b", "y")]
    assert prefix_trie(spark.createDataFrame(one + two, schema)).where("n_convs = 2").count() == 5
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
