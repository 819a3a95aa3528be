import random

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators import segment
from basketlens.operators.segment import assign, fit_kmeans, name_segments, silhouettes, standardise


def brute_silhouette(x, labels):
    """Mean silhouette from the full distance matrix (singleton clusters score 0)."""
    x = np.asarray(x, dtype=float)
    labels = np.asarray(labels)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(scores))


def test_silhouette_matches_distance_matrix(spark):
    rnd = random.Random(3)
    pts = []
    for cid, (cx, cy) in enumerate([(0, 0), (5, 5), (0, 6)]):
        for _ in range(25):
            pts.append((round(cx + rnd.gauss(0, 1), 1), round(cy + rnd.gauss(0, 1), 1), cid))
    pts += pts[:7]                      # repeated points, as repeated customers would give
    pts.append((20.0, 20.0, 3))         # a singleton cluster
    rows = [(i, x, y, c, c % 2) for i, (x, y, c) in enumerate(pts)]
    df = spark.createDataFrame(rows, "customer_id long, fx double, fy double, l1 int, l2 int")
    got = {r["label"]: r for r in silhouettes(df, ["fx", "fy"], ["l1", "l2"],
                                              block_rows=13, ref_chunk=17).collect()}
    xy = [(x, y) for _, x, y, _, _ in rows]
    assert got["l1"]["customers"] == len(rows)
    assert got["l1"]["clusters"] == 4
    assert abs(got["l1"]["silhouette"] - brute_silhouette(xy, [r[3] for r in rows])) < 1e-9
    assert abs(got["l2"]["silhouette"] - brute_silhouette(xy, [r[4] for r in rows])) < 1e-9


def test_silhouette_of_one_cluster_is_null(spark):
    df = spark.createDataFrame([(i, float(i), 0) for i in range(5)], "customer_id long, f double, l int")
    row = silhouettes(df, ["f"], ["l"]).collect()[0]
    assert row["clusters"] == 1 and row["silhouette"] is None


def test_standardise_uses_population_moments(spark):
    rows = [(1, 10.0, 3.0), (2, 20.0, 3.0), (3, 40.0, 3.0), (4, None, 3.0)]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double")
    got = {r["customer_id"]: r for r in standardise(df, ["a", "b"]).collect()}
    assert set(got) == {1, 2, 3}                    # a row with a null feature is left out
    vals = np.array([10.0, 20.0, 40.0])
    z = (vals - vals.mean()) / vals.std()
    for cid, expect in zip([1, 2, 3], z):
        assert abs(got[cid]["z_a"] - expect) < 1e-12
        assert got[cid]["z_b"] == 0.0               # a constant feature scores 0


def test_kmeans_assigns_each_point_to_its_nearest_centre(spark):
    rnd = random.Random(8)
    rows = []
    for cx, cy in [(0, 0), (4, 0), (0, 4)]:
        rows += [(len(rows) + i, cx + rnd.gauss(0, 0.7), cy + rnd.gauss(0, 0.7)) for i in range(40)]
    z = spark.createDataFrame(rows, "customer_id long, z_x double, z_y double")
    fitted = fit_kmeans(z, ks=[2, 3], starts=3, max_iter=50)
    assert set(fitted["models"]) == {2, 3}
    assert fitted["costs"][3] < fitted["costs"][2]
    labelled = assign(fitted["models"], fitted["data"]).collect()
    pts = {cid: (x, y) for cid, x, y in rows}
    for k in (2, 3):
        centres = np.array(fitted["models"][k].clusterCenters())
        for r in labelled:
            d = ((centres - np.array(pts[r["customer_id"]])) ** 2).sum(axis=1)
            assert d[r[f"label_{k}"]] <= d.min() + 1e-12


def test_segments_are_named_by_mean_value(spark):
    rows = [(1, 0, 100.0), (2, 0, 300.0), (3, 1, 900.0), (4, 2, 50.0), (5, 2, None), (6, 3, 10.0)]
    df = spark.createDataFrame(rows, "customer_id long, cluster int, est_annual_value double")
    got = {r["cluster"]: r for r in name_segments(df, "cluster").collect()}
    assert [got[c]["value_rank"] for c in (1, 0, 2, 3)] == [1, 2, 3, 4]
    assert got[1]["segment"] == "High-value regulars"
    assert got[0]["segment"] == "Steady mid-tier"
    assert float(got[2]["avg_annual_value"]) == 50.0   # nulls do not count toward the mean
    assert got[2]["customers"] == 2


def test_all_kmeans_fits_share_their_passes(spark):
    rnd = random.Random(5)
    z = spark.createDataFrame([(i, rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(60)], "customer_id long, z_x double, z_y double")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    fitted = fit_kmeans(z, ks=range(2, 7), starts=10, max_iter=2)
    assert sorted(fitted["models"]) == [2, 3, 4, 5, 6]
    assert len(tracker.getJobIdsForGroup()) - before < 50      # fewer jobs than fits


def test_silhouette_keeps_its_digits_far_from_the_origin(spark):
    rnd = random.Random(6)
    rows = [(i, 1e3 + rnd.gauss(0, 1), rnd.gauss(0, 1e-3), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id long, fx double, fy double, l int")
    got = silhouettes(df, ["fx", "fy"], ["l"], block_rows=40)
    assert abs(got.first()["silhouette"] - brute_silhouette([r[1:3] for r in rows], [r[3] for r in rows])) < 1e-7


def test_silhouette_sums_whole_numbers_by_grid(spark, monkeypatch):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(18, 30), rnd.randint(1, 12), rnd.choice([1.5, 2.25, 7.0]), i % 3) for i in range(900)]
    rows += [(1000 + i, 25, 50_000 + 9_000 * i, 2.25, i % 2) for i in range(4)]       # far beside the grid
    z = standardise(spark.createDataFrame(rows, "customer_id long, a int, b int, c double, l int"), ["a", "b", "c"])
    labelled = z.join(spark.createDataFrame([(r[0], r[4], r[0] % 2) for r in rows], "customer_id long, l int, m int"), "customer_id")
    alone, points = [], labelled.collect()
    compare = segment._side_by_side
    monkeypatch.setattr(segment, "PAIR_WORK", 1e4)      # a grid pays for few points too
    monkeypatch.setattr(segment, "_side_by_side", lambda df, *blocks: alone.append("row" not in df.columns) or compare(df, *blocks))
    got = {r["label"]: r["silhouette"] for r in silhouettes(labelled, ["z_a", "z_b", "z_c"], ["l", "m"], block_rows=300).collect()}
    assert alone == [False, True]
    for label in ("l", "m"):
        assert abs(got[label] - brute_silhouette([(p["z_a"], p["z_b"], p["z_c"]) for p in points], [p[label] for p in points])) < 1e-9
