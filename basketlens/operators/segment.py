"""Customer segmentation: z-scores, k-means model selection, silhouette, naming.

* ``standardise`` computes population mean and standard deviation in one
  aggregate and applies them as literals (a constant feature scores 0).
* ``fit_kmeans`` runs k-means from several starts for each candidate k and keeps
  the fit with the lowest within-cluster squared distance.  All fits share each
  pass over the customers; tasks return sums per cluster.
* ``silhouettes`` computes the exact mean Euclidean silhouette for several
  labelings at once.  Customers with identical feature vectors are merged
  into weighted points first and dealt to blocks.  Each task compares two
  blocks once, for both sides, and returns distance sums per point and cluster
  rather than pairs.  Memory per task stays bounded by the block and chunk
  sizes.  Where two features are whole numbers, most points lie on a grid, and
  the distances from all places of a grid to all others are summed at once, as
  a convolution.  Points beside the grid, or all where a grid saves no work,
  are compared one by one, which is quadratic in their number.
* ``name_segments`` ranks clusters by mean annual value and maps them to
  names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from basketlens.functions.labels import SEGMENT_NAMES
from basketlens.functions.numeric import half_even_decimal
from basketlens.operators.common import stored

# Customers that a k-means task compares with the centres at a time.
POINTS_AT_ONCE = 4096
# Squared distances below this are computed again from the differences, which lose no digits.
CLOSE = 1e-4
# What comparing two points costs, in multiplications within a matrix product.
PAIR_WORK = 100
# Bytes that the sums of one block of grids may take.
GRID_BYTES = 64 << 20
# Shares of the points that may lie below, and above, the range of a grid.
TRIMMED = [0.0, 0.001, 0.01, 0.05]

FEATURES = ["age", "purchase_amount", "previous_purchases", "purchases_per_year",
            "est_annual_value"]


def standardise(ready: DataFrame, features=FEATURES, id_col: str = "customer_id") -> DataFrame:
    """``z_<feature>`` per customer; rows with a null feature are left out.

    The column of a whole-number feature has the distance between neighbouring
    numbers in its metadata, as ``step``.
    """
    rows = ready.select(id_col, *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    out = []
    for c in features:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            whole = isinstance(ready.schema[c].dataType, IntegralType)
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}", metadata={"step": 1 / sd} if whole else {}))
    return rows.select(id_col, *out)


@dataclass(frozen=True)
class Clusters:
    """The centres of one k-means fit, over the columns ``features``."""

    centres: np.ndarray
    features: tuple[str, ...]

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature vectors and random bits of many customers in one value each."""
    for batch in batches:
        for at in range(0, batch.num_rows, POINTS_AT_ONCE):
            part = batch.slice(at, POINTS_AT_ONCE)
            points = np.column_stack([c.to_numpy(zero_copy_only=False) for c in part.columns[1:]])
            yield pa.RecordBatch.from_arrays([pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                                              pa.array([points.tobytes()], pa.binary())], ["bits", "points"])


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for bits, points in zip(batch["bits"], batch["points"], strict=True):
            yield np.frombuffer(bits.as_py(), np.uint64), np.asfortranarray(np.frombuffer(points.as_py()).reshape(-1, width))


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, a row per centre: long rows are quicker to compute than many short ones."""
    return sum((points[:, i] - centres[:, i, None]) ** 2 for i in range(points.shape[1]))


def _uniform(bits: np.ndarray, salt: int) -> np.ndarray:
    """Random numbers between 0 and 1, the same for the same customer and salt."""
    x = (bits ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(29))) >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54


def _first_centres(packed: DataFrame, width: int, most: int, starts: int, seed: int) -> list[np.ndarray]:
    """For every start up to ``most`` centres, each drawn by squared distance from those before it."""
    chosen = [np.zeros((0, width)) for _ in range(starts)]
    for place in range(most):
        salts = np.random.default_rng([seed, place]).integers(1, 1 << 63, starts).tolist()

        def draw(batches, chosen=chosen, salts=salts):
            for bits, points in _unpacked(batches, width):
                keys, drawn = [], []
                for centres, salt in zip(chosen, salts, strict=True):
                    weight = _squared(points, centres).min(0) if len(centres) else np.ones(len(points))
                    key = np.full(len(points), np.inf)
                    np.divide(-np.log(_uniform(bits, salt)), weight, out=key, where=weight > 0)
                    keys.append(key.min())
                    drawn.append(points[key.argmin()].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(range(len(chosen)), pa.int32()), pa.array(keys), pa.array(drawn)],
                                                 ["start", "key", "point"])
        found = (packed.mapInArrow(draw, "start int, key double, point array<double>")
                 .where(F.col("key") < float("inf")).groupBy("start").agg(F.min_by("point", "key").alias("point")).collect())
        chosen = list(chosen)
        for row in found:
            chosen[row["start"]] = np.vstack([chosen[row["start"]], row["point"]])
    return chosen


def _cluster_sums(packed: DataFrame, width: int, fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per fit and cluster: members, their squared distance to the centre, and the sum of each feature."""
    def run(batches):
        totals = {fit: np.zeros((len(centres), width + 2)) for fit, centres in fits.items()}
        for _, points in _unpacked(batches, width):
            values = np.column_stack((np.ones(len(points)), np.zeros(len(points)), points))
            for fit, centres in fits.items():
                away = _squared(points, centres)
                nearest = away.argmin(0)
                values[:, 1] = away.min(0)
                totals[fit] += (nearest == np.arange(len(centres))[:, None]).astype(float) @ values
        rows = [(fit, cluster, *sums) for fit, total in totals.items() for cluster, sums in enumerate(total.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["fit", "cluster", *names])
    names = [f"s{i}" for i in range(width + 2)]
    # One row per task, fit and cluster: adding these up here takes less time than a shuffle.
    sums = packed.mapInArrow(run, "fit long, cluster long, " + ", ".join(f"{n} double" for n in names)).collect()
    out = {fit: np.zeros((len(centres), width + 2)) for fit, centres in fits.items()}
    for row in sums:
        out[row["fit"]][row["cluster"]] += row[2:]
    return out


def fit_kmeans(z: DataFrame, ks=range(2, 7), starts: int = 10, seed: int = 42,
               max_iter: int = 300, tol: float = 1e-4) -> dict:
    """Best-of-``starts`` k-means model per k (lowest training cost).

    Every start draws centres for the largest k, and each smaller k begins
    with the first of them.  One pass over the customers moves the centres of
    all fits; a fit is done when none of its centres moves by more than ``tol``.
    """
    ks, zcols = list(ks), [c for c in z.columns if c.startswith("z_")]
    data = stored(z.select("customer_id", *zcols), "segment-features")
    slots = z.sparkSession.sparkContext.defaultParallelism
    packed = data.select(F.xxhash64("customer_id").alias("bits"), *zcols).repartition(slots) \
        .mapInArrow(_packed, "bits binary, points binary").persist(StorageLevel.MEMORY_AND_DISK)
    first = _first_centres(packed, len(zcols), max(ks), starts, seed)
    fits = [(k, centres[:k]) for k in ks for centres in first if len(centres)]
    moving = {i: centres for i, (_, centres) in enumerate(fits)}
    best: dict = {}
    for step in range(max_iter + 1):
        if not moving:
            break
        for i, total in _cluster_sums(packed, len(zcols), moving).items():
            centres, members = moving[i], total[:, :1]
            moved = np.where(members > 0, total[:, 2:] / np.maximum(members, 1), centres)
            if step < max_iter and ((moved - centres) ** 2).sum(1).max() > tol * tol:
                moving[i] = moved
                continue
            k, cost = fits[i][0], float(total[:, 1].sum())
            if k not in best or (cost, i) < best[k][:2]:
                best[k] = (cost, i, centres)
            del moving[i]
    packed.unpersist()
    return {"data": data, "models": {k: Clusters(c, tuple(zcols)) for k, (_, _, c) in best.items()},
            "costs": {k: cost for k, (cost, _, _) in best.items()}}


def assign(models: dict, data: DataFrame) -> DataFrame:
    """``data`` with a ``label_<k>`` column for every model: the nearest centre's number."""
    labels = []
    for k, model in sorted(models.items()):
        away = [F.struct(sum(((F.col(c) - F.lit(float(x))) * (F.col(c) - F.lit(float(x)))
                              for c, x in zip(model.features, centre, strict=True)), F.lit(0.0)).alias("d"),
                         F.lit(i).alias("i")) for i, centre in enumerate(model.clusterCenters())]
        labels.append(F.array_min(F.array(*away))["i"].alias(f"label_{k}"))
    return data.select("*", *labels)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and of ``b``."""
    squared = np.column_stack(((a * a).sum(1), np.ones(len(a)), -2 * a)) @ np.vstack((np.ones(len(b)), (b * b).sum(1), b.T))
    i, j = np.nonzero(squared < CLOSE)
    squared[i, j] = ((a[i] - b[j]) ** 2).sum(1)
    return np.sqrt(squared, out=squared)


@dataclass(frozen=True)
class Grid:
    """Places at equal steps along two features; points that also differ in ``others`` lie on grids of their own."""

    axes: tuple[str, str]
    others: tuple[str, ...]
    steps: tuple[float, float]
    low: tuple[float, float]
    shape: tuple[int, int]
    blocks: int

    def place(self, axis: int) -> F.Column:
        return F.round((F.col(self.axes[axis]) - F.lit(self.low[axis])) / F.lit(self.steps[axis])).cast("long")

    def holds(self) -> F.Column:
        return self.place(0).between(0, self.shape[0] - 1) & self.place(1).between(0, self.shape[1] - 1)


def _best_grid(distinct: DataFrame, count: int, features: list[str], steps: dict[str, float], clusters: int) -> Grid | None:
    """The grid that saves most work, or None where comparing all points one by one is less."""
    if len(steps) < 2 or len(features) < 3:
        return None
    pairs = [(pair, tuple(c for c in features if c not in pair)) for pair in combinations(steps, 2)]
    found = distinct.agg(*[F.percentile_approx(c, TRIMMED + [1 - t for t in TRIMMED]).alias(c) for c in steps],
                         *[F.approx_count_distinct(F.struct(*others)).alias(f"n{i}") for i, (_, others) in enumerate(pairs)]).first()
    best, least = None, PAIR_WORK * count * count / 2
    for i, (axes, others) in enumerate(pairs):
        for at, trimmed in enumerate(TRIMMED if count else []):
            low = tuple(found[c][at] for c in axes)
            shape = tuple(round((found[c][at + len(TRIMMED)] - x) / steps[c]) + 1 for c, x in zip(axes, low, strict=True))
            grids, places = found[f"n{i}"], 4 * shape[0] * (shape[1] + 1)
            together = int(min(GRID_BYTES / (8 * places * max(clusters, 1)), (GRID_BYTES / (4 * places)) ** 0.5))
            work = grids ** 2 * places / 4 * (sum(shape) + 4 * clusters) + PAIR_WORK * 4 * trimmed * count * count
            if together and work < least:
                best, least = Grid(axes, others, tuple(steps[c] for c in axes), low, shape, -(-grids // together)), work
    return best


def _side_by_side(rows: DataFrame, first: int, more: int = 0) -> DataFrame:
    """Rows of every two blocks together, as ``lower`` and ``upper``; the last ``more`` blocks only meet the ``first`` ones."""
    others = F.when(F.col("blk") < first, F.sequence(F.lit(0), F.lit(first + more - 1))).otherwise(F.sequence(F.lit(0), F.lit(first - 1)))
    tasks = min(first * (first + 1) // 2 + first * more, 2000)
    return (rows.withColumn("other", F.explode(others)).withColumn("lower", F.least("blk", "other"))
            .withColumn("upper", F.greatest("blk", "other")).drop("other").repartition(tasks, "lower", "upper"))


def _cosines(frequencies: int, length: int) -> np.ndarray:
    """Turns values at distances 0, 1, ... on both sides into their frequencies on a ring of twice the length."""
    out = np.cos(np.pi / length * (np.outer(np.arange(frequencies), np.arange(length)) % (2 * length)))
    out[:, 1:] *= 2
    return out


def _sums_between_grids(a: tuple[np.ndarray, ...], r: tuple[np.ndarray, ...], grid: Grid) -> tuple[np.ndarray, np.ndarray]:
    """Distance sums per point and cluster, of ``a`` to ``r`` and of ``r`` to ``a``.

    Either side has its points' places on the grid, other features and weight per cluster.
    """
    rows, columns = grid.shape
    ring = (2 * rows, 2 * columns)

    def spectrum(side):
        places, others, weights = side
        kinds, kind = np.unique(others, axis=0, return_inverse=True)
        at = (places[:, 0], places[:, 1], kind.reshape(-1))
        cells = np.zeros((rows, columns, len(kinds), weights.shape[1]))
        np.add.at(cells, at, weights)
        return kinds, at, np.ascontiguousarray(np.fft.rfft2(cells, s=ring, axes=(0, 1)))
    (kinds_a, at_a, freq_a), (kinds_r, at_r, freq_r) = spectrum(a), spectrum(r)
    apart = ((kinds_a[:, None] - kinds_r[None]) ** 2).sum(2).reshape(-1)
    down, along = [(np.arange(n) * step) ** 2 for n, step in zip(grid.shape, grid.steps, strict=True)]
    distances = np.sqrt(down[:, None, None] + along[:, None] + apart)
    distances = (_cosines(2 * rows, rows) @ distances.reshape(rows, -1)).reshape(2 * rows, columns, -1)
    distances = (_cosines(columns + 1, columns) @ distances).reshape(2 * rows, columns + 1, len(kinds_a), len(kinds_r))

    def sums(kernel, freq, at):
        return np.maximum(np.fft.irfft2((kernel @ freq.view(float)).view(complex), s=ring, axes=(0, 1))[at], 0)
    return sums(distances, freq_r, at_a), sums(distances.swapaxes(2, 3), freq_a, at_r)


def silhouettes(points: DataFrame, feature_cols, label_cols, block_rows: int = 32_000,
                ref_chunk: int = 512) -> DataFrame:
    """Exact mean Euclidean silhouette of each labeling in ``label_cols``.

    ``points`` holds one row per customer with the features and integer
    labels.  Returns one row per labeling: label, customers, clusters,
    silhouette (null with fewer than two clusters).

    Distinct points are dealt to blocks of at most about ``block_rows``.  A task
    holds two blocks and sums the distances between them per cluster, so its
    memory does not grow with the number of points.  Features whose metadata
    has a ``step``, as ``standardise`` gives it, can span a grid.
    """
    feature_cols, label_cols = list(feature_cols), list(label_cols)
    steps = {c: points.schema[c].metadata["step"] for c in feature_cols if "step" in points.schema[c].metadata}
    distinct = (points.groupBy(*feature_cols, *label_cols).agg(F.count(F.lit(1)).alias("w"))
                .withColumn("pid", F.monotonically_increasing_id()))
    distinct = stored(distinct, "silhouette-points")
    count = distinct.count()
    sizes = [{r[0]: float(r[1]) for r in distinct.groupBy(c).agg(F.sum("w")).orderBy(c).collect()} for c in label_cols]
    places = [(li, cl) for li, size in enumerate(sizes) for cl in size]
    names = [f"d{i}" for i in range(len(places))]
    grid = _best_grid(distinct, count, feature_cols, steps, len(places))
    held = distinct.where(grid.holds()).count() if grid else 0

    def weights(rows: pd.DataFrame) -> np.ndarray:
        labels = [rows[c].to_numpy() for c in label_cols]
        return np.column_stack([(labels[li] == cl) * rows["w"].to_numpy(dtype=float) for li, cl in places])

    def sums_of(compare):
        """A task's function: ``compare`` gives the sums of both blocks."""
        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            lower, upper = pdf["lower"].iloc[0], pdf["upper"].iloc[0]
            a = pdf[pdf["blk"] == lower]
            r = a if lower == upper else pdf[pdf["blk"] == upper]
            of_a, of_r = compare(a, r)
            out = pd.DataFrame(of_a, columns=names).assign(pid=a["pid"].to_numpy())
            if lower != upper:
                out = pd.concat([out, pd.DataFrame(of_r, columns=names).assign(pid=r["pid"].to_numpy())])
            return out[["pid", *names]]
        return run

    def one_by_one(a: pd.DataFrame, r: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        (xa, wa), (xr, wr) = [(rows[feature_cols].to_numpy(dtype=float), weights(rows)) for rows in (a, r)]
        of_a, of_r = np.zeros(wa.shape), np.zeros(wr.shape)
        for i in range(0, len(xa), ref_chunk):
            for j in range(0, len(xr), ref_chunk):
                d = _distances(xa[i:i + ref_chunk], xr[j:j + ref_chunk])
                of_a[i:i + ref_chunk] += d @ wr[j:j + ref_chunk]
                if a is not r:
                    of_r[j:j + ref_chunk] += d.T @ wa[i:i + ref_chunk]
        return of_a, of_r

    def by_grid(a: pd.DataFrame, r: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return _sums_between_grids(*[(rows[["row", "column"]].to_numpy(), rows[list(grid.others)].to_numpy(dtype=float), weights(rows))
                                     for rows in (a, r)], grid)

    schema, parts = ", ".join(["pid long", *[f"{n} double" for n in names]]), []
    if held:
        dealt = distinct.where(grid.holds()).withColumns({
            "row": grid.place(0), "column": grid.place(1), "blk": F.pmod(F.xxhash64(*grid.others), F.lit(grid.blocks)).cast("int")})
        parts.append(_side_by_side(dealt, grid.blocks).groupBy("lower", "upper").applyInPandas(sums_of(by_grid), schema))
    if held < count or not count:
        # Enough pairs of blocks to keep a cluster busy, also where few blocks would do.
        loose, number = count - held, F.xxhash64("pid")
        blocks, more = max(1, -(-loose // block_rows), min(24, loose // 1000)), -(-held // block_rows)
        block = F.pmod(number, F.lit(blocks))
        if held:
            block = F.when(grid.holds(), blocks + F.pmod(number, F.lit(more))).otherwise(block)
        dealt = _side_by_side(distinct.withColumn("blk", block.cast("int")), blocks, more)
        parts.append(dealt.groupBy("lower", "upper").applyInPandas(sums_of(one_by_one), schema))
    sums = reduce(DataFrame.unionByName, parts).groupBy("pid").agg(*[F.sum(n).alias(n) for n in names])
    scored = distinct.join(sums, "pid")
    rows = []
    for li, label in enumerate(label_cols):
        # Own cluster: the point's own copies sit at distance 0, so the mean over the
        # other members divides by (size - 1).
        clusters = [(cl, size, F.col(names[places.index((li, cl))])) for cl, size in sizes[li].items()]
        own, a, means = F.lit(None).cast("double"), F.lit(None).cast("double"), [F.lit(None).cast("double")]
        for cl, size, total in clusters:
            inside = F.col(label) == F.lit(cl)
            own = F.when(inside, F.lit(size)).otherwise(own)
            a = F.when(inside, F.try_divide(total, F.lit(size - 1))).otherwise(a)
            means.append(F.when(~inside, total / F.lit(size)))
        b = F.array_min(F.array(*means))
        s = F.when(own <= 1, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
        mean = F.sum(s * F.col("w")) / F.sum("w")
        rows.append(F.struct(F.lit(label).alias("label"), F.sum("w").cast("bigint").alias("customers"),
                             F.lit(len(clusters) or None).cast("int").alias("clusters"),
                             (mean if len(clusters) > 1 else F.lit(None).cast("double")).alias("silhouette")))
    return scored.agg(F.array(*rows).alias("_rows")).select(F.explode("_rows").alias("_r")).select("_r.*")


def name_segments(ready: DataFrame, cluster_col: str, value_col: str = "est_annual_value",
                  names=SEGMENT_NAMES) -> DataFrame:
    """Per cluster: rank by mean value (2 dp, half even) descending and a name."""
    per = ready.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("customers"),
        half_even_decimal(F.avg(F.col(value_col).cast("double")), 18, 2).alias("avg_annual_value"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("avg_annual_value"),
                                              F.asc(cluster_col)))
    name_arr = F.array(*[F.lit(n) for n in names])
    return (per.withColumn("value_rank", rank.cast("int"))
            .withColumn("segment", F.try_element_at(name_arr, F.col("value_rank"))))
