"""Whitened embeddings: principal components found by Chebyshev-filtered subspace iteration.

The covariance is never formed. A pass over the data gives its product with a narrow block
of directions: every task centres its vectors, multiplies them by the block and by their own
transpose, and Spark adds up the products. A round filters the block with a Chebyshev
polynomial of the covariance, one pass a degree, which damps the spectrum below the block's
smallest Ritz value. A QR factorisation and a Rayleigh-Ritz step then give the block's best
eigenvectors. Rounds end once every wanted pair is certified: its residual, which bounds the
eigenvalue's error, is at rounding level and no longer falls.

The driver holds a few matrices of one row per dimension and one column per direction.

Defined cases: each distinct vector counts once towards the mean and the covariance, however
many rows share it, and every row is whitened. Rows that ``grid_vectors`` leaves out have no
result. A component without variance has null in ``whitened``; without any variance
``explained`` and ``identity_error`` are null too. ``deviation`` is null where it exceeds a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.vectors import as_matrix

#: Directions in the block for each component asked for; the spare ones widen the damped gap.
BLOCK_FACTOR = 3
#: Greatest ratio of amplifications within the block, and greatest degree of a filter.
AMPLIFICATION, DEGREE = 1e8, 16
#: Residual, relative to the largest eigenvalue, below which a pair may count as certified.
TOLERANCE = 1e-12
#: Bytes of vectors packed into one row.
PACKED_BYTES = 4_000_000


class Centre(NamedTuple):
    """Exact mean of ``count`` integer vectors: ``whole + rest / count`` in each dimension."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole).astype(float) - self.rest / self.count

    def exact_deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(count * x - sum)`` squared, or null where a long can't hold it."""
        near = (self.deviations(x) * self.count) ** 2
        fits = near.sum(1) < 2.0 ** 62
        gaps = np.where(fits[:, None], (x - self.whole) * self.count - self.rest, 0)
        return [int(v) if ok else None for v, ok in zip((gaps * gaps).sum(1), fits, strict=True)]


class Components(NamedTuple):
    """Unit eigenvectors (columns) of the covariance with falling eigenvalues."""

    values: np.ndarray
    vectors: np.ndarray
    passes: int


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = as_matrix(batch.column("x")).astype("<i4")
        step = max(1, PACKED_BYTES // (4 * x.shape[1]))
        packs = [x[at:at + step] for at in range(0, len(x), step)]
        yield pa.RecordBatch.from_pydict({"rows": pa.array([len(p) for p in packs], pa.int64()),
                                          "data": pa.array([p.tobytes() for p in packs], pa.binary())})


def _unpack(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for count, data in zip(batch["rows"].to_pylist(), batch["data"], strict=True):
        yield np.frombuffer(data.as_buffer(), "<i4").reshape(count, -1).astype(np.int64)


def _summed(packs: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all packs of vectors, added up in tasks first, then by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in _unpack(batch):
                own = part(x).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"slot": np.arange(len(total), dtype=np.int64), "value": total})

    rows = packs.mapInArrow(run, f"slot long, value {kind}").groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("slot")["value"].to_numpy()


def centre_of(packs: DataFrame) -> Centre | None:
    """The mean of all packed vectors; none if there are no vectors."""
    count = packs.agg(F.sum("rows")).first()[0]
    if not count:
        return None
    sums = _summed(packs, lambda x: x.sum(0), "long")
    return Centre(count, sums // count, sums % count)


def principal_components(packs: DataFrame, centre: Centre, count: int) -> Components:
    """The ``count`` leading eigenvectors of the packed vectors' covariance (all, if there are fewer dimensions)."""
    size = len(centre.whole)
    count = min(count, size)
    passes = 0

    def times(block: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            gaps = centre.deviations(x)
            return gaps.T @ (gaps @ block)
        return _summed(packs, part).reshape(block.shape) / centre.count

    block = np.linalg.qr(np.random.default_rng(11).normal(size=(size, min(size, BLOCK_FACTOR * count))))[0]
    last = np.inf
    while True:
        image = times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image[:, :count] - block[:, :count] * values[:count], axis=0).max()
        top = max(values[0], 0.0)
        if residual <= TOLERANCE * top and residual > last / 4 or residual == 0:
            return Components(np.maximum(values[:count], 0), block[:, :count], passes)
        last = residual
        # Chebyshev recurrence on [0, edge]: what lies above the edge grows, all else stays at most 1.
        edge = max(values[-1], 1e-15 * top)
        growth = np.arccosh(max(2 * top / edge - 1, 1 + 1e-9))
        before, block = block, image * (2 / edge) - block
        for _ in range(int(np.clip(np.log(AMPLIFICATION) / growth, 1, DEGREE)) - 1):
            before, block = block, times(block) * (4 / edge) - 2 * block - before
        block = np.linalg.qr(block)[0]


def whitened(rows: DataFrame, count: int = 16) -> DataFrame:
    """Project every row of ``rows`` (vec_id, x) on up to ``count`` components, each scaled to variance 1.

    One result row per input row and component: vec_id, component (from 1), n (distinct
    vectors), deviation (squared distance from the mean in units of 1/n), whitened, explained
    (the component's share of all variance), and identity_error, the largest entry by which the
    whitened vectors' covariance differs from the identity.
    """
    out = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    packs = stored(rows.select("x").distinct().mapInArrow(_pack, "rows long, data binary"), "distinct-vectors")
    centre = centre_of(packs)
    if centre is None:
        return rows.sparkSession.createDataFrame([], out)
    found = principal_components(packs, centre, count)
    total = _summed(packs, lambda x: np.square(centre.deviations(x)).sum(0)).sum() / centre.count
    real = found.values > 1e-13 * total
    scale = found.vectors[:, real] / np.sqrt(found.values[real])

    def spread(x: np.ndarray) -> np.ndarray:
        own = centre.deviations(x) @ scale
        return own.T @ own
    error = None
    if real.any():
        error = float(np.abs(_summed(packs, spread).reshape(real.sum(), -1) / centre.count - np.eye(real.sum())).max())
    explained = [float(v / total) if total else None for v in found.values]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x")).astype(np.int64)
            own = np.full((len(x), len(real)), np.nan)
            own[:, real] = centre.deviations(x) @ scale
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "deviation": pa.array(centre.exact_deviation(x), pa.int64()),
                "parts": pa.FixedSizeListArray.from_arrays(pa.array(own.ravel(), from_pandas=True), own.shape[1])
                .cast(pa.list_(pa.float64()))})

    return rows.select("vec_id", "x").mapInArrow(project, "vec_id long, deviation long, parts array<double>") \
        .select("vec_id", "deviation", F.posexplode("parts").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(centre.count).cast("long").alias("n"), "deviation",
                "whitened", F.element_at(F.array(*[F.lit(v).cast("double") for v in explained]), F.col("at") + 1).alias("explained"),
                F.lit(error).cast("double").alias("identity_error"))
