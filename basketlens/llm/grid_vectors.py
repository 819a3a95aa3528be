"""Embeddings on an integer grid, on which sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Grid steps from zero beyond which a vector is left out, so that sums of products stay exact.
FARTHEST = 1 << 22


def grid_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    """(vec_id, x): each component as its number of whole ``steps`` to the unit, rounded down.

    Rows are left out whose embedding is null or empty, holds a null or non-finite component
    or one farther out than ``FARTHEST`` steps, or has another length than most have.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < FARTHEST / steps))
    rows = stored(vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
                  .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps)).alias("x")),
                  "grid-vectors")
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("x") == (length.n if length else 0))
