"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b); the component is its smallest id.

    Each pass points every id at the smallest id it is linked with, follows the
    pointers once more, and replaces links by links between what they point at.
    At least every second id drops out where links form chains, so the number of
    passes grows with the logarithm of the longest chain. Nothing is collected.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    members = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = members.select("id", F.col("id").alias("component_id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up")) \
            .select("id", F.least("id", "up").alias("up"))
        over = parent.select(F.col("id").alias("up"), F.col("up").alias("top"))
        parent = stored(parent.join(over, "up").select("id", "top"), "pointers")
        found = stored(found.join(parent.select(F.col("id").alias("component_id"), "top"), "component_id", "left")
                       .select("id", F.coalesce("top", "component_id").alias("component_id")), "components")
        links = stored(links.join(parent.select(F.col("id").alias("a"), F.col("top").alias("c")), "a")
                       .join(parent.select(F.col("id").alias("b"), F.col("top").alias("d")), "b")
                       .where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
                       .distinct(), "links")
    return found
