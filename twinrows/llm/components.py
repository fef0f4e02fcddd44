"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``; the component is named by its smallest id.

    Rounds of two steps point ids at ever smaller ones they can reach, until
    nothing changes. In the first, an id hands its smallest neighbour to its
    larger neighbours; in the second, to itself and its smaller ones. Each
    round is written to the shared folder; only a count and a checksum of it
    come to the driver. Links with a null end or from an id to itself are
    ignored; an empty table gives an empty one.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs, seen = stored(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return pairs.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
                pairs.select("low", "low").distinct()
            )
        seen = tuple(state)
        pairs = stored(_to_smaller(_to_larger(pairs)), "links")


def _to_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("low", "high")).toDF("id", "other")
    best = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("best"))
    return both.where("other > id").join(best, "id").select(F.col("other").alias("high"), F.col("best").alias("low")).distinct()


def _to_smaller(pairs: DataFrame) -> DataFrame:
    best = pairs.groupBy("high").agg(F.min("low").alias("best"))
    moved = pairs.join(best, "high").where("low > best").select(F.col("low").alias("high"), F.col("best").alias("low"))
    return moved.union(best.select("high", "best")).distinct()
