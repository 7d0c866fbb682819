"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.sources.sinks import stored


def _towards_smallest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Point the ``far`` end of each link at the smallest neighbour of its ``near`` end."""
    return links.join(lowest, "near").select(F.greatest("far", "low").alias("a"), F.least("far", "low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component_id)`` for every id with a link; the component is its smallest id.

    ``links`` holds two id columns; order, repeats and self-links do not matter.
    Each pass aggregates with map-side combine and joins stored tables, so an id
    with very many links is split over tasks. Passes grow with the logarithm
    of the longest chain.
    """
    first, second = links.columns[:2]
    edges = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("a").alias("near"), F.col("b").alias("far")).union(
            edges.select(F.col("b").alias("near"), F.col("a").alias("far")))
        lowest = stored(both.groupBy("near").agg(F.min("far").alias("low"))
                        .select("near", F.least("near", "low").alias("low")), "lowest")
        large = stored(_towards_smallest(both.where("far > near"), lowest).where("a > b").distinct(), "large-star")

        down = large.select(F.col("a").alias("near"), F.col("b").alias("far"))
        lowest = stored(down.groupBy("near").agg(F.min("far").alias("low")), "lowest")
        small = _towards_smallest(down, lowest).union(lowest.select(F.col("near").alias("a"), F.col("low").alias("b")))
        edges = stored(small.where("a > b").distinct(), "small-star")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        roots.select("id", F.col("id").alias("component_id")))
