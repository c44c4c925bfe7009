"""Connected components of links between ids, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored


def _smallest_neighbour(both_ways: DataFrame) -> DataFrame:
    return both_ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b``.  Large-star and small-star steps in
    turn tie the neighbours of every node to the smallest one, until each component
    is a star.  Every step works on rows of two ids, however many links a node has,
    and its result is written, so a lost executor costs one step at most.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct(),
        "links",
    )
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        # large star: larger neighbours of a node move to its smallest neighbour
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.where("b > a")
            .join(_smallest_neighbour(both), "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        # small star: smaller neighbours and the node itself move to the smallest
        least = _smallest_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(
            small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(),
            "links",
        )
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
