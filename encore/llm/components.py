"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every vertex at the smallest of them.

    ``links`` has ``a > b``. With ``both_ways`` a vertex's larger neighbours
    are pointed at its smallest neighbour (or itself); without, the vertex
    and its smaller neighbours are. The smallest is an aggregate joined back,
    so a vertex with very many links is never gathered in one task.
    """
    if both_ways:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # each link seen from its smaller end: the larger end moves
        moved = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = (links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id; the component is its smallest id.

    ``links`` has columns ``a`` and ``b`` of type long. Repeated links, links
    of an id to itself and links with a null are allowed and add nothing.
    Alternates two rewirings that keep components until every id points
    straight at its smallest; the rounds grow with the logarithm of the size.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select("b", F.col("b").alias("component")).distinct().toDF("id", "component"))
