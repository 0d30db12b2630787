"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm import common


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each linked id: the smallest id it can reach.

    ``links`` holds pairs ``(a, b)``. Every round first points the larger
    neighbours of each id at its smallest neighbour, then the smaller ones,
    until all links of a component lead to its smallest id. The number of
    rounds grows with the logarithm of the longest chain. Links are merged in
    every round, and both steps aggregate before they join.
    """
    links = common.saved(links.where("a != b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least"))
        large = common.saved(both.join(least, "id").where("to > id").select(
            F.col("to").alias("id"), F.least("id", "least").alias("to")).distinct())
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        joined = large.join(least, "id")
        links = common.saved(
            joined.where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
            .union(least).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    lowest = links.select(F.col("to").alias("id")).distinct()
    return common.saved(links.union(lowest.select("id", F.col("id").alias("to"))).toDF("id", "component"))


def _state(links: DataFrame) -> tuple:
    """A count and a checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "to"))).first())
