"""Connected components of a graph given as links, without collecting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import materialize


def _smallest(key: Column, turn: int) -> Column:
    """Orders nodes by a hash that differs each turn."""
    return F.struct(F.xxhash64(key, F.lit(turn)).alias("order"), key.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a``, ``b``).

    Two nodes share a component value, which is one of its nodes, if a path of
    links joins them. Each turn merges every node into the neighbour that a
    fresh hash orders first, so the links shrink by a constant factor on
    average whatever the shape of the graph. Neighbours are only aggregated to
    a minimum, never listed, so a node may have any number of links. Every
    turn's result is written to shared storage.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    merges: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(_smallest(F.col("a"), len(merges)), F.min(_smallest(F.col("b"), len(merges))))
        merged = materialize(both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.col("first.node").alias("into")))
        merges.append(merged)
        for end in ("a", "b"):
            links = links.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        links = materialize(links.select("a", "b").where("a <> b").distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = merges[0].select("node", F.col("into").alias("component"))
    for merged in merges[1:]:
        later = merged.select(F.col("node").alias("component"), "into")
        result = result.join(later, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return result
