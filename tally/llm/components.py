"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``edges``.

    ``edges`` has two columns ``a`` and ``b`` of one type.  Direction, repeats, loops and
    rows with a null do not matter.  Two steps alternate until every component is a
    star: each node links its larger neighbours to the smallest node it knows, then
    its smaller ones.  Paths shrink quickly and the edges never grow in number; a
    node with very many neighbours costs a partially aggregated minimum and a join.
    """
    graph = stored(_downward(edges))
    while not _is_stars(graph):
        graph = stored(_link_smaller(_link_larger(graph)))
    roots = graph.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    ordered = edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.where("a > b").distinct()


def _is_stars(graph: DataFrame) -> bool:
    """Whether every node has one link at most and what it links to has none."""
    links = graph.groupBy("a").agg(F.count("*").alias("n"))
    linked_on = graph.select(F.col("b").alias("a")).distinct().join(links, "a").select("a")
    return linked_on.unionByName(links.where("n > 1").select("a")).isEmpty()


def _link_larger(graph: DataFrame) -> DataFrame:
    both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _link_smaller(graph: DataFrame) -> DataFrame:
    least = graph.groupBy("a").agg(F.min("b").alias("m"))
    moved = graph.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("m").alias("b"))))
