"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text import cut_lineage, store_table


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest ``v`` of every ``u`` as ``m``.

    It is stored, so that adaptive execution can split its join with the
    edges where one node has very many neighbours.
    """
    return store_table(edges.groupBy("u").agg(F.min("v").alias("m")), "smallest_neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it touches."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _smallest(both).select("u", F.least("m", "u").alias("m"))
    return both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = _smallest(edges)
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    Only nodes with an edge to another node appear.  The two star steps
    alternate until nothing changes; the edge table never grows beyond its
    first size, and no node's neighbours are gathered in one row.  Each step is
    written to the shared checkpoint folder.
    """
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = cut_lineage(edges.distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        edges = cut_lineage(_small_star(cut_lineage(_large_star(edges))))
