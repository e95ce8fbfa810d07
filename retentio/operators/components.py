"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.tables import checkpointed


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                 .first())


def component_roots(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of `links` (a, b) except the roots themselves.

    The root is the smallest node of the component. Each round hangs the
    neighbours of every node below its smallest neighbour, first the larger
    ones and then the smaller ones, so the depth shrinks quickly and no
    node's neighbours are ever gathered in one row. Links of a node with
    itself, nulls and repeated links change nothing.
    """
    edges = checkpointed(links.where(F.col("a") != F.col("b"))
                         .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        edges = (both.join(least, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpointed(
            edges.join(least, "u")
            .select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                     F.struct(F.col("u").alias("u"), F.col("m").alias("v")))))
            .where(F.col("u") != F.col("v")).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
