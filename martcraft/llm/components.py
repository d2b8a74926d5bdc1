"""Connected components of a link table, for clusters of near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.session import checkpoint_root


def _star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, itself included.

    The smallest ones are stored first, so that Spark can split the links of a node with very many.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least")).checkpoint()
    return (
        both.where("b > a").join(least, F.col("a") == F.col("node"))
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
    )


def _gather(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = (
        links.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
        .where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    )
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its least node.

    Links are rewired in turn to the smallest neighbour among all and among the
    smaller ones, until every component is a star around its least node.  Each
    turn is a grouping and a join over the links alone, ends in a reliable
    checkpoint, and at least halves long chains.  Links with a NULL end and links
    of a node to itself say nothing and are left out.
    """
    checkpoint_root(links.sparkSession)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = ordered.distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        stars = _gather(_star(stars)).checkpoint()
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(centres)
