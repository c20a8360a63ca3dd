"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.texts import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, root), for links (a, b) between integer nodes.

    Rounds of two steps hang every node's neighbours on the smallest of them, first the larger ones, then
    the smaller ones, until each component is a star around its smallest node; their number grows with the
    logarithm of a component's size. Minima are aggregated before they are shuffled, and the links of a
    node with very many neighbours may be split over tasks by the join. Only linked nodes are returned;
    links with a null end or from a node to itself say nothing and are ignored.
    """
    edges = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while state != (state := _fingerprint(edges)):
        edges = settled(_small_star(_large_star(edges)))
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether a round has changed the links."""
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on the smallest node around it."""
    around = edges.select(F.col("b").alias("node"), F.col("a").alias("next")).union(edges.select("a", "b"))
    least = around.groupBy(F.col("node").alias("of")).agg(F.min("next").alias("least"))
    larger = edges.select(F.col("b").alias("node"), F.col("a").alias("next"))
    return larger.join(least, F.col("node") == F.col("of")).select(
        F.col("next").alias("a"), F.least("node", "least").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of every node, and the node itself, on the smallest of them."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    moved = edges.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("of").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").union(own).distinct()
