"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import ensure_checkpoint_dir


def _least(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); a component is named by its smallest node.

    Links are rewired in turns until each component is a star around its smallest
    node: first every larger neighbour of a node is tied to the smallest node around
    it, then every smaller one.  A chain of n nodes takes about log n turns, and the
    number of links never grows.  Links with a null end or from a node to itself only
    name nodes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    larger, smaller = F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    down = links.where("src <> dst").select(larger, smaller).distinct().checkpoint()
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = both.where("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = down.join(_least(down), "a")
        down = tied.select("b", "least").where("b <> least").toDF("a", "b").unionByName(
            tied.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            break
        state = now
    return nodes.join(down.toDF("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
