"""Connected components of an edge list of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for an undirected edge list ``src, dst``; ``label`` is the least node of the component.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows.  Long chains
    fold up in a few rounds, and the edge list never grows.  A node's least
    neighbour is an aggregate that is combined before the shuffle, and is joined
    back, so a node with very many edges is never gathered in one place.  A node
    linked only to itself is a component; edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    links = _downward(edges).checkpoint()
    state = _state(links)
    while True:
        # Larger neighbours of each node go to the least of its neighbourhood.
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        links = _downward(both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        # Then each node and its smaller neighbours do.
        least = links.groupBy("src").agg(F.min("dst").alias("least"))
        links = _downward(links.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                          .union(least)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return nodes.join(links.select(F.col("src").alias("node"), F.col("dst").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its greater to its lesser node, without loops."""
    return edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src"))).first())
