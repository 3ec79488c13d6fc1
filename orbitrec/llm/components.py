"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrec.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the least node among them and itself.

    With ``larger``, a node moves its larger neighbours, else its smaller ones
    and itself. Both keep the components and shorten the paths in them.
    """
    if larger:
        sides = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges
    least = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = sides.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        )
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge in ``edges (a, b)``.

    The component is the least node in it. Stars are moved in turn until nothing
    changes, in a number of rounds that grows with the logarithm of the longest
    path; edges stay spread over the cluster and each round is written to the
    shared folder.
    """
    state = None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = cut_lineage(_stars(_stars(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
