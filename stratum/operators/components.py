"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that each linked ``node`` reaches.

    ``links`` has integer columns ``a`` and ``b``; repeated links and loops do
    no harm. Every round ties the neighbours of a node to the smallest id among
    them, first the larger neighbours and then the smaller ones, until each
    component is a star around its smallest id. The number of rounds grows with
    the logarithm of the longest chain. Ids without links are not returned.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("node"),
                                                     F.least("a", "b").alias("root")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = _tie(both, F.col("root") > F.col("node"))
        edges = materialize(_tie(large, F.lit(True)), "links")
        if (now := _state(edges)) == state:
            break
        state = now
    return edges


def _tie(pairs: DataFrame, moved) -> DataFrame:
    """Tie each node's neighbours that fulfil ``moved``, and the node itself, to
    the smallest id among the node and its neighbours."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least")).withColumn(
        "least", F.least("least", "node"))
    others = pairs.where(moved).join(least, "node").select(F.col("root").alias("node"),
                                                           F.col("least").alias("root"))
    return others.unionAll(least.select("node", F.col("least").alias("root"))).where(
        "node > root").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
                 .first())
