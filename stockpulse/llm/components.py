"""Connected components of a graph of links, by alternating star contractions.

Every round hangs each node's larger neighbours, then its smaller ones, on the smallest node
it knows, until each component is a star around its smallest node. A round is two aggregations
and two joins over the links; nothing is collected per node, so nodes may have any number of
links, and the number of rounds grows with the logarithm of a component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` for every node but the roots; ``links`` holds ids ``a`` and ``b``.

    ``root`` is the smallest id of the node's component. Links of a node with itself are ignored.
    """
    shared_root(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
        stars = small.select("s.*").where("a != b").distinct().checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = state
