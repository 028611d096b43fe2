"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of node numbers (long).  Returns ``node`` and
    ``component``, one row for each node that a link between two different
    nodes touches; links from a node to itself and links with a null are left
    out, so an empty table gives an empty table.

    Every round first ties the larger neighbours of each node to its smallest
    neighbour, then each node and its smaller neighbours to the smallest of
    them, until all components are stars.  The number of rounds grows with the
    logarithm of the longest chain.  A round's links are written to shared
    storage, which cuts the lineage.
    """
    a, b = links.columns
    links = stage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
        .distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        tied = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = tied.groupBy("high").agg(F.min("low").alias("least"))
        links = stage(
            tied.join(least, "high").select(
                F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
                    F.col("low")).alias("high"), F.col("least").alias("low"))
            .union(least).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    lows = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(lows)


def _state(links: DataFrame) -> tuple:
    """Count and order-free fingerprint of the links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())
