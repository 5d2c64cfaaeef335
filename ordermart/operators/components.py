"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps: the first links every larger neighbour
of a node to the smallest one around it, the second does the same for the smaller
neighbours. Long chains shrink by a constant factor in each round, so the number of
rounds grows with the logarithm of the longest chain. Every round is written to the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Per linked node its component, the smallest node that it reaches: columns node, component.

    Components' smallest nodes themselves are not listed, nor are nodes whose links all
    lead back to themselves. Links count in both directions; repeated and null ones do no harm.
    """
    checkpoint_dir(links.sparkSession)
    nodes = (F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
    pairs = (
        links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(*nodes)
        .where("node > component")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        pairs = _small_star(_large_star(pairs)).checkpoint()
    return pairs


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    turned = pairs.select(F.col("component").alias("node"), F.col("node").alias("component"))
    least = pairs.union(turned).groupBy("node").agg(F.min("component").alias("_near"))
    least = least.select(F.col("node").alias("component"), F.least("node", "_near").alias("_least"))
    return pairs.join(least, "component").select("node", F.col("_least").alias("component")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = pairs.groupBy("node").agg(F.min("component").alias("_least"))
    others = pairs.join(least, "node").where("component > _least").select("component", "_least")
    return others.union(least).toDF("node", "component").distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and content hash of distinct pairs; equal for equal sets."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())
