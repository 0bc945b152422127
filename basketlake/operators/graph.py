"""Connected components of an undirected graph in a logarithmic number of rounds.

Each round re-links neighbours to the smallest node either of them knows: first
every node passes its smallest neighbour to its larger neighbours, then every
node links its smaller neighbours with each other through the smallest of them.
Paths shrink by a constant factor per round, so a chain of thousands of nodes
settles after a few rounds, when every component is a star around its smallest
node. Each round's links are checkpointed to the shared checkpoint folder, so
the plan stays one round long and a lost executor only recomputes that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.session import checkpoint_root


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest node among ``u`` and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of those neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    passed = links.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return passed.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: component = the smallest node id of its component.

    Every node named by an edge gets a row, also one whose only edge leads to
    itself. Edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()
    ).distinct().checkpoint()
    alone = pairs.where("u = v")
    links = pairs.where("u != v")
    before = _signature(links)
    while before[0]:
        links = _among_smaller(_to_smallest(links)).checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    named = links.unionByName(links.select(F.col("v").alias("u"), "v")).unionByName(alone)
    return named.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
