"""Parent-pointer hierarchies: flatten the category tree and roll values up it.

Each category walks up its ``parent_id`` chain one level per iteration; the
walk is a join of the pending frontier with the tree, so every iteration is a
distributed step, and the number of iterations is the depth of the deepest
chain. A chain is *broken* when it reaches a parent id missing from the tree
or revisits a category (a cycle). Each iteration's frontier is checkpointed to
the shared checkpoint folder so the plan does not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.session import checkpoint_root


def flatten_tree(
    tree: DataFrame,
    node: str = "category_id",
    parent: str = "parent_id",
    name: str = "category_name",
    separator: str = " > ",
) -> DataFrame:
    """Per node: ``root_id``, ``depth``, ``path`` (names root first), ``broken``
    and ``chain`` (ids root first; NULL when broken).

    Names are trimmed of surrounding spaces; case is kept.
    """
    spark = tree.sparkSession
    checkpoint_root(spark)
    nodes = tree.select(
        F.col(node).alias("_id"), F.col(parent).alias("_parent"), F.trim(F.col(name)).alias("_name")
    )
    state = nodes.select(
        F.col("_id").alias("node"),
        F.col("_parent").alias("cursor"),
        F.array("_name").alias("names"),
        F.array("_id").alias("chain"),
        F.when(F.col("_parent").isNull(), F.lit("done")).alias("status"),
    )
    finished = []
    while True:
        state = state.checkpoint()
        finished.append(state.where(F.col("status").isNotNull()))
        pending = state.where(F.col("status").isNull())
        if pending.isEmpty():
            break
        step = pending.join(nodes, pending["cursor"] == nodes["_id"], "left")
        missing = F.col("_id").isNull()
        cycle = F.array_contains(F.col("chain"), F.col("_id"))
        state = step.select(
            "node",
            F.col("_parent").alias("cursor"),
            F.when(missing | cycle, F.col("names")).otherwise(
                F.concat(F.array("_name"), F.col("names"))
            ).alias("names"),
            F.when(missing | cycle, F.col("chain")).otherwise(
                F.concat(F.array("_id"), F.col("chain"))
            ).alias("chain"),
            F.when(missing | cycle, F.lit("broken"))
            .when(F.col("_parent").isNull(), F.lit("done"))
            .alias("status"),
        )
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    broken = F.col("status") == "broken"
    return result.select(
        F.col("node").alias(node),
        F.when(broken, None).otherwise(F.col("chain")[0]).alias("root_id"),
        F.when(broken, None).otherwise(F.size("chain")).cast("int").alias("depth"),
        F.when(broken, None).otherwise(F.array_join("names", separator)).alias("path"),
        broken.alias("broken"),
        F.when(broken, None).otherwise(F.col("chain")).alias("chain"),
    )


def ancestors(flat: DataFrame, node: str = "category_id") -> DataFrame:
    """``(node, ancestor_id)`` for every unbroken chain, the node itself included."""
    return flat.where(~F.col("broken")).select(
        node, F.explode("chain").alias("ancestor_id")
    )
