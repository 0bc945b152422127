"""A Merkle manifest of a dataset: one root digest for all rows, and for every row a proof that it belongs.

Rows are the leaves, in order of their id, of one tree per group; the roots of the
groups, in order of the group's name, are the leaves of the last tree. In every tree
each run of ``FAN`` neighbours becomes one parent until a single node is left.

A leaf's place among the leaves of its tree, written in base ``FAN``, names the way
to it. ``FAN ** BLOCK_LEVELS`` neighbouring leaves form a block. Inside a block the
digits of the place are grouped away one after another: every grouping packs the
children of one parent into an array inside it, until a block is one row that nests
its part of the tree. The blocks are the leaves of the next, much smaller round, so a
group that holds most rows is many blocks. On the way back every block takes over the
path from its top to the root by one more grouping, and a single nested ``transform``
with an ``explode`` turns it into one row per leaf. No proof needs a join.

Defined results: every column may be null, and null differs from an empty text; rows
without a group form the first tree; rows with equal ids follow each other by digest;
an empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.session import checkpoint_root, scratch_dir

#: Children of a node.
FAN = 3
#: Levels of the tree that one row nests: 2,187 leaves, about half a megabyte.
BLOCK_LEVELS = 7
STEP = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined ``parts`` in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: ``-`` for a null, else the value as text with its length in bytes in front."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the digests of its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in order, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _with_places(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, the number of leaves before this one in its ``tree``, and ``size``, that of all its leaves.

    Leaves are dealt out by ranges, so each task numbers its own and a small table
    with one row per task and tree supplies what lies before.
    """
    checkpoint_root(leaves.sparkSession)
    parts = leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("here")).select(
        "tree", "part", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"), F.sum("here").over(tree).alias("size")
    )
    local = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return parts.withColumn("local", local).join(starts, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("local") - 1
    )


def _has_level(level: int) -> Column:
    """Whether a tree still has several nodes below this level of the block."""
    return F.col("size") > FAN ** (level - 1)


def _nest(leaves: DataFrame) -> DataFrame:
    """``(tree, size, block, digest, below)``: each block of neighbouring leaves as one nested row."""
    digits = [f"digit_{level}" for level in range(1, BLOCK_LEVELS + 1)]
    nodes = leaves.select(
        "tree", "size", F.expr(f"place div {FAN ** BLOCK_LEVELS}").alias("block"),
        *(F.expr(f"place div {FAN ** n} % {FAN}").cast("int").alias(d) for n, d in enumerate(digits)),
        "digest", F.col("item").alias("below"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits, 1):
        children = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "below")))
        joined = digest(F.array_join("below.digest", ""))
        nodes = (
            nodes.groupBy("tree", "size", "block", *digits[level:]).agg(children.alias("below"))
            .withColumn("digest", F.when(_has_level(level), joined).otherwise(F.col("below")[0]["digest"]))
        )
    return nodes


def _leaves_of(siblings: Column, level: int, above: Column) -> Column:
    """Array of ``(item, digest, proof)`` of all leaves below ``siblings``; ``above`` leads from their parent to the root."""

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter(siblings, keep), lambda other: other["digest"]), "")

    def visit(node: Column) -> Column:
        step = F.struct(
            joined(lambda other: other["digit"] < node["digit"]).alias("left"),
            joined(lambda other: other["digit"] > node["digit"]).alias("right"),
        )
        path = F.concat(F.when(_has_level(level), F.array(step)).otherwise(F.array().cast(STEP)), above)
        if level > 1:
            return _leaves_of(node["below"], level - 1, path)
        return F.array(F.struct(node["below"].alias("item"), node["digest"].alias("digest"), path.alias("proof")))

    return F.flatten(F.transform(siblings, visit))


def _emit(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """``(item, digest, proof, subroot, root)`` of every leaf; ``tops`` has the same of every block's top."""
    known = ["above", "subroot", "root"]
    both = blocks.unionByName(tops, allowMissingColumns=True)
    whole = both.groupBy("tree", "block").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in ["size", "below", *known])
    )
    leaves = F.explode(_leaves_of(F.col("below"), BLOCK_LEVELS, F.col("above")))
    return whole.select(leaves.alias("leaf"), "subroot", "root").select("leaf.*", "subroot", "root")


def _nested_rounds(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves, blocks of those blocks, and so on until every tree is one block."""
    rounds = [_stored(_nest(leaves), "manifest-blocks")]
    while (rounds[-1].agg(F.max("block")).first()[0] or 0) > 0:
        tops = rounds[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / FAN**BLOCK_LEVELS).alias("size"),
            "digest", F.struct("tree", "block").alias("item"),
        )
        rounds.append(_stored(_nest(tops), "manifest-blocks"))
    return rounds


def _proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves of the first of ``rounds`` with their proofs, given those of the blocks of the last one."""
    found = _emit(rounds[-1].drop("digest"), tops)
    for blocks in reversed(rounds[:-1]):
        found = _emit(blocks.drop("digest"), found.select("item.*", F.col("proof").alias("above"), "subroot", "root"))
    return found


def build_manifest(
    docs: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """``(id_col, *keep, leaf, subroot, root, proof)`` of every row of ``docs``.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of the row's group and
    ``root`` that of everything. ``proof`` lists for each level, from the leaf up, the
    joined digests to the ``left`` and to the ``right`` of the row's own node;
    ``fold`` leads from a leaf over its proof to the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), row_digest(*columns).alias("digest"),
        F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"keep_{n}") for n, c in enumerate(keep))).alias("item"),
    )
    groups = _nested_rounds(_with_places(_stored(leaves, "manifest-leaves"), ["item.id", "digest"]))
    roots = groups[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree", "block").alias("item"))
    last = _nested_rounds(_with_places(roots, ["item.tree"]))

    top = last[-1].select(
        "tree", "block", F.array().cast(STEP).alias("above"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    found = _proofs(last, top)
    found = _proofs(groups, found.select("item.*", F.col("proof").alias("above"), F.col("digest").alias("subroot"), "root"))
    return found.select(
        F.col("item.id").alias(id_col), *(F.col(f"item.keep_{n}").alias(c) for n, c in enumerate(keep)),
        F.col("digest").alias("leaf"), "subroot", "root", "proof",
    )
