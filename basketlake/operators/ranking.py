"""Distributed ranking helpers.

Spark ranks inside a key with a partitioned window, but a window without
``partitionBy`` moves every row into one task. The helpers below rank over a
whole table without that bottleneck: rows are range-partitioned on the sort
key, each partition numbers its own rows, and a tiny per-partition total (one
row per partition) supplies the offsets. Range boundaries are sampled anew each
time a plan runs, so the partitioned rows are checkpointed once and both the
numbers and the totals are read from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.session import checkpoint_root

_PART = "_rank_part"


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    out: str,
    partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    The order must be total (break ties in ``order_by``) unless equal keys are
    meant to be summed in an arbitrary order. Rows with equal sort keys land in
    the same range partition, so the per-partition offsets are exact.
    ``total_out``, if given, receives the sum of ``weight`` over all rows.
    """
    n = partitions or _partition_count(df)
    checkpoint_root(df.sparkSession)
    parts = (
        df.withColumn("_rank_w", weight)
        .repartitionByRange(n, *order_by)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint()
    )
    before_local = Window.partitionBy(_PART).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = parts.withColumn(
        "_rank_local", F.coalesce(F.sum("_rank_w").over(before_local), F.lit(0))
    )
    # One row per range partition: bounded by the partition count, so a
    # single-partition window and a broadcast are both safe here.
    totals = parts.groupBy(_PART).agg(F.sum("_rank_w").alias("_rank_total"))
    offsets = totals.select(
        _PART,
        F.coalesce(
            F.sum("_rank_total").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rank_offset"),
        F.sum("_rank_total").over(Window.partitionBy()).alias("_rank_grand"),
    )
    result = local.join(F.broadcast(offsets), _PART).withColumn(
        out, (F.col("_rank_local") + F.col("_rank_offset")).cast("long")
    )
    if total_out:
        result = result.withColumn(total_out, F.col("_rank_grand").cast("long"))
    return result.drop(_PART, "_rank_w", "_rank_local", "_rank_offset", "_rank_grand")


def global_row_number(
    df: DataFrame, order_by: Sequence[Column], out: str = "rank"
) -> DataFrame:
    """Number rows 1..n in a total order, without a single-task window."""
    ranked = prefix_sum(df, order_by, F.lit(1), "_rank_before")
    return ranked.withColumn(out, (F.col("_rank_before") + 1).cast("long")).drop(
        "_rank_before"
    )


def value_ranks(
    df: DataFrame, value: str, out: str, ascending: bool = True, total_out: str | None = None
) -> DataFrame:
    """``(value, out)``: competition rank of every distinct value of ``df[value]``.

    Rows are first collapsed to one row per distinct value (a partial
    aggregation, so a value held by a large share of rows costs one row) and
    the distinct values are ranked with ``prefix_sum``. ``total_out``
    receives the number of rows of ``df``.
    """
    order = F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rank_n"))
    ranked = prefix_sum(counts, [order], F.col("_rank_n"), "_rank_before", total_out="_rank_all")
    extra = [F.col("_rank_all").alias(total_out)] if total_out else []
    return ranked.select(value, (F.col("_rank_before") + 1).alias(out), *extra)


def competition_rank(
    df: DataFrame, value: str, out: str, ascending: bool = True, total_out: str | None = None
) -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``value`` sorts strictly before.

    Equal values share the lowest rank. The ranks of the distinct values
    (``value_ranks``) are joined back on the value; ``total_out`` receives the
    row count.
    """
    ranks = value_ranks(df, value, out, ascending, total_out).withColumnRenamed(value, "_rank_value")
    return df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"])).drop("_rank_value")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    out: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of every group and number them 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group with many rows (a product bought with everything)
    sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
