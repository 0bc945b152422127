"""Remove deleted loyalty accounts from the lake without changing any sales figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import recommend as rec
from basketlake.plans.gold import UP_SELL, gold_path
from basketlake.session import scratch_dir
from basketlake.sources.lake import read_gold, write_gold, write_silver


def unlink_unknown_customers(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``lines`` with ``customer_id`` NULL where ``shoppers`` has no record of it; all else stays."""
    known = shoppers.select(rec.CUSTOMER).distinct()
    ids = lines.where(F.col(rec.CUSTOMER).isNotNull()).select(rec.CUSTOMER).distinct()
    deleted = ids.join(known, rec.CUSTOMER, "left_anti").withColumn("_deleted", F.lit(True))
    # Anonymous lines need no look-up; in the join they would all meet in one task.
    linked = lines.where(F.col(rec.CUSTOMER).isNotNull()).join(deleted, rec.CUSTOMER, "left")
    kept = linked.withColumn(rec.CUSTOMER, F.when(F.col("_deleted").isNull(), F.col(rec.CUSTOMER)))
    return kept.select(lines.columns).unionByName(lines.where(F.col(rec.CUSTOMER).isNull()))


def _copied(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as stored in the scratch folder, so that the table it was read from can be replaced."""
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def forget_deleted_shoppers(spark: SparkSession, silver_path: str, lake_root: str, shoppers: DataFrame) -> DataFrame:
    """Unlink deleted accounts in the silver sales table and drop their up-sell lists; returns the silver table.

    Both tables are replaced as a whole, so no file with a deleted id is left.
    Each new table is complete in the scratch folder before the old one goes; a
    run that stops in between can be repeated, and a repeated run changes nothing.
    """
    lists = read_gold(spark, gold_path(lake_root, UP_SELL))
    kept = lists.join(shoppers.select(rec.CUSTOMER).distinct(), rec.CUSTOMER, "left_semi").select(lists.columns)
    write_gold(_copied(kept, "kept-lists"), gold_path(lake_root, UP_SELL), rec.CUSTOMER)
    lines = unlink_unknown_customers(spark.read.parquet(silver_path), shoppers)
    write_silver(_copied(lines, "unlinked-lines"), silver_path)
    return spark.read.parquet(silver_path)
