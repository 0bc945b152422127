"""Current-version resolution for tables that receive re-sent or updated rows.

Raw exports repeat rows (a file landed twice) and re-send newer versions of a
record. The current version of a key is the row with the greatest version
column; rows equal in key and version are identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``row_number() == 1`` over the key lets Spark keep only each key's best
    row per map task before the shuffle (a partial group limit), so copies and
    old versions are dropped early.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by ``key``.

    Unseen keys are inserted and a stored row is replaced only by a strictly
    newer version; an equal or older version changes nothing, so replaying a
    batch is harmless.
    """
    tagged = current.withColumn("_merge_side", F.lit(0)).unionByName(
        incoming.withColumn("_merge_side", F.lit(1))
    )
    w = Window.partitionBy(key).orderBy(F.col(version).desc(), F.col("_merge_side").asc())
    return (
        tagged.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank", "_merge_side")
    )
