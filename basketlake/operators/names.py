"""Join rows whose names differ by a few typing errors, without comparing every name with every other."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Accented letters as a plain letter followed by its marks."""
    return names.str.normalize("NFD")


def comparable_name(col: str) -> Column:
    """A name in lower case without accents, with single spaces inside and none at the ends."""
    plain = F.regexp_replace(_decomposed(F.lower(F.col(col))), r"\p{M}", "")
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))


def _pieces(size: Column, count: int) -> Column:
    """Number, start and length of each of ``count`` pieces that make up a name of ``size`` characters."""
    bound = lambda i: F.floor(i * size / count).cast("int")
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("piece"), bound(i).alias("start"), (bound(i + 1) - bound(i)).alias("length")) for i in range(count)
    ]))


def similar_names(left: DataFrame, right: DataFrame, on: Sequence[str], name: str, most: int = 2) -> DataFrame:
    """Rows of ``left`` and ``right`` equal in the columns ``on`` whose names are at most ``most`` edits apart.

    An edit inserts, deletes or replaces one character. Returns the other
    columns of both sides, which must have different names, and ``distance``;
    equal rows come once. Rows with a NULL in ``on`` or without a name match nothing.

    Cut a name into ``most + 1`` pieces: whatever the edits, one piece is left
    whole and moves by at most ``most`` places. So the right names are stored
    by piece, the left ones ask for the pieces they could hold, and only names
    that share one are compared. That also splits up a birth date many people have.
    A name makes some 70 such rows, far more than the size of its table suggests,
    so neither side is ever broadcast.
    """
    named = [side.where(F.length(name) > 0).withColumn("_size", F.length(name)) for side in (left, right)]
    key = [*on, "_whole", "_piece", "_text"]
    stored = named[1].select("*", _pieces(F.col("_size"), most + 1).alias("_p")).select(
        *on, F.col("_size").alias("_whole"), F.col("_p.piece").alias("_piece"),
        F.col(name).substr(F.col("_p.start") + 1, F.col("_p.length")).alias("_text"),
        F.col(name).alias("_right_name"), *[c for c in right.columns if c not in (*on, name)],
    )
    sizes = F.explode(F.sequence(F.greatest(F.lit(1), F.col("_size") - most), F.col("_size") + most))
    asked = (
        named[0].withColumn("_whole", sizes).select("*", _pieces(F.col("_whole"), most + 1).alias("_p"))
        .withColumn("_at", F.explode(F.sequence(F.col("_p.start") - most, F.col("_p.start") + most)))
        .where((F.col("_at") >= 0) & (F.col("_at") + F.col("_p.length") <= F.col("_size")))
        .select(
            *on, "_whole", F.col("_p.piece").alias("_piece"), F.col(name).substr(F.col("_at") + 1, F.col("_p.length")).alias("_text"),
            F.col(name).alias("_left_name"), *[c for c in left.columns if c not in (*on, name)],
        )
    )
    distance = F.levenshtein("_left_name", "_right_name", most)  # -1 if there are more
    near = asked.hint("merge").join(stored, key).withColumn("distance", distance).where("distance >= 0")
    return near.drop(*key, "_left_name", "_right_name").distinct()
