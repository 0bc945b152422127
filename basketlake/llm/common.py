"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["_row_a", "_row_b"]


def with_row_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``ROW_KEY``, 128 bits that rows share only if ``columns`` are equal.

    It stands for whole rows in narrow tables that are joined back later, also
    where ids are null or repeat.
    """
    known = [F.col(c).isNull() for c in columns]
    return df.withColumns({
        "_row_a": F.xxhash64(*columns, *known),
        "_row_b": F.xxhash64(F.lit(1), *columns, *known),
    })


def uniform(seed: int, *columns: str) -> Column:
    """A number in (0, 1) fixed by ``seed`` and ``columns``: reruns draw the same one."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
