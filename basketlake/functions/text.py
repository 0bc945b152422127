"""Normalisation of free-text codes typed by tills and registration forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised_label(col: str, missing: str = "unknown") -> Column:
    """Trim and lower-case a label; NULL or empty becomes ``missing``."""
    cleaned = F.lower(F.btrim(F.col(col), F.lit(" \t\n\x0b\x0c\r")))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(missing)).otherwise(cleaned)


def digits_only(col: str) -> Column:
    """Keep the digits 0-9 of a document number; empty or NULL becomes NULL."""
    digits = F.regexp_replace(F.col(col), "[^0-9]", "")
    return F.when(digits == "", F.lit(None).cast("string")).otherwise(digits)
