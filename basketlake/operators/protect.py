"""Encrypt and decrypt personal columns of a table with a secret key.

Tokens use the Fernet format (see ``basketlake.functions.fernet``), so a
column encrypted here can be decrypted by any Fernet implementation with the
same key, and the other way round. The key is checked on the driver before
any job starts, then attached to the rows as a one-row broadcast side: every
input row meets exactly that one row, no key byte is ever a literal in the
plan, and the broadcast is bounded by construction (one row, 144 bytes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from basketlake.functions import fernet

_KEY_SCHEMA = StructType([StructField(c, BinaryType(), False) for c in fernet.KEY_COLUMNS])


def _check_columns(df: DataFrame, columns: Sequence[str]) -> None:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in columns:
        if c not in types:
            raise ValueError(f"no column {c!r} in the table")
        if not isinstance(types[c], StringType):
            raise TypeError(f"column {c!r} is {types[c].simpleString()}, not string")


def _with_key(df: DataFrame, key) -> DataFrame:
    material = fernet.key_material(fernet.parse_key(key))
    key_row = df.sparkSession.createDataFrame([material], _KEY_SCHEMA)
    return df.join(F.broadcast(key_row), how="cross")


def _apply(df: DataFrame, key, columns: Sequence[str], codec, keep: Sequence[str] | None = None) -> DataFrame:
    _check_columns(df, columns)
    keyed = _with_key(df, key)
    wanted = set(columns)
    out = keep if keep is not None else df.columns
    return keyed.select(
        [codec(F.col(c)).alias(c) if c in wanted else F.col(c) for c in out]
    )


def encrypt_columns(df: DataFrame, key, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with Fernet tokens; other columns and all rows unchanged.

    The encrypted body (random IV) is materialised in one projection and
    signed in the next, so the HMAC always covers the very bytes stored.
    """
    _check_columns(df, columns)
    keyed = _with_key(df, key)
    wanted = set(columns)
    bodies = keyed.select(
        *[fernet.encrypt_body(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns],
        *[F.col(k) for k in fernet.KEY_COLUMNS],
    )
    return bodies.select(
        [fernet.seal(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def decrypt_columns(df: DataFrame, key, columns: Sequence[str]) -> DataFrame:
    """Replace token ``columns`` with their plain text; a wrong key fails the job."""
    return _apply(df, key, columns, fernet.decrypt)


def decrypt_by_prefix(df: DataFrame, key, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Decrypt every column named ``prefix...``; keep ``keep`` columns and drop the rest.

    The prefix is case-sensitive and anchored at the start of the name; the
    decrypted columns keep their names.
    """
    secret = [c for c in df.columns if c.startswith(prefix)]
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise ValueError(f"no column(s) {missing} in the table")
    kept = [c for c in df.columns if c in set(keep) and c not in secret]
    order = [c for c in df.columns if c in set(kept) | set(secret)]
    return _apply(df, key, secret, fernet.decrypt, keep=order)
