"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison.

A fingerprint has one bit per bit position of the shingle hashes, set where more
than half of the hashes have it set. Two fingerprints are linked if they differ
in at most ``radius`` bits; linked documents and everything they lead to form a
component.

Equal fingerprints are collapsed first, so thousands of copies cost one row. Two
fingerprints within the radius agree in at least one of ``radius + 1`` bands of
bits, so only fingerprints with a common band are brought together. There they
are laid out in tiles by their number of set bits. A tile is compared with itself
and with those tiles whose bit counts differ by at most the radius; all others
cannot hold a link and never meet. Inside a tile numpy compares blocks of
fingerprints by exclusive-or and bit count. A tile reports links that connect
what it found, not every pair of a large group.

Defined results: null and empty texts have fingerprint 0 and are linked like any
other; texts with fewer words than a shingle are one shingle; rows without an id
get the component of their fingerprint; components are named after the smallest
document id, null if none of their documents has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.graph import connected_components
from basketlake.session import checkpoint_root

#: Fingerprints that meet in one place, and the edge of a block that numpy compares at once.
SHARD_ROWS, BLOCK = 32_768, 2_048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's ``words``-word shingles, as an unsigned number.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Shingles are hashed with XXH64 over UTF-8; repeated ones count again.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined, width = b" ".join(parts), min(words, len(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(parts) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        some = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[some], ends[some])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", words: int = 3) -> DataFrame:
    """``docs`` without their text, plus ``fingerprint`` as a signed 64-bit number."""
    rest = [c for c in docs.columns if c not in (text_col, "fingerprint")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(text_col)], np.uint64)
            columns = [*batch.select(rest).columns, pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "fingerprint"])

    schema = docs.select(*rest, F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.select(*rest, text_col).mapInArrow(add, schema)


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking row ``a[i]`` with row ``b[i]`` for every i; a root is a group's first row."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        open_ = low != high
        if not open_.any():
            return roots
        a, b = a[open_], b[open_]
        np.minimum.at(roots, high[open_], low[open_])
        while (roots != (up := roots[roots])).any():
            roots = up


def compare_tile(prints: np.ndarray, own: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one it is linked with, over pairs that have a row with ``own`` set."""
    order = np.argsort(~own, kind="stable")
    prints, mine, roots = prints[order], int(own.sum()), np.arange(len(prints))
    for i in range(0, mine, BLOCK):
        left = prints[i : min(i + BLOCK, mine)]
        for j in range(i, len(prints), BLOCK):
            near = np.bitwise_count(left[:, None] ^ prints[None, j : j + BLOCK]) <= radius
            a, b = np.nonzero(near)
            roots = _merge(roots, a + i, b + j)
    out = np.empty(len(prints), np.int64)
    out[order] = order[roots]
    return out


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)`` links between distinct ``fingerprint`` values that connect all within ``radius`` bits."""
    shards = max(1, -(-prints.count() // SHARD_ROWS))
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    bands = [
        F.struct(F.lit(i).alias("band"), F.pmod(
            F.xxhash64(F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)), F.lit(shards)
        ).cast("int").alias("shard"))
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:]))
    ]
    set_bits = F.bit_count("fingerprint")
    tiles = (
        prints.select("fingerprint", F.explode(F.array(*bands)).alias("at"), set_bits.alias("bits"))
        .select("fingerprint", "at.band", "at.shard", "bits", F.explode(F.sequence(F.col("bits") - radius, F.col("bits"))).alias("tile"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy(np.int64)
        first = compare_tile(values.view(np.uint64), (rows["bits"] == rows["tile"]).to_numpy(), radius)
        linked = first != np.arange(len(values))
        return pd.DataFrame({"src": values[linked], "dst": values[first[linked]]})

    return tiles.groupBy("band", "shard", "tile").applyInPandas(link, "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest document id that can be reached over links,
    the document's own included.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs.select(id_col, text_col), text_col, words).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.select("fingerprint", "component").join(least, "component"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def keep_representatives(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; rows without an id stay."""
    kept = near_duplicates(docs, id_col, text_col, words, radius).where(F.col(id_col) != F.col("component_id"))
    return docs.join(kept.select(id_col).distinct(), id_col, "left_anti")
