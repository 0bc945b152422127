"""Line dedup that can be undone: exact reference tables behind sharded cuckoo filters.

A line is known by its key, the line without white space at its ends and with
A-Z in lower case. The index of a corpus has two parts, both dealt out by key:

* ``references``: one exact row per key and document, with the line numbers.
  Counting them tells how many documents hold a key and which owns it, the one
  with the smallest id.
* ``filters``: a cuckoo filter per shard with the keys that two or more
  documents hold. Unlike a Bloom filter it can forget a key.

Dropping repeated lines streams all references past the filter of their shard;
only the few that may be repeated join the exact counts. Adding or removing
documents changes the references and only those filter entries whose key passes
the border between one and two documents. After a removal, lines that are no
longer repeated come back, and the next document takes over orphaned lines.

Defined results: a null text stays null and has no line of its own to drop; an
empty text is one empty line; rows without an id are left alone; rows equal in
id count as one document; keys shorter than ``min_chars`` never count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import ROW_KEY, WHITE_SPACE, with_row_key
from basketlake.session import scratch_dir

KEY = ["key_a", "key_b"]
#: References per shard: keeps a filter at about one megabyte.
SHARD_ROWS = 1_000_000
#: Tasks that share the references of one shard, so that a line on a third of all documents is spread.
SLICES = 16
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit keys that may report a key it lacks (about 1 in 8,000) but never misses one.

    Each key leaves a 16-bit fingerprint in one of two buckets of four slots;
    a full bucket pushes a fingerprint on to its other bucket. What finds no
    place is kept in ``spare``, so adding never fails.
    """

    def __init__(self, slots: np.ndarray, spare: np.ndarray):
        self.slots, self.spare = slots, spare

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), np.zeros((0, 2), np.int64))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = keys.astype(np.int64).view(np.uint64)
        prints = ((bits >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        return prints, (bits & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.slots) - 1))

    def add(self, keys: np.ndarray) -> None:
        prints, bucket = self._places(keys)
        pick = np.random.default_rng(7)
        for _ in range(500):
            if not len(prints):
                return
            _, first = np.unique(bucket, return_index=True)  # one move per bucket at a time
            at, free = bucket[first], self.slots[bucket[first]] == 0
            slot = np.where(free.any(1), free.argmax(1), pick.integers(0, SLOTS, len(first)))
            pushed = self.slots[at, slot]
            self.slots[at, slot] = prints[first]
            rest, moved = np.delete(np.arange(len(prints)), first), pushed != 0
            prints = np.concatenate([prints[rest], pushed[moved]])
            bucket = np.concatenate([bucket[rest], self._other(pushed[moved], at[moved])])
        self.spare = np.concatenate([self.spare, np.stack([prints.astype(np.int64), bucket], 1)])

    def discard(self, keys: np.ndarray) -> None:
        """Forget keys that were added before."""
        prints, first = self._places(keys)
        for mark, a, b in zip(prints, first, self._other(prints, first)):
            for bucket in (a, b):
                hit = np.flatnonzero(self.slots[bucket] == mark)
                if len(hit):
                    self.slots[bucket, hit[0]] = 0
                    break
            else:
                hit = np.flatnonzero((self.spare[:, 0] == mark) & np.isin(self.spare[:, 1], (a, b)))
                self.spare = np.delete(self.spare, hit[:1], 0)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        second = self._other(prints, first)
        found = (self.slots[first] == prints[:, None]).any(1) | (self.slots[second] == prints[:, None]).any(1)
        for mark, bucket in self.spare:
            found |= (prints == mark) & ((first == bucket) | (second == bucket))
        return found

    def to_bytes(self) -> bytes:
        return np.int64(len(self.slots)).tobytes() + self.slots.tobytes() + self.spare.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets = int(np.frombuffer(data, np.int64, 1)[0])
        end = 8 + buckets * SLOTS * 2
        slots = np.frombuffer(data[8:end], np.uint16).reshape(-1, SLOTS).copy()
        return cls(slots, np.frombuffer(data[end:], np.int64).reshape(-1, 2).copy())


@dataclass(frozen=True)
class LineIndex:
    """``references`` (key_a, key_b, doc_id, row key, lines) and ``filters`` (shard, filter) of a corpus."""

    references: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int


def line_references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per document and line key of at least ``min_chars`` characters, with its line numbers."""
    blank = WHITE_SPACE.encode()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, digests, places = [], [], []
            for row, text in enumerate(batch.column("_text")):
                lines: dict[bytes, list[int]] = {}
                for number, line in enumerate(text.as_py().encode("utf-8", "replace").lower().split(b"\n")):
                    key = line.strip(blank)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        lines.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
                owner += [row] * len(lines)
                digests += lines.keys()
                places += lines.values()
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            of = batch.select(["doc_id", *ROW_KEY]).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *of.columns, pa.array(places, pa.list_(pa.int32()))],
                names=[*KEY, "doc_id", *ROW_KEY, "lines"],
            )

    rows = with_row_key(docs, id_col, text_col).where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("doc_id"), *ROW_KEY, F.col(text_col).alias("_text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(
        keys, f"key_a long, key_b long, doc_id {kind}, _row_a long, _row_b long, lines array<int>"
    )


def reference_counts(references: DataFrame) -> DataFrame:
    """``(key_a, key_b, owner, last)``: the smallest and the greatest document id that hold each key.

    Two ids that differ mean two or more documents. Both come from a partial
    aggregation, so a line on every document costs one row per task.
    """
    return references.groupBy(*KEY).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))


def _shard(shards: int) -> F.Column:
    return F.pmod(F.col("key_b"), F.lit(shards)).cast("int")


def _change_filters(filters: DataFrame | None, entering: DataFrame, leaving: DataFrame | None, shards: int) -> DataFrame:
    """New filters after keys entered and left; a shard's changes are bounded by its share of the keys."""
    changes = entering.select("key_a", _shard(shards).alias("shard"), F.lit(True).alias("enters"))
    if leaving is not None:
        changes = changes.unionByName(leaving.select("key_a", _shard(shards).alias("shard"), F.lit(False).alias("enters")))

    def build(shard: int, old: bytes | None, keys: pd.DataFrame) -> pd.DataFrame:
        enters = keys["enters"].to_numpy(bool)
        table = CuckooFilter.from_bytes(old) if old else CuckooFilter.sized_for(2 * int(enters.sum()))
        table.discard(keys["key_a"].to_numpy(np.int64)[~enters])
        table.add(keys["key_a"].to_numpy(np.int64)[enters])
        return pd.DataFrame({"shard": [shard], "filter": [table.to_bytes()], "full": [len(table.spare) > 0]})

    schema = "shard int, filter binary, full boolean"
    if filters is None:
        return changes.groupBy("shard").applyInPandas(
            lambda key, keys: build(key[0], None, keys), schema
        )
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        lambda key, old, keys: build(key[0], old["filter"][0] if len(old) else None, keys), schema
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> LineIndex:
    """Index all lines of ``docs``; both tables are stored in the shared scratch folder."""
    return _index_of(_stored(line_references(docs, id_col, text_col, min_chars), "line-references"), min_chars)


def _index_of(references: DataFrame, min_chars: int) -> LineIndex:
    """The index with filters of the right size for ``references``."""
    shards = max(1, -(-references.count() // SHARD_ROWS))
    repeated = reference_counts(references).where("owner != last")
    return LineIndex(references, _stored(_change_filters(None, repeated, None, shards), "line-filters"), shards, min_chars)


def _updated(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with new ``references``; ``touched`` names the keys whose documents changed.

    When a filter has no room left, all are made anew.
    """
    keys = touched.select(*KEY).distinct()
    shared = [
        reference_counts(r.join(keys, KEY, "left_semi")).where("owner != last").select(*KEY)
        for r in (index.references, references)
    ]
    filters = _stored(_change_filters(
        index.filters, shared[1].join(shared[0], KEY, "left_anti"), shared[0].join(shared[1], KEY, "left_anti"), index.shards
    ), "line-filters")
    if not filters.where("full").isEmpty():
        return _index_of(references, index.min_chars)
    return LineIndex(references, filters, index.shards, index.min_chars)


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index after ``docs``, whose ids it does not hold yet, joined the corpus."""
    new = _stored(line_references(docs, id_col, text_col, index.min_chars), "line-references")
    return _updated(index, index.references.unionByName(new), new)


def remove_documents(index: LineIndex, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
    """The index after the documents in ``ids`` left the corpus."""
    gone = ids.select(F.col(id_col).alias("doc_id")).distinct()
    left = _stored(index.references.join(gone, "doc_id", "left_anti"), "line-references")
    return _updated(index, left, index.references.join(gone, "doc_id", "left_semi"))


def _maybe_repeated(index: LineIndex) -> DataFrame:
    """References that pass the filter of their shard, streamed slice by slice with the filter in front."""
    rows = index.references.select(
        _shard(index.shards).alias("shard"), F.pmod("_row_a", F.lit(SLICES)).cast("int").alias("slice"),
        F.lit(None).cast("binary").alias("filter"), *KEY, "doc_id", *ROW_KEY, "lines",
    )
    filters = index.filters.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"), "filter",
        *(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[3:]),
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, table = None, None
        for batch in batches:
            place = batch.column("shard").to_numpy() * SLICES + batch.column("slice").to_numpy()
            heads = np.flatnonzero(batch.column("filter").is_valid().to_numpy(zero_copy_only=False))
            cuts = np.unique(np.concatenate([[0], heads, np.flatnonzero(np.diff(place)) + 1, [len(place)]]))
            keep = np.zeros(len(place), bool)
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start in heads:
                    of, table = place[start], CuckooFilter.from_bytes(batch.column("filter")[int(start)].as_py())
                    start += 1
                if table is not None and start < end and place[start] == of:
                    keep[start:end] = table.may_hold(batch.column("key_a")[start:end].to_numpy())
            yield batch.filter(pa.array(keep)).select(out_names)

    out = rows.select(*KEY, "doc_id", *ROW_KEY, "lines")
    out_names = out.columns
    dealt = rows.unionByName(filters).repartition("shard", "slice")
    return dealt.sortWithinPartitions("shard", "slice", F.col("filter").isNull()).mapInArrow(probe, out.schema)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, index: LineIndex | None = None
) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id also has.

    Adds ``n_lines`` (before) and ``n_dropped``. ``index`` is the index of the
    corpus that holds ``docs``; without one, ``docs`` are the corpus.
    """
    index = index or build_index(docs, id_col, text_col, min_chars)
    shared = reference_counts(index.references).where("owner != last").select(*KEY, "owner")
    dropped = (
        _maybe_repeated(index).join(shared, KEY).where("doc_id != owner")
        .groupBy(*ROW_KEY).agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_gone"))
    )
    # The lines are a column of their own, used more than once, so that Spark splits each text only once.
    lines = F.split(F.coalesce(text_col, F.lit("")), "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    kept = F.array_join(F.transform(stay, lambda at: F.get("_lines", at)), "\n")
    return (
        with_row_key(docs, id_col, text_col)
        .join(dropped.hint("shuffle_hash"), ROW_KEY, "left")
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept))
        .drop(*ROW_KEY, "_gone", "_lines")
    )
