"""Remove every byte that lies in a long string which also starts elsewhere in the corpus.

Equal strings of ``length`` bytes must meet in one place although no machine can
hold all texts. Each start position is filed under an anchor: the sequence with
the smallest hash inside its string, and of the text next to it the half of the
string that all positions of its kind share. Equal strings have equal anchors.
Neighbouring positions share an anchor, so a text is filed as few, long pieces.

1. Only hashes travel at first: anchors that occur once cannot repeat.
2. Equal pieces (whole copies) are collapsed; one of each is cut from its text.
3. Pieces with equal anchors go to one shard. There all their suffixes are sorted
   (``suffixes``), a few anchors at a time, and neighbours that share ``length`` bytes are repeats.
4. The repeats are handed back to all documents with that piece.

Defined results: texts are judged as UTF-8 bytes, a null text as an empty one;
strings never run over the end of a text; rows equal in id and text are copies of
each other, so their repeats go in both; rows without an id take part like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import ROW_KEY, with_row_key
from basketlake.llm.suffixes import END, repeated_starts
from basketlake.session import scratch_dir

#: Bytes of an anchor sequence, text bytes in a shard, and start positions filed at once.
ANCHOR, SHARD_BYTES, STRETCH = 16, 8 << 20, 1 << 22
#: Bytes of short texts that are filed together: few enough for the processor's cache.
TOGETHER = 1 << 16
#: Bytes of a shard that are sorted at once, or one anchor's if it has more.
PORTION = 1 << 19


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    count = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _eights(part: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    out = np.empty(len(part) - 7, np.uint64)
    for at in range(8):
        out[at::8] = np.frombuffer(part, "<u8", (len(part) - at) // 8, at)
    return out


def file_pieces(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first start, number of starts, anchor hash)`` of the pieces that cover all start positions.

    A position's anchor is the least hash inside its string. What else its key
    covers is the half of the string behind the anchor or before it, whichever
    all positions at about that distance from the anchor have in common.
    """
    starts, counts, hashes, half = [], [], [], (length - ANCHOR) // 2
    low_bits = np.uint64((1 << 23) - 1)
    for begin in range(0, len(data) - length + 1, STRETCH):
        eight = _eights(data[begin : begin + STRETCH + length - 1])
        mixed = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(7)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        ranked = (mixed & ~low_bits) | np.arange(len(mixed), dtype=np.uint64)
        anchor = (_sliding_minimum(ranked, length - ANCHOR + 1) & low_bits).astype(np.int64)
        before = anchor - np.arange(len(anchor)) >= half
        first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (before[1:] != before[:-1])]))
        anchor, before = anchor[first] + begin, before[first]
        low, high = np.where(before, anchor - half, anchor), np.where(before, anchor + ANCHOR, anchor + length - half + 1)
        keys = map(xxhash.xxh3_64_intdigest, (data[a:b] for a, b in zip(low.tolist(), high.tolist())), before.tolist())
        hashes.append(np.fromiter(keys, np.uint64, len(first)))
        starts.append(begin + first)
        counts.append(np.diff(np.append(first, len(ranked) - length + ANCHOR)))
    if not starts:
        return (np.empty(0, np.int64),) * 3
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(hashes).view(np.int64)


def file_texts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``(text number, first start, number of starts, anchor hash, content hash)`` of the pieces of several texts.

    The texts are filed as one; starts whose strings run over the end of their text are cut off.
    """
    data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    starts, counts, keys = file_pieces(data, length)
    # A piece is shorter than the gap between the starts of two texts, so it has starts of one text at most.
    text, last = np.searchsorted(ends - length, starts), starts + counts
    begins = np.append(0, ends)[text]
    starts, last = np.maximum(starts, begins), np.minimum(last, np.append(ends, 0)[text] - length + 1)
    good = last > starts
    text, begins, starts, last, keys = text[good], begins[good], starts[good], last[good], keys[good]
    hashes = map(xxhash.xxh3_64_intdigest, (data[a:b] for a, b in zip(starts.tolist(), (last + length - 1).tolist())))
    content = np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
    return text, starts - begins, last - starts, keys, content


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """One row per piece: its document, first start, number of starts, anchor key and content hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, texts, size = [batch.column(c).to_numpy() for c in ROW_KEY], [], [], 0
            for row, text in enumerate(batch.column("_text")):
                data = (text.as_py() or "").encode("utf-8", "replace")
                if len(data) >= length:
                    rows.append(row)
                    texts.append(data)
                    size += len(data)
                if texts and (size >= TOGETHER or row == batch.num_rows - 1):
                    number, starts, counts, keys, content = file_texts(texts, length)
                    columns = [*(i[rows][number] for i in ids), starts, counts.astype(np.int32), keys, content]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[*ROW_KEY, "start", "n", "key", "content"])
                    rows, texts, size = [], [], 0

    return docs.select(*ROW_KEY, "_text").mapInArrow(split, "_row_a long, _row_b long, start long, n int, key long, content long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _cut_samples(docs: DataFrame, samples: DataFrame, length: int) -> DataFrame:
    """``(key, content, copied, bytes)``: the text of one piece of each content."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("_text"), batch.column("wanted")):
                data, rows = text.as_py().encode("utf-8", "replace"), wanted.as_py()
                texts = [data[r["start"] : r["start"] + r["n"] + length - 1] for r in rows]
                yield pa.RecordBatch.from_pydict({c: [r[c] for r in rows] for c in ("key", "content", "copied")} | {"bytes": texts})

    wanted = samples.groupBy("first._row_a", "first._row_b").agg(
        F.collect_list(F.struct(F.col("first.start").alias("start"), "n", "key", "content", "copied")).alias("wanted")
    )
    return docs.join(wanted.hint("shuffle_hash"), ROW_KEY).select("_text", "wanted").mapInArrow(
        cut, "key long, content long, copied boolean, bytes binary"
    )


def _repeats(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """``(key, content, low, high)``: runs of starts, counted from the piece's first, whose strings occur elsewhere."""

    def sort_together(rows: list[dict]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(row["bytes"] + bytes([END]) for row in rows), np.uint8)
        found, at = repeated_starts(text, length), 0
        out: list[list[int]] = [[], [], [], []]
        for row in rows:
            n = len(row["bytes"]) - length + 1
            here = np.concatenate([[False], found[at : at + n] | row["copied"], [False]])
            borders = np.flatnonzero(here[1:] != here[:-1]).tolist()
            for low, high in zip(borders[::2], borders[1::2]):
                for column, value in zip(out, (row["key"], row["content"], low, high)):
                    column.append(value)
            at += len(row["bytes"]) + 1
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["key", "content", "low", "high"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                # Equal strings have equal keys, so a portion may end wherever the key changes.
                if size >= PORTION and row["key"] != rows[-1]["key"]:
                    yield sort_together(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield sort_together(rows)

    return pieces.repartition(shards, "key").sortWithinPartitions("key").mapInArrow(sort, "key long, content long, low long, high long")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(row key, spans)``: the byte ranges of each text that strings of ``length`` occurring elsewhere cover.

    ``docs`` has the columns of ``ROW_KEY`` and ``_text``. Spans are in order and
    do not touch each other.
    """
    pieces = _stored(_pieces(docs, length), "text-pieces")
    shared = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key")
    pieces = _stored(pieces.join(shared, "key", "left_semi"), "shared-pieces")
    samples = _stored(
        pieces.groupBy("key", "content", "n").agg(
            (F.count(F.lit(1)) > 1).alias("copied"), F.min(F.struct(*ROW_KEY, "start")).alias("first")
        ), "sample-pieces",
    )
    size = samples.agg(F.sum(F.col("n") + length)).first()[0] or 0
    repeats = _repeats(_cut_samples(docs, samples, length), max(1, -(-size // SHARD_BYTES)), length)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for found in batch.column("found"):
                spans: list[list[int]] = []
                for low, high in sorted((r["low"], r["high"]) for r in found.as_py()):
                    if spans and low <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], high)
                    else:
                        spans.append([low, high])
                merged.append([{"low": a, "high": b} for a, b in spans])
            kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.select(ROW_KEY).columns, pa.array(merged, kind)], names=[*ROW_KEY, "spans"])

    covered = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length - 1).alias("high"))
    return (
        pieces.join(repeats, ["key", "content"]).groupBy(*ROW_KEY).agg(F.collect_list(covered).alias("found"))
        .mapInArrow(merge, "_row_a long, _row_b long, spans array<struct<low:long,high:long>>")
    )


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` (removed byte ranges), ``n_bytes`` before and ``kept``, the bytes that stay.

    A cut may fall inside a character, so ``kept`` is binary.
    """
    keyed = with_row_key(docs.drop("spans", "n_bytes", "kept"), id_col, text_col)
    spans = repeated_spans(keyed.select(*ROW_KEY, F.coalesce(text_col, F.lit("")).alias("_text")), length)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at"))

    def keep_up_to(state: F.Column, span: F.Column) -> F.Column:
        part = F.substring(data, (state["at"] + 1).cast("int"), (span["low"] - state["at"]).cast("int"))
        return F.struct(F.concat(state["kept"], part).alias("kept"), span["high"].alias("at"))

    def keep_rest(state: F.Column) -> F.Column:
        return F.concat(state["kept"], F.substring(data, (state["at"] + 1).cast("int"), F.octet_length(data)))

    return (
        keyed.join(spans.hint("shuffle_hash"), ROW_KEY, "left")
        .withColumn("n_bytes", F.octet_length(data).cast("long"))
        .withColumn("kept", F.when(F.col("spans").isNull(), data).otherwise(F.aggregate("spans", start, keep_up_to, keep_rest)))
        .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<low:long,high:long>>")))
        .drop(*ROW_KEY)
    )
