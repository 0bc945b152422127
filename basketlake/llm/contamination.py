"""Find benchmark items inside training documents, also edited or paraphrased copies.

One pass over the documents looks up every three-word sequence in the items'
sequences. Around each hit it cuts the passage in which the whole item would lie
and aligns it with the item word by word by the Smith-Waterman algorithm; the
score says how much of the item is there. It cannot exceed the share of the item's
words that occur in the passage at all, so most hits of everyday phrases are
settled by counting words. No document's result depends on other documents.

The items are sent to the tasks in blocks of bounded size. Passages are bounded
by the length of their item, never by that of the document.

Defined results: words are runs of letters, digits and underscores in lower case;
null and empty texts match nothing; items with fewer than three words are too
short to tell and match nothing; items with equal texts each match; rows equal
in id count as one document; rows without an id are never reported.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
SEED_WORDS = 3
#: Bytes of item text that one pass sends to every task.
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Alignments that numpy computes at once.
PAIRS_AT_ONCE = 2_000


class _Unknown(dict):
    """Word numbers; words of no item are -1."""

    def __missing__(self, word: str) -> int:
        return -1


class ItemBlock:
    """The word sequences of some items, for looking them up in documents."""

    def __init__(self, items: list[Row]):
        self.numbers: dict[str, int] = _Unknown()
        self.items: list[tuple[int, np.ndarray]] = []
        places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in WORDS.findall(text.lower())], np.int64)
            self.items.append((item, words))
        for row, (_, words) in enumerate(self.items):
            for offset, code in enumerate(self.codes(words).tolist()):
                places[code].append((row, offset))
        self.places = dict(places)
        self.known = np.array(sorted(places), np.int64)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """One number per three-word sequence, -1 where a word belongs to no item."""
        a, b, c = words[:-2], words[1:-1], words[2:]
        size = len(self.numbers)
        return np.where((a < 0) | (b < 0) | (c < 0), -1, (a * size + b) * size + c)

    def passages(self, text: str, least: float) -> Iterator[tuple[int, np.ndarray, int]]:
        """``(item row, passage, its first word)`` for each place that may hold ``least`` of an item."""
        words = np.array(list(map(self.numbers.__getitem__, WORDS.findall(text.lower()))), np.int64)
        if len(words) < SEED_WORDS or not len(self.known):
            return
        codes = self.codes(words)
        at = np.flatnonzero(codes >= 0)
        at = at[self.known[np.minimum(np.searchsorted(self.known, codes[at]), len(self.known) - 1)] == codes[at]]
        starts: dict[int, list[int]] = defaultdict(list)
        for place in at.tolist():
            for row, offset in self.places[int(codes[place])]:
                starts[row].append(place - offset)
        for row, found in starts.items():
            found.sort()
            item = self.items[row][1]
            length, low, high = len(item), found[0], found[0]
            for start in [*found[1:], 1 << 60]:
                if start - low > max(4, length // 4):
                    first = max(0, low - length // 4)
                    passage = words[first : high + length + length // 4 + 1]
                    if (Counter(item.tolist()) & Counter(passage.tolist())).total() / length >= least:
                        yield row, passage, first
                    low = start
                high = start


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the score of a full copy.

    All pairs are computed side by side, one anti-diagonal after the other.
    """
    n, m = max(map(len, items)), max(map(len, passages))
    left, right = np.full((len(items), n), -2), np.full((len(items), m), -1)
    for row, (item, passage) in enumerate(zip(items, passages)):
        left[row, : len(item)], right[row, : len(passage)] = item, passage
    before = last = np.zeros((len(items), n + 1), np.int32)  # by position in the item, 0 in front
    best = np.zeros(len(items), np.int32)
    for diagonal in range(n + m - 1):
        low, high = max(0, diagonal - m + 1), min(n, diagonal + 1)
        i = np.arange(low, high)
        same = left[:, i] == right[:, diagonal - i]
        now = np.zeros_like(last)
        step = before[:, i] + np.where(same, MATCH, MISMATCH)
        now[:, i + 1] = np.maximum(0, np.maximum(step, np.maximum(last[:, i], last[:, i + 1]) + GAP))
        best = np.maximum(best, now.max(1))
        before, last = last, now
    return best / (MATCH * np.array([len(i) for i in items]))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id_col, item_col, similarity, first_word)`` of every document that holds at least ``least`` of an item.

    ``similarity`` is 1 for a full copy; ``first_word`` counts the words before
    the passage. A document has one row per item, for the best passage.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text")
    ).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = max(1, -(-total // BLOCK_BYTES)), None
    for number in range(blocks):
        block = ItemBlock(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect())
        matches = _aligned(texts, block, least, dict(items.dtypes)["item"])
        found = matches if found is None else found.unionByName(matches)
    order = Window.partitionBy("doc_id", "item").orderBy(F.desc("similarity"), "first_word")
    best = found.withColumn("_place", F.row_number().over(order)).where("_place = 1")
    return best.select(F.col("doc_id").alias(id_col), F.col("item").alias(item_col), "similarity", "first_word")


def _aligned(docs: DataFrame, block: ItemBlock, least: float, item_type: str) -> DataFrame:
    """``(doc_id, first_word, item, similarity)`` of all passages that hold at least ``least`` of an item."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hits = [
                (number, *hit) for number, text in enumerate(frame["text"]) if text is not None
                for hit in shared.value.passages(text, least)
            ]
            hits.sort(key=lambda hit: len(hit[2]))
            for _, alike in groupby(hits, lambda hit: len(hit[2]).bit_length()):
                group = list(alike)
                for at in range(0, len(group), PAIRS_AT_ONCE):
                    owner, rows, passages, first = zip(*group[at : at + PAIRS_AT_ONCE])
                    pairs = [shared.value.items[row] for row in rows]
                    similarity = align([words for _, words in pairs], passages)
                    out = frame[["doc_id"]].iloc[list(owner)].assign(
                        first_word=first, item=[item for item, _ in pairs], similarity=similarity
                    )
                    yield out[similarity >= least]

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInPandas(search, f"doc_id {kind}, first_word long, item {item_type}, similarity double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold at least ``least`` of a benchmark item."""
    hits = benchmark_matches(docs, benchmark, least, id_col, text_col)
    return docs.join(hits.select(id_col).distinct(), id_col, "left_anti")
