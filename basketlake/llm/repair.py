"""Repairs the structure of chats: the cheapest edits after which user and assistant take turns.

A repaired chat is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given the role user or assistant, deleted, or inserted
with an empty text. Blank and repeated turns have to go; a truncated one costs extra if
it stays.

The edits of a chat form a lattice: a node says how many turns are done and whose turn
came last, an arc is one edit with a whole-number cost. The auction algorithm finds the
shortest path. Every node has a price. A path starts at its origin and grows by the arc
that is cheapest together with the price of its head; where the node at its end is priced
below every way on, that price rises and the path shrinks by one node. A path that reaches
a settled node ends, and its origin is settled too. Origins lie ``STRETCH`` turns apart
and are taken from the end of the chat to its start, so paths stay short however long
the chat is. Afterwards exactly the arcs that cost the difference of their nodes' prices
can lie on a shortest path; following the least letter among them gives the first of all
cheapest repairs in alphabetical order.

Every chat passes through its task twice in order, first as one symbol per turn, then
with its texts, so a task holds a few dozen bytes per turn of one chat and no texts.

Defined results: null roles and texts count as empty; turns without a number come first;
turns with equal numbers are ordered by role, then by a hash of their text; rows without a
chat id form one chat; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Turns between the origins of two paths.
STRETCH = 4
#: What came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Symbols of turns: the initial of their role, in upper case if truncated; others and those that have to go.
OTHER, GONE = "o", "x"
COUNTS = ["turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
TEXTS = ["audit", "repaired_sha256"]


def _arcs(symbols: str, node: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next node)`` of every edit at ``node``; the node behind the last one is the end."""
    at, last = divmod(node, 4)
    arcs = [(INSERT, INSERT_COST, at * 4 + NEXT[last])]
    if at == len(symbols):
        return arcs + ([("", 0, node - last + 4)] if last in (START, ASSISTANT) else [])
    arcs.append((DELETE, DELETE_COST, node + 4))
    if symbols[at] != GONE:
        extra = TRUNCATED_COST if symbols[at].isupper() else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbols[at].lower())
        if role == NEXT[last] or (role == SYSTEM and last == START):
            arcs.append((KEEP, extra, at * 4 + 4 + role))
        arcs.append((REROLE, REROLE_COST + extra, at * 4 + 4 + NEXT[last]))
    return arcs


def _auction(symbols: str) -> list[int]:
    """Prices of all nodes; that of the start is the cost of the cheapest repair."""
    end = 4 * len(symbols) + 4
    price, settled = [0] * (end + 1), bytearray(end + 1)
    settled[end] = 1
    for turn in range(len(symbols) // STRETCH * STRETCH, -1, -STRETCH):
        behind = 4 * (turn + STRETCH)
        if behind < end:  # nothing before a settled turn can cost less than its cheapest node
            price[4 * turn : behind] = [min(price[behind : behind + 4])] * (4 * STRETCH)
        for origin in range(4 * turn, 4 * turn + 4):
            path = [origin]
            while not settled[path[-1]]:
                node = path[-1]
                best, head = min((cost + price[to], to) for _, cost, to in _arcs(symbols, node))
                if price[node] < best:
                    price[node] = best
                    if node != origin:
                        path.pop()
                else:
                    path.append(head)
            settled[origin] = 1
    return price


def _repair(symbols: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the first in alphabetical order if several cost the same."""
    price = _auction(symbols)
    end = len(price) - 1
    leads = bytearray(end + 1)
    leads[end] = 1

    def tight(node: int) -> list[tuple[str, int]]:
        return [(edit, to) for edit, cost, to in _arcs(symbols, node) if price[node] == cost + price[to] and leads[to]]

    for turn in range(len(symbols), -1, -1):
        for node in [*range(4 * turn, 4 * turn + 4)] * 2:  # an inserted turn leads to a node of the same turn
            leads[node] = leads[node] or bool(tight(node))
    node, edits = 0, []
    while node != end:
        edit, node = min(tight(node))
        edits.append(edit)
    return price[0], "".join(edits)


#: Short chats repeat the same few faults.
_repair_short = lru_cache(maxsize=100_000)(_repair)


def cheapest_repair(symbols: str) -> tuple[int, str]:
    """Cost and edits for a chat given as one symbol per turn."""
    return (_repair_short if len(symbols) <= 32 else _repair)(symbols)


class _Chat:
    """One chat while its rows pass by: first the symbols of all turns, then their texts."""

    def __init__(self, key):
        self.key, self.symbols, self.seen = key, [], set()
        self.turns = self.first = self.last = None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.before, self.edits = None, None

    def add(self, turn, initial: str, fault: str | None, key: tuple[int, int]) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = (self.turns or 0) + 1, turn
        fault = "duplicate" if fault != "blank" and key in self.seen else fault
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        symbol = initial if initial in ("s", "u", "a") else OTHER
        self.symbols.append(GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)

    def repair(self) -> None:
        self.cost, self.edits = cheapest_repair("".join(self.symbols))
        self.at, self.state, self.hash, self.written = 0, START, hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.written else "") + f"{role}:{text}").encode("utf-8", "replace"))
        self.written = True

    def _insert(self) -> None:
        while self.edits[self.at : self.at + 1] == INSERT:
            self.state = NEXT[self.state]
            self._write("user" if self.state == USER else "assistant", "")
            self.at += 1

    def replay(self, role: str, text: str) -> None:
        """Apply the edits up to the one of the next turn, which has this ``role`` and ``text``."""
        self._insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            self.state = SYSTEM if edit == KEEP and role[:1] == "s" else NEXT[self.state]
            self._write(role if edit == KEEP else "user" if self.state == USER else "assistant", text)

    def result(self) -> dict:
        self._insert()
        gaps = 0 if self.turns is None else self.last - self.first + 1 - self.turns
        return {
            "chat": self.key, "turns": len(self.symbols), "gaps": gaps, **self.counts, "cost": self.cost,
            "audit": self.edits, "repaired_sha256": self.hash.hexdigest(),
        }


def _fault(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(
    turns: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every chat.

    Returns ``chat_col``; ``turns``; ``gaps``, the numbers missing between the first and
    the last turn; how many turns are ``blank``, ``duplicate`` (role and text occurred
    before) or ``truncated`` (no full stop at the end), each under its first fault; how
    many neighbours have roles that may not follow each other (``illegal``); the ``cost``
    of the repair; ``audit``, its edits in order by their initials (keep, rerole, delete,
    insert); and the SHA-256 of the repaired chat, one ``role:text`` per turn.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(chat_col).alias("chat"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit(1), role, text).alias("hash_b"), text.alias("text"),
    )
    symbols = rows.withColumn("fault", _fault(F.col("text"))).withColumn("text", F.lit(None).cast("string"))
    both = symbols.withColumn("replay", F.lit(False)).unionByName(
        rows.withColumn("fault", F.lit(None).cast("string")).withColumn("replay", F.lit(True))
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, done, schema = None, [], None
        for batch in batches:
            schema = schema or pa.schema(
                [("chat", batch.column(0).type), *((c, pa.int64()) for c in COUNTS), *((c, pa.string()) for c in TEXTS)]
            )
            for key, turn, role, hash_a, hash_b, text, fault, replay in zip(*(column.to_pylist() for column in batch.columns)):
                if chat is None or (not replay and chat.edits is not None):
                    done += [chat.result()] if chat else []
                    chat = _Chat(key)
                if not replay:
                    chat.add(turn, role[:1], fault, (hash_a, hash_b))
                else:
                    if chat.edits is None:
                        chat.repair()
                    chat.replay(role, text)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        done += [chat.result()] if chat else []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    ordered = both.repartition("chat").sortWithinPartitions("chat", "replay", F.col("turn").asc_nulls_first(), "role", "hash_a", "hash_b")
    result = [f"chat {dict(rows.dtypes)['chat']}", *(f"{c} long" for c in COUNTS), *(f"{c} string" for c in TEXTS)]
    return ordered.mapInArrow(repair, ", ".join(result)).withColumnRenamed("chat", chat_col)
