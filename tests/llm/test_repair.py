"""Repairs against a search over all edits. All chats here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from basketlake.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, chat string, replay int"
WHITE = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def _search(rows, faults):
    """Cheapest edits by cost, then text: best-first search over ``(cost, edits, turns done, roles so far)``."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if (at, roles[-1:], bool(roles)) in done:
            continue
        done.add((at, roles[-1:], bool(roles)))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(out)
        follow = "a" if roles[-1:] == "u" else "u"
        name = {"a": "assistant", "u": "user"}[follow]
        heapq.heappush(heap, (cost + 3, edits + "I", at, roles + follow, (*out, f"{name}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, roles + follow, (*out, f"{name}:{text}")))
                if role[:1] == follow or (role[:1] == "s" and not roles):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + role[:1], (*out, f"{role}:{text}")))


def _expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    faults = _faults(rows)
    cost, edits, text = _search(rows, faults)
    numbers = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        len(rows), max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ["blank", "duplicate", "truncated"]),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256(text.encode()).hexdigest(),
    )


def _chat(rng, turns):
    rows = []
    for turn in range(turns):
        role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
        rows.append((rng.choice([turn, turn, turn + 2, None]) if turns < 4 else turn * 2, role, rng.choice(["Yes.", "No", f"Fine {turn}!", f"Ünd {turn}?\n", " \t", None, f"so {turn}"])))
    return rows


def test_matches_search_over_all_edits(spark):
    rng = random.Random(3)
    chats = {i: _chat(rng, rng.choice([1, 2, 3, 5, 8, 13, 40])) for i in range(150)}
    for rows in chats.values():  # equal numbers and roles would leave the order open
        rows[:] = {(t, r): (t, r, x) for t, r, x in rows}.values()
        if len({(t is None, t, r or "") for t, r, _ in rows}) < len(rows):
            del rows[1:]
    chats[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    data = [(i, *row, "x", 1) for i, rows in chats.items() for row in rows]
    got = repair.repair_conversations(spark.createDataFrame(data, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: _expected(rows) for i, rows in chats.items()}


def test_copied_turns_and_empty_table(spark):
    row = (1, 0, "user", "Hello.", "x", 1)
    (got,) = repair.repair_conversations(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert (got.duplicate, got.gaps, got.audit) == (1, 0, "KDI")
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("turns", [40, 20_000])
def test_long_chats(turns):
    symbols = "".join(random.Random(turns).choices("uauauasoxUA", k=turns))
    cost, edits = repair.cheapest_repair(symbols)
    assert sum(edit != "I" for edit in edits) == turns
    assert cost == sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in edits) + sum(
        3 for s, e in zip(symbols, edits.replace("I", "")) if s.isupper() and e != "D"
    )
