"""Line dedup against a brute-force version, also after documents were added and removed."""

import random
import time

import numpy as np
import pytest

from basketlake.llm import lines

SCHEMA = "doc_id long, text string, key_a int, owner string"
BLANK = " \t\n\x0b\x0c\r"


def _expected(rows, within=None):
    """Texts by (id, text) after dropping, with the ids in ``within`` as the corpus."""
    holders = {}

    def key(line):
        k = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
        return k if len(k) >= 10 else None

    for i, text, *_ in rows:
        if i is not None and text is not None:
            for line in text.split("\n"):
                if key(line):
                    holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text, *_ in rows:
        kept = text
        if i is not None and text is not None:
            kept = "\n".join(x for x in text.split("\n") if not key(x) or min(holders[key(x)]) == i)
        out.append((i, kept))
    return sorted(out, key=repr)


def _corpus(n=120):
    rng = random.Random(5)
    pool = [f"{' ' * rng.randrange(3)}Läne number {k} of the pool{chr(9) * rng.randrange(2)}" for k in range(60)] + ["short", "", "ÄÖÜ"]
    rows = [(i, "\n".join(rng.choice(pool).upper() if rng.random() < 0.3 else rng.choice(pool) for _ in range(rng.randrange(8))), 1, "x") for i in range(n)]
    return rows + [(200, None, 1, None), (None, pool[0], 1, None), (201, "", None, None), rows[3], (202, f"{pool[1]}\n" * 5000, 1, "y")]


def _texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_matches_brute_force(spark):
    rows = _corpus()
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "key_a", "owner", "n_lines", "n_dropped"]
    assert _texts(got) == _expected(rows)


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_can_come_and_go(spark):
    rows = _corpus()
    first, later = rows[:50], [r for r in rows[50:] if r[0] not in {x[0] for x in rows[:50]}]
    index = lines.build_index(spark.createDataFrame(first, SCHEMA))
    index = lines.add_documents(index, spark.createDataFrame(later, SCHEMA))
    both = spark.createDataFrame(first + later, SCHEMA)
    assert _texts(lines.drop_repeated_lines(both, index=index)) == _expected(first + later)
    index = lines.remove_documents(index, spark.createDataFrame(later, SCHEMA))
    assert _texts(lines.drop_repeated_lines(spark.createDataFrame(first, SCHEMA), index=index)) == _expected(first)


def test_filters_grow_with_the_corpus(spark):
    few = spark.createDataFrame([(1, "the first line", 1, "x"), (2, "the first line", 1, "x")], SCHEMA)
    many = [(i, "\n".join(f"one of many lines {n}" for n in range(3000)), 1, "x") for i in (3, 4)]
    index = lines.add_documents(lines.build_index(few), spark.createDataFrame(many, SCHEMA))
    (row,) = index.filters.collect()
    assert not row.full and len(lines.CuckooFilter.from_bytes(row.filter).spare) == 0
    kept = lines.drop_repeated_lines(spark.createDataFrame(many, SCHEMA), index=index).collect()
    assert {r.doc_id: r.n_dropped for r in kept} == {3: 0, 4: 3000}


def test_time_grows_in_line_with_the_text(spark):
    def seconds(count):
        text = "\n".join(f"repeated line {n}" for n in range(count))
        kept = lines.drop_repeated_lines(spark.createDataFrame([(1, text, 1, "x"), (2, text, 1, "x")], SCHEMA))
        start = time.monotonic()
        assert [r.text for r in kept.select("doc_id", "text").orderBy("doc_id").collect()] == [text, ""]
        return time.monotonic() - start

    seconds(2000)
    assert seconds(80_000) < 4 * seconds(20_000) + 5


@pytest.mark.parametrize("room", [1, 5000])
def test_cuckoo_filter_never_misses_and_forgets(room):
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 6000)
    table = lines.CuckooFilter.sized_for(room if room > 1 else 40)
    part = keys[: 60 if room == 1 else 5000]
    table.add(part)
    table = lines.CuckooFilter.from_bytes(table.to_bytes())
    assert table.may_hold(part).all()
    assert table.may_hold(keys[5000:]).mean() < (0.05 if room > 1 else 0.2)
    table.discard(part[:30])
    assert table.may_hold(part[30:]).all()
    assert table.may_hold(part[:30]).mean() < 0.3
