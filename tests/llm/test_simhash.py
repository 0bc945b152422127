"""Fingerprints and components against plain-Python versions."""

import random
import re

import numpy as np
import xxhash

from basketlake.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(prints, radius):
    """Smallest reachable id per row over all pairs."""
    least = [i if i is not None else 10**9 for i, _ in prints]
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a][1] ^ prints[b][1]).bit_count() <= radius and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_documents_match_brute_force(spark):
    rng = random.Random(2)
    pool = ["Ä", "b c", "The", "d", "e,", "of", "xy"] + [f"w{i}" for i in range(80)]
    base = [[rng.choice(pool) for _ in range(150)] for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.004 * k else "edit" for w in b) for b in base for k in range(8)]
    texts += [None, "", " \n\t", "One", "one", "one two", "a b c", texts[0], "w " * 70_000]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t, "x", None) for i, t in enumerate(texts)] + [(None, texts[0], None, 1)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [(i, _fingerprint(t)) for i, t, *_ in rows]
    want = sorted(((i, f, c) for (i, f), c in zip(prints, _components(prints, 2))), key=repr)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == want
    assert len({c for *_, c in want}) < len(rows) - 20


def test_links_connect_chains_over_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 100)
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(4)
    prints = [int(x) for x in rng.integers(0, 2**63, 300)]
    for _ in range(300):
        prints.append(prints[rng.integers(len(prints))] ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    prints = sorted(set(prints))
    rows = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long"), 2)
    at = {p[0]: i for i, p in enumerate(rows)}
    roots = np.arange(len(rows))
    pairs = [(at[r.src], at[r.dst]) for r in links.collect()]
    roots = simhash._merge(roots, np.array([a for a, _ in pairs]), np.array([b for _, b in pairs]))
    assert roots.tolist() == _components(list(enumerate(prints)), 2)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "", 1), (2, "a b c d", "", 1), (9, "other words here now", "", 1), (None, "a b c d", "", 1)]
    kept = simhash.keep_representatives(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [2, 9, None]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
