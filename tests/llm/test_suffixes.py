"""Induced sorting against counting all substrings."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from basketlake.llm import suffixes


def _expected(segments, limit):
    counts = Counter(s[i : i + limit] for s in segments for i in range(len(s) - limit + 1))
    return [len(s) - i >= limit and counts[s[i : i + limit]] > 1 for s in segments for i in range(len(s) + 1)]


@pytest.mark.parametrize("held", [1 << 24, 50])
def test_equals_counting(monkeypatch, held):
    monkeypatch.setattr(suffixes, "MEMORY_TUPLES", held)
    monkeypatch.setattr(suffixes, "BLOCK", 37)
    rng = np.random.default_rng(5)
    for trial in range(150):
        letters = np.frombuffer(b"abcdefgh\x00\xfe"[: rng.integers(1, 11)], np.uint8)
        segments = [rng.choice(letters, rng.integers(0, 60)).tobytes() for _ in range(rng.integers(1, 12))]
        for _ in range(4):  # repeats across segments
            a = segments[rng.integers(len(segments))]
            segments.append(segments[0][:7] + a[rng.integers(0, len(a) + 1) :] + b"a" * int(rng.integers(0, 20)))
        limit = int(rng.choice([3, 8, 9, 20, 33]))
        text = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
        assert suffixes.repeated_starts(text, limit).tolist() == _expected(segments, limit), trial


def test_common_prefix_counts_whole_bytes():
    text = np.frombuffer(b"abcdefgh\x01abcdefgh\x02abcdefg\x7f\x80\x00\x00\x00\x00", np.uint8)
    a, b = np.meshgrid(np.arange(len(text)), np.arange(len(text)))
    got = suffixes.common_prefix(suffixes._words(text), a.ravel(), b.ravel(), 16).reshape(a.shape)
    data = text.tobytes()
    for i in range(20):
        for j in range(20):
            want = next((k for k in range(16) if max(i, j) + k >= len(data) or data[i + k] != data[j + k]), 16)
            assert got[i, j] == want or i == j


def test_memory_stays_near_the_size_of_the_text():
    text = np.random.default_rng(2).integers(97, 123, 1 << 20).astype(np.uint8)
    text[::500] = suffixes.END
    text[-1] = suffixes.END
    tracemalloc.start()
    try:
        suffixes.repeated_starts(text, 400)
        assert tracemalloc.get_traced_memory()[1] < 55 * len(text)
    finally:
        tracemalloc.stop()
