"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from campus_analytics.llm.periodic_runs import WaveletTree, collapse_runs, find_runs


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        k = 0
        while k < len(words) - q:
            end = k
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - k >= max(least, 3 * q):
                found.setdefault((k, end + q - k), q)
            k = max(end, k + 1)
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def passage(rng: random.Random) -> list[int]:
    out = []
    for _ in range(rng.randint(0, 7)):
        block = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 12))]
        out += (block * 8)[: rng.randint(1, 7 * len(block))]
        if rng.random() < 0.3:
            out += out[-rng.randint(1, len(out)) :] * rng.randint(1, 3)
    return out


@pytest.mark.parametrize("least", [3, 5, 11, 24])
def test_every_run_is_found(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = [passage(rng) for _ in range(3)]
        first = np.cumsum([0, *map(len, texts)])
        want = [(first[k] + a, n, q) for k, t in enumerate(texts) for a, n, q in all_runs(t, least)]
        got = find_runs(np.array(sum(texts, []), np.uint64), np.repeat(range(3), [*map(len, texts)]), least)
        assert list(map(tuple, got.tolist())) == want


def test_short_periods_up_to_the_last_word():
    rng = random.Random(5)
    for _ in range(300):
        n, period = rng.randint(1, 60), rng.randint(1, 4)
        words = [k % period for k in range(rng.randint(1, 60))] + [7] * rng.randint(0, 2) + [k % period for k in range(n)] + [8] * rng.randint(0, 1)
        words += [k % period for k in range(rng.choice([n, 50]))]
        assert list(map(tuple, find_runs(np.array(words, np.uint64), np.zeros(len(words), int), 3).tolist())) == all_runs(words, 3)


def test_next_larger_value_in_a_range():
    rng = np.random.default_rng(1)
    values = rng.permutation(40)
    low, high = np.sort(rng.integers(0, 41, (2, 500)), axis=0)
    least = rng.integers(0, 41, 500)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert WaveletTree(values).successor(low, high, least).tolist() == want


def test_texts_are_collapsed(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "no no  no", "x " * 30_000, *(" ".join(f"w{x}\t" for x in passage(rng)) for _ in range(80))]
    texts += texts[-5:]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").split()
        want = [(0, 30_000, 1)] if len(words) == 30_000 else all_runs(words, 24)
        dropped = {k for a, n, q in want for k in range(a + q, a + n)}
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert collapse_runs(docs.limit(0)).count() == 0
