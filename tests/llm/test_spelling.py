"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from campus_analytics.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("size", [64 << 20, 8])
def test_words_find_their_forms(spark, monkeypatch, size):
    """The smallest filters let every candidate through; the result stays."""
    monkeypatch.setattr(spelling, "FILTER_BYTES", size)
    rng = random.Random(2)
    counts = {"a": 5, "ab": 50, "z" * 100: 1, "z" * 99: 10, "ÿ" * 3: 4}
    for _ in range(250):
        counts["".join(rng.choices("abàÿ", k=rng.randint(2, 6)))] = rng.choice([1, 2, 10, 20, 100, 200, 5000])
    form, want = {}, {}
    neighbours = {w: [x for x in counts if near(w, x)] for w in counts}
    for word, others in neighbours.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, counts[word], len(neighbours[word]), counts.get(form.get(word)))
    words = spark.createDataFrame([(w, n, "mine") for w, n in counts.items()], "word string, n long, form string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(words).collect()}
    assert got == want and any(form.get(f) for f in form.values())


def test_words_are_counted(spark):
    texts = [None, "", "Ärger ÀBCDEFG àbcdefg x1abcdefgh", "abcdefgh ABCDEFGH-straße\nstraßen", "abcdefgh"]
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 7)
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, n string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == want


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
