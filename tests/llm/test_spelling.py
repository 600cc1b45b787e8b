"""Spelling groups against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from quayside.llm import spelling
from quayside.llm.spelling import LETTERS, spelling_groups, word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, dominance=10):
    rows = {}
    for word, n in counts.items():
        others = sorted((other for other in counts if near(word, other)), key=lambda w: (-counts[w], w))
        form = others[0] if others and counts[others[0]] >= dominance * n else None
        rows[word] = [form, None, n, len(others), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in rows.items()}


def vocabulary():
    """Invented words with chains of misspellings, ties, doubled letters and very long words."""
    rng = random.Random(5)
    counts = {"aaaa": 2, "aaa": 30, "aa": 400, "a": 5000, "ab": 400, "ÿÀ×÷": 3, "ÿÀ×": 90, "q" * 3000: 2, "q" * 2999: 50}
    for _ in range(60):
        word, n = "".join(rng.choice("abcé") for _ in range(rng.randrange(3, 9))), 10 ** rng.randrange(1, 5)
        for _ in range(6):
            counts.setdefault(word, n)
            at, n = rng.randrange(len(word)), max(n // rng.choice([1, 5, 20]), 1)
            word = word[:at] + rng.choice(["", rng.choice(LETTERS), rng.choice(LETTERS) + word[at]]) + word[at + 1 :] or "x"
    return counts


def as_rows(result):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in result.collect()}


def test_groups_equal_brute_force(spark):
    counts = vocabulary()
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    found = as_rows(spelling_groups(words))
    assert found == expected(counts)
    assert found["aaaa"][:2] == ("aaa", "a")


def test_filters_in_several_windows(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WINDOW_BLOCKS", 150)
    counts = vocabulary()
    assert as_rows(spelling_groups(spark.createDataFrame([*counts.items()], "word string, n long"))) == expected(counts)


def test_word_counts(spark):
    texts = ["Straße STRASSE straße, Übung-Übung x1y", None, "", "ÉCOLE École", "z" * 100_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 2)
    assert {r.word: r.n for r in word_counts(docs, 2).collect()} == runs


def test_empty_vocabulary(spark):
    assert spelling_groups(word_counts(spark.createDataFrame([], "text string"), 1)).collect() == []
