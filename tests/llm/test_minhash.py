"""Similar shingle sets against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import minhash
from quayside.llm.minhash import ShingleHasher, signatures, similar_documents
from tests.llm.test_duplicates import components


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def expected(rows, size, percent):
    sets = [(i, shingles(text, size)) for i, text in rows]
    similar = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    return components([i for i, _ in rows], [(i, j) for i, a in sets for j, b in sets if i < j and similar(a, b)])


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def families():
    """Invented texts: a large family whose members are alike only through their original, small ones, and odd rows."""
    rng = random.Random(7)
    make = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    original = make(100)
    rows = [(500, " ".join(original)), *((i, edited(rng, original, 5)) for i in range(60))]
    for family in range(20):
        base = make(rng.randrange(1, 60))
        rows += [(1000 + 10 * family + k, edited(rng, base, k)) for k in range(5)]
    odd = [None, "", " \t\n", "one", "ONE", "one one", "one two", "one  two", "été été", "x " * 30_000]
    return rows + [(2000 + i, text) for i, text in enumerate(odd)]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_components_equal_brute_force(spark, size):
    rows = families()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bands string")
    found = similar_documents(docs, shingle=size).collect()
    assert {r.doc_id: r.component_id for r in found} == expected(rows, size, 80)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, size)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_members_meet_without_their_original_in_first_place(spark, monkeypatch):
    """A group that only its original connects is found as well if its buckets put another member first."""
    shared_buckets = minhash.shared_buckets

    def with_last_node_first(sets):
        members = shared_buckets(sets).drop("first")
        return members.join(members.groupBy("bucket").agg(F.max("node").alias("first")), "bucket")

    monkeypatch.setattr(minhash, "shared_buckets", with_last_node_first)
    rows = families()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs, shingle=2).collect()} == expected(rows, 2, 80)


def test_comparisons_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    """Invented copies of one text, many of them edited too much to be similar to it or to each other."""
    rng = random.Random(11)
    original = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    rows = [(0, " ".join(original)), *((i, edited(rng, original, 2 + i % 12)) for i in range(1, 400))]
    confirmed, compared = minhash.confirmed, []

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "confirmed", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs, shingle=2).collect()} == expected(rows, 2, 80)
    assert compared[0] <= minhash.BANDS * len(rows)  # with the first of each bucket
    assert sum(compared[1:]) < len(rows)


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, None), (None, "d e"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(str, (tuple(r) for r in similar_documents(docs, shingle=2).collect())))
    assert found == sorted(map(str, [
        (None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (None, 0, None, True), (None, 1, None, True), (4, 0, 4, True),
    ]))
    assert similar_documents(docs.where("false")).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(200):
        both, one, other = (rng.integers(0, 2**64, n, np.uint64) for n in (80, 10, 10))
        a, b = signatures([np.concatenate([both, one]), np.concatenate([both, other])])
        errors.append((a == b).mean() - 0.8)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < (0.8 * 0.2 / minhash.SLOTS) ** 0.5


def test_short_texts_equal_no_part_of_longer_ones():
    hasher = ShingleHasher(2)
    assert not set(hasher(b"one")) & set(hasher(b"one one"))
    assert len(hasher(b"a b a b a")) == 2
