"""Exact and near-duplicate detection against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.exact_dedup import exact_duplicates, track_groups
from quayside.llm.simhash import near_duplicates, near_links, text_fingerprint
from quayside.session import scratch_folder


def components(nodes, linked):
    """The smallest node reachable from each, by brute force."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def within(values, distance):
    return [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]


ROWS = [
    (1, "a b  c"), (2, "ab\tc"), (3, "abc"), (4, None), (5, ""), (6, " \n "), (7, "ABC"), (8, "a\xa0b"), (9, "ab"),
    (10, "a b  c"), (11, "é" * 3000), (12, "é " * 3000), (13, "x"),
]


@pytest.mark.parametrize("digest", [None, lambda text: F.unhex(F.hex(F.length(text)))], ids=["sha256", "clashing"])
def test_exact_groups(spark, digest):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string")
    options = {"digest": digest} if digest else {}
    found = {r.doc_id: r for r in exact_duplicates(docs, **options).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in ROWS}
    assert len(found) == len(ROWS)
    for i, _ in ROWS:
        group = [(-len(t or ""), j) for j, t in ROWS if plain[j] == plain[i]]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (min(group)[1], len(group), min(group)[1] == i)
        assert row.text_sha256 == hashlib.sha256(plain[i].encode()).hexdigest()
    assert exact_duplicates(docs.limit(0), **options).count() == 0


def test_the_stream_remembers_earlier_documents(spark):
    schema = "digest string, chars int, id long, locator string"
    arrivals, state, output = (scratch_folder(spark, name) for name in ("arrivals", "state", "output"))
    for rows, expected in (
        ([("a", 3, 5, "f1"), ("b", 1, 6, "f1")], {"a": (5, 1), "b": (6, 1)}),
        ([("a", 3, 4, "f2")], {"a": (4, 2), "b": (6, 1)}),
        ([("b", 9, 9, "f3"), ("b", 2, 1, "f3")], {"a": (4, 2), "b": (9, 3)}),
    ):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(schema).parquet(arrivals)
        groups = track_groups(stream, state, output).collect()
        assert {g.digest: (g.best.id, g.group_size) for g in groups} == expected


def test_fingerprint_of_one_text():
    text = "One two\tTHREE four\n five é"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("O", "o").replace("THREE", "three"))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert text_fingerprint(text.encode(), 3) & (1 << 64) - 1 == expected
    assert text_fingerprint(b" \n", 3) == 0
    assert text_fingerprint(b"Just two", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest("just two", 42)


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_connect_all_fingerprints_within_the_distance(spark, distance):
    chosen = random.Random(distance)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        value = chosen.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(chosen.randint(1, distance + 1)):
                value ^= 1 << chosen.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(4)
    links = [(r.a, r.b) for r in near_links(prints, distance).collect()]
    near = set(within(signed, distance))
    assert {(min(link), max(link)) for link in links} <= near
    assert components(signed, links) == components(signed, near)


def test_near_duplicates_of_odd_rows(spark):
    chosen = random.Random(5)
    base = [f"w{chosen.randrange(900)}" for _ in range(400)]
    texts = [None, "", " ", "two words", "Two  Words", " ".join(base), " ".join(base).upper()]
    for _ in range(25):
        copy = list(base)
        for _ in range(chosen.randint(1, 3)):
            copy[chosen.randrange(400)] = f"w{chosen.randrange(900)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(50 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: text_fingerprint((t or "").encode(), 3) for i, t, _ in docs.collect()}
    linked = [(i, j) for i in prints for j in prints if i < j and ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == components(prints, linked)
    assert all(int(r.fingerprint, 16) == prints[i] & (1 << 64) - 1 for i, r in found.items())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [*chain, *((7, i) for i in range(8, 40)), (1, 1), (2, 3), (3, 2), (50, 7), (51, 50), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r.node: r.component for r in found} == components({n for pair in real for n in pair}, real)
    assert len(found) == len({r.node for r in found})
