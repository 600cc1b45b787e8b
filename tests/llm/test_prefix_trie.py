"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from quayside.llm import prefix_trie as tries
from quayside.llm.prefix_trie import member_digests, numbered, prefix_trie


def expected(conversations):
    """conversations: id -> list of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i in sorted(conversations):
        path = tuple(conversations[i])
        ends[path].append(i)
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {
        (members[n][0], len(n)): (
            members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], ends[n],
        )
        for n in members
    }


def found(turns, conversations=None):
    nodes, ends = prefix_trie(turns, conversations=conversations)
    at = defaultdict(list)
    for r in ends.collect():
        at[r.conv_id, r.depth].append(r.member)
    return {
        (r.conv_id, r.depth): (
            r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(at[r.conv_id, r.depth]),
        )
        for r in nodes.collect()
    }


def invented(longest):
    """Made-up chats that branch off each other at random turns."""
    rng = random.Random(longest)
    chats = {0: [("user", f"hello {i} there") for i in range(longest)]}
    for i in range(1, 40):
        start = chats[rng.choice(list(chats))]
        keep = rng.randrange(len(start) + 1)
        chats[i] = start[:keep] + [(rng.choice(["user", ""]), f"t {rng.randrange(3)}") for _ in range(rng.randrange(5))]
    return chats


@pytest.mark.parametrize("longest, block", [(6, 64), (70, 4), (130, 64)])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, longest, block):
    monkeypatch.setattr(tries, "SHORTEST_BLOCK", block)
    chats = invented(longest)
    rows = [(i, turn * 3, role or None, text, -1) for i, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(i,) for i in [*chats, None]], "conv_id long")
    assert found(turns, ids) == expected(chats)


def test_odd_turns_and_empty_tables(spark):
    rows = [
        (1, None, "user", "b"), (1, 0, None, None), (2, None, "user", "b"), (2, 5, "", ""), (2, 5, "", ""),
        (3, 1, "a", "bc"), (4, 1, "ab", "c"), (None, 1, "a", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {1: [("user", "b"), ("", "")], 2: [("user", "b"), ("", ""), ("", "")], 3: [("a", "bc")], 4: [("ab", "c")]}
    assert found(turns) == expected(chats)
    none = turns.where("false")
    assert found(none) == {}
    assert found(none, turns.select("conv_id")) == expected({i: [] for i in (1, 2, 3, 4)})


def test_positions_of_a_key_in_many_tasks(spark):
    rows = [(1 if i % 3 else i, i) for i in range(3000)]
    random.Random(2).shuffle(rows)
    places = numbered(spark.createDataFrame(rows, "k long, v long"), "k", "v").collect()
    by_key = defaultdict(list)
    for k, v in sorted(rows):
        by_key[k].append(v)
    assert {(r.k, r.v): r.position for r in places} == {(k, v): i for k, vs in by_key.items() for i, v in enumerate(vs)}


def test_member_digests(spark, monkeypatch):
    monkeypatch.setattr(tries, "TEXT_IDS", 7)
    rows = [(i % 2, i % 3, i) for i in range(200)]
    random.Random(3).shuffle(rows)
    ends = spark.createDataFrame(rows, "conv_id long, depth long, member long")
    for r in member_digests(ends).collect():
        ids = ",".join(str(i) for i in range(200) if (i % 2, i % 3) == (r.conv_id, r.depth))
        assert r.ends_sha256 == hashlib.sha256(ids.encode()).hexdigest()
