"""Near-duplicate detection by SuperMinHash signatures, banding and exact verification.

Every shingle visits all slots of a signature in an order of its own, and its
rank in a slot grows with each visit. Ranks of one shingle in different slots
are thus correlated, which gives signatures a lower variance than independent
hashes, and a text is finished as soon as no later visit can lower any slot.

Signatures are cut into bands, and texts with an equal band share a bucket.
Buckets only propose links; each link is confirmed on the full sets. In a
bucket all members are compared with the best connected one first. Members that
this leaves apart from it meet the others by their rarest shingles, of which
similar sets must share one. So a group of near copies needs few comparisons
and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.common import BoundedCache, materialize, mix
from quayside.llm.components import connected_components

# 32 bands of 5 slots miss a pair of similarity 0.8 once in 300,000 times.
BANDS, BAND_SLOTS = 32, 5
# A prime, so that every stride leads through all slots; the last three belong to no band.
SLOTS = 163
# Shingles whose slots are filled at a time.
BLOCK_SHINGLES = 1 << 18
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Two keys of 64 bits tell the sets of any corpus apart.
SET_SEEDS = np.uint64(1), np.uint64(2)
SET_KEY = ["low", "high", "n_shingles"]


class ShingleHasher:
    """Distinct word shingles of texts as sorted 64-bit hashes."""

    def __init__(self, shingle: int):
        self.shingle = shingle
        self.words = BoundedCache(xxh64_intdigest)

    def __call__(self, text: bytes) -> np.ndarray:
        """A-Z count as a-z, white space is ASCII; fewer words than a shingle are one, none gives an empty set."""
        words = text.lower().split()
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        size = max(min(self.shingle, len(words)), 1)
        # Texts shorter than a shingle start elsewhere, so they equal no part of a longer one.
        shingles = np.full(max(len(words) - size + 1, 0), size, np.uint64)
        for i in range(size if len(words) else 0):
            shingles = mix(shingles * GOLDEN + hashes[i : len(words) - size + 1 + i])
        return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` ranks for each set of hashes."""
    ranks = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max)
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = (mix(shingles ^ GOLDEN) % np.uint64(SLOTS)).astype(np.int64)
    stride = 1 + (mix(shingles + GOLDEN) % np.uint64(SLOTS - 1)).astype(np.int64)
    for visit in range(SLOTS):
        seed = np.uint64((visit + 1) * int(GOLDEN) % 2**64)
        rank = np.uint64(visit << 56) | mix(shingles + seed) >> np.uint64(8)
        np.minimum.at(ranks, row * SLOTS + slot, rank)
        # A later visit ranks above this level, so it can only lower slots that are above it as well.
        unfinished = (ranks.reshape(-1, SLOTS).max(axis=1) >= np.uint64((visit + 1) << 56))[row]
        if not unfinished.any():
            break
        shingles, row, stride = shingles[unfinished], row[unfinished], stride[unfinished]
        slot = (slot[unfinished] + stride) % SLOTS
    return ranks.reshape(-1, SLOTS)


def band_hashes(ranks: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature; equal hashes of different bands do not occur in practice."""
    slots = ranks[:, : BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
    hashes = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), slots.shape[:2])
    for i in range(BAND_SLOTS):
        hashes = mix(hashes * GOLDEN + slots[:, :, i])
    return hashes


def _blocks(sets: Iterator[tuple[object, np.ndarray]]) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids, block, size = [], [], 0
    for one, shingles in sets:
        ids.append(one)
        block.append(shingles)
        size += len(shingles)
        if size >= BLOCK_SHINGLES or len(ids) >= 4096:
            yield ids, block
            ids, block, size = [], [], 0
    if ids:
        yield ids, block


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """Rows of unsigned hashes as lists of signed ones."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows).view(np.int64)))


def shingle_sets(docs: DataFrame, shingle: int, content: str) -> DataFrame:
    """The key of each text's set (``low``, ``high``, ``n_shingles``) and its ``bands`` or its ``shingles``.

    ``docs`` holds ``id`` and ``text``. Shingles are sorted 64-bit hashes.
    """
    source = docs.select("id", F.col("text").cast("binary").alias("text"))
    lists = {"bands": lambda sets: list(band_hashes(signatures(sets))), "shingles": lambda sets: sets}[content]

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(shingle)
        for batch in batches:
            rows = ((i, hasher(text.as_py() or b"")) for i, text in enumerate(batch.column("text")))
            for places, sets in _blocks(rows):
                low, high = (np.array([np.bitwise_xor.reduce(mix(s ^ seed)) for s in sets], np.uint64) for seed in SET_SEEDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(places)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                        pa.array([len(s) for s in sets], pa.int64()), _lists(lists(sets)),
                    ],
                    ["id", *SET_KEY, content],
                )

    schema = f"id {source.schema['id'].dataType.simpleString()}, low long, high long, n_shingles long, {content} array<long>"
    return source.mapInArrow(hash_texts, schema)


def sets_of(nodes: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """``node`` and ``shingles`` of the given nodes, from the text of one document (``id``) of each.

    Other documents may share that id; the key of their set tells them apart.
    """
    nodes = materialize(nodes.select("id", "node", *SET_KEY), "candidates")
    ids = nodes.select(F.col("id").alias("wanted")).distinct()
    texts = docs.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    found = shingle_sets(texts, shingle, "shingles").drop("id").join(nodes.drop("id"), SET_KEY)
    return materialize(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """The members of every bucket that holds several sets: ``bucket``, ``node``, ``n_shingles``, ``first`` and ``smallest``.

    ``smallest`` is the least ``n_shingles`` in the bucket. ``first`` is the member that shares buckets with most others. The original
    of a group of near copies is alike to each of them, so it comes out here
    and connects the group in one comparison each.
    """
    members = sets.select(F.explode("bands").alias("bucket"), "node", "n_shingles")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("n_shingles").alias("smallest"))
    members = materialize(members.join(sizes.where("size > 1"), "bucket"), "buckets")
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    first = members.join(shared, "node").groupBy("bucket").agg(F.max(F.struct("shared", "node"))["node"].alias("first"))
    return members.drop("size").join(first, "bucket")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose full sets have at least ``percent`` of their union in common."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def may_be_similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with at most ``common`` elements in common can be similar enough."""
    return 100 * common >= percent * (a + b - common)


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set that can be the rarest one it has in common with a similar set.

    The result has ``shingle``, ``node``, ``n_shingles`` and ``rest``, the number of shingles from this one
    on, in the order from rare to frequent and without those that no other set has.
    """
    each = sets.select("node", F.size("shingles").cast("long").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = each.join(shared, "shingle").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    rest = F.size("common") - F.col("place")
    places = ordered.select("node", "n_shingles", "common", F.posexplode("common").alias("place", "one"))
    return places.select("one.shingle", "node", "n_shingles", rest.alias("rest")).where(100 * F.col("rest") >= percent * F.col("n_shingles"))


def similar_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all nodes that links of the given similarity connect."""
    first = members.select(F.col("node").alias("first"), F.col("n_shingles").alias("first_shingles")).distinct()
    smaller = F.least("n_shingles", "first_shingles")
    pairs = (
        members.where("node <> first").select("first", "node", "n_shingles").distinct().join(first, "first")
        .where(may_be_similar(smaller, F.col("n_shingles"), F.col("first_shingles"), percent))
        .select(F.col("first").alias("a"), F.col("node").alias("b"))
    )
    components = materialize(connected_components(confirmed(pairs, sets, percent)), "components")
    label = lambda node: components.select(F.col("node").alias(node), F.col("component").alias(f"label_of_{node}"))
    labelled = members.join(label("node"), "node", "left").join(label("first"), "first", "left")
    # Of two members in different components, at least one is apart from the bucket's first.
    is_apart = F.coalesce("label_of_node", "node") != F.coalesce("label_of_first", "first")
    apart = materialize(labelled.where(is_apart).select("bucket", "node", "smallest"), "apart")
    if apart.isEmpty():
        return components
    near_apart = members.join(apart.select("bucket").distinct(), "bucket", "left_semi").select("node").distinct()
    rare = rare_shingles(sets.join(near_apart, "node", "left_semi"), percent)
    rare = materialize(rare.join(label("node"), "node", "left").withColumn("label", F.coalesce("label_of_node", "node")), "rare-shingles")
    seeking = (
        rare.join(apart.groupBy("node").agg(F.min("smallest").alias("smallest")), "node")
        .where(may_be_similar(F.col("rest"), F.col("n_shingles"), F.col("smallest"), percent))
    )
    others = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "n_shingles", "rest", "label")))
    pairs = (
        seeking.join(others, "shingle").where("label <> other_label")
        .where(may_be_similar(F.least("rest", "other_rest"), F.col("n_shingles"), F.col("other_n_shingles"), percent))
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .distinct()
    )
    links = confirmed(pairs, sets, percent).union(components.select("node", "component"))
    return materialize(connected_components(links), "components")


def similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have at least ``percent`` of their union in common.

    The result has one row per input row: the id, ``n_shingles`` (distinct
    shingles of the whole text), ``component_id`` (the smallest id that links
    reach, the document's own included) and ``kept`` (whether that is the
    document's own). A text with fewer words than a shingle is one shingle.
    Null, empty and blank texts have an empty set, are linked with nothing and
    stay. Null ids have a component like others, whose smallest id ignores
    nulls; rows that share the smallest id all stay. Other columns are not read.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    prints = materialize(shingle_sets(texts, shingle, "bands"), "signatures")
    # Documents with equal sets are one node from here on.
    nodes = prints.where("n_shingles > 0").groupBy(*SET_KEY).agg(F.first("bands").alias("bands"), F.min("id").alias("id"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    members = materialize(shared_buckets(nodes), "members")
    sets = sets_of(nodes.join(members.select("node").distinct(), "node", "left_semi"), texts, shingle)
    labelled = nodes.select("id", "node", *SET_KEY).join(similar_components(members, sets, percent), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = materialize(labelled.join(smallest, "component").select("component_id", *SET_KEY), "component-ids")
    found = prints.select("id", *SET_KEY).join(of_set, SET_KEY, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
