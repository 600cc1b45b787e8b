"""Near-duplicate detection by SimHash and ball hashing.

Two fingerprints within an even distance of each other meet in the middle:
some variant lies within half the distance of both. Each fingerprint emits
all its variants within that half, and equal variants come together in one
shuffle. An odd distance leaves one bit over, so the variants are emitted
once for each of three blocks of bits left out: the block that holds a
differing bit takes it up. Meeting fingerprints are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quayside.llm.common import materialize
from quayside.llm.components import connected_components

HASH_SEED = 42
# Shingles whose bits are counted at a time.
SHINGLE_BLOCK = 1 << 16
# Fingerprints that emit their variants at a time.
VARIANT_BLOCK = 4096
# Blocks of bits left out in turn when the distance is odd.
ODD_BLOCKS = [(0, 22), (22, 43), (43, 64)]


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, zero without words.

    A-Z count as a-z, words are separated by ASCII white space, and a text of
    fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.frombuffer(b"".join(map(partial(xxh64_digest, seed=HASH_SEED), shingles)), np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(hashes[i : i + SHINGLE_BLOCK], axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), SHINGLE_BLOCK)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a signed 64-bit integer) of every whole text; null counts as empty."""
    source = docs.select(docs[id_column].alias("id"), docs[text_column].cast("binary").alias("text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(text.as_py() or b"", shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    return source.mapInArrow(hash_texts, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def _rotate(values: np.ndarray, by: int) -> np.ndarray:
    return values >> np.uint64(by) | values << np.uint64(64 - by) if by else values


def variant_masks(distance: int) -> list[tuple[int, np.uint64, np.ndarray]]:
    """For each block left out: how far to rotate it to the low bits, the bits that stay, and what to flip.

    The flips are rotated already and have the block's number in the place of
    the block, so variants of different blocks never meet.
    """
    masks = []
    for number, (low, high) in enumerate(ODD_BLOCKS if distance % 2 else [(0, 0)]):
        shown = [1 << i for i in range(64) if not low <= i < high]
        flips = [sum(c) for size in range(distance // 2 + 1) for c in combinations(shown, size)]
        masks.append((low, np.uint64(sum(shown)), _rotate(np.array(flips, np.uint64), low) | np.uint64(number)))
    return masks


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within a distance.

    Not every pair is returned, but any two fingerprints within the distance
    are connected by returned links, each of which is within it as well.
    """
    masks = variant_masks(distance)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), VARIANT_BLOCK):
                block = values[at : at + VARIANT_BLOCK]
                for low, shown, flips in masks:
                    variants = _rotate(block & shown, low)[:, None] ^ flips
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(variants.ravel().view(np.int64)),
                         pa.array(np.repeat(block, len(flips)).view(np.int64))],
                        ["variant", "fingerprint"],
                    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            found = list(_connect(group, distance))
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (
        prints.select("fingerprint")
        .distinct()
        .mapInArrow(emit, "variant long, fingerprint long")
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(meet, "a long, b long")
        .distinct()
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """For each batch of sorted rows, the groups of fingerprints that share a variant."""
    open_key, open_rows = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        values = values.view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        groups = []
        if keys[0] == open_key:
            open_rows.append(values[: ends[0]])
            starts, ends = starts[1:], ends[1:]
        if len(starts):
            groups.append(np.concatenate(open_rows) if open_rows else values[:0])
            open_key, open_rows = keys[-1], [values[starts[-1] :]]
            several = np.flatnonzero(ends[:-1] - starts[:-1] > 1)
            groups += [values[starts[i] : ends[i]] for i in several]
        yield groups
    if open_rows:
        yield [np.concatenate(open_rows)]


def _connect(groups: list[np.ndarray], distance: int) -> Iterator[tuple[int, int]]:
    """Links that span each group's fingerprints within the distance, without listing all pairs."""
    for left in groups:
        while left.size > 1:
            reached, left = [left[0]], left[1:]
            while reached and left.size:
                one = reached.pop()
                near = np.bitwise_count(left ^ one) <= distance
                for other in left[near]:
                    yield one, other
                reached.extend(left[near])
                left = left[~near]


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The near-duplicate component of every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits. The result has one row per input row: the id,
    ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest id that links reach, the document's own included. Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    Null ids have a component like others, whose smallest id ignores nulls.
    Other input columns are not read.
    """
    prints = materialize(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    components = materialize(connected_components(near_links(prints, distance)), "components")
    smallest = (
        prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
        .join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    of_component = smallest.groupBy("component").agg(F.min("id").alias("component_id"))
    of_print = materialize(
        smallest.join(of_component, "component").select("fingerprint", "component_id"), "component-ids"
    )
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
