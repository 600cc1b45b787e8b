"""Spelling variants of a corpus vocabulary, found through Bloom filters.

Two words are near if one inserted, deleted or replaced letter tells them
apart. Each word generates its edits and probes them against Bloom filters of
the whole vocabulary, which hold the words of each length in a range of blocks
of their own. Only edits that the filters know are joined with the vocabulary,
which removes the false ones.

The filters of all lengths follow each other in one row of blocks. It is sent
to the workers in windows of fixed size, each to the words whose edits may lie
in it, so memory is bounded for any vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import materialize, mix

# Letters of Western European words: A-Z in lower case, and U+00C0 to U+00FF as they are.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
# Different words counted in a task before it passes them on.
COUNTED_WORDS = 300_000
# Bits of a filter for each word. A block is one 64-bit integer, and a word sets up to four bits in its block.
BITS_PER_WORD = 32
WORD_BITS = 4
# Blocks that are sent to the workers at a time: 16 MB.
WINDOW_BLOCKS = 1 << 21
# Words whose edits are made at a time.
BLOCK_WORDS = 4096
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(text: str) -> str:
    """A-Z in lower case, other letters as they are."""
    return text.encode("utf-8", "replace").lower().decode()


def word_counts(docs: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` (occurrences) of all runs of letters with at least ``shortest`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall(lower_ascii(text.as_py() or "")))
                if len(counts) >= COUNTED_WORDS:
                    yield passed_on(counts)
                    counts = Counter()
        yield passed_on(counts)

    def passed_on(counts: Counter) -> pa.RecordBatch:
        long = [(word, n) for word, n in counts.items() if len(word) >= shortest]
        words, ns = zip(*long) if long else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(ns, pa.int64())], ["word", "n"])

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _letter_hashes(position: int, codes: np.ndarray) -> np.ndarray:
    """Letters hashed with their place. The hash of a word is their sum, so an edit changes it in a few terms."""
    return mix((codes << np.uint64(32)) + np.uint64(position + 1))


def _blocks_and_bits(hashes: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block and the bits of word hashes in a filter of ``blocks`` blocks that starts at block ``first``."""
    hashes = mix(hashes)
    block = np.int64(first) + ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros_like(hashes)
    for i in range(WORD_BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return block, bits


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Blocks of words of equal length, with their hashes by letter."""
    words = {}
    for word in batch.column("word").to_pylist():
        words.setdefault(len(word), []).append(word)
    for length, same in words.items():
        for i in range(0, len(same), BLOCK_WORDS):
            codes = _codes(same[i : i + BLOCK_WORDS])
            yield length, same[i : i + BLOCK_WORDS], codes


class Filters:
    """Where the Bloom filter of each word length lies in the row of blocks."""

    def __init__(self, words_by_length: dict[int, int]):
        self.ranges, self.blocks = {}, 0
        for length, words in sorted(words_by_length.items()):
            # A filter of few words has room to spare, so the many edits of long words hit it seldom.
            size = 64 + words * BITS_PER_WORD // 64
            self.ranges[length] = (self.blocks, size)
            self.blocks += size

    def lengths_in(self, start: int) -> list[int]:
        """The lengths whose filters reach into the window that starts at a block."""
        return [n for n, (first, size) in self.ranges.items() if first < start + WINDOW_BLOCKS and first + size > start]

    def window(self, words: DataFrame, start: int) -> np.ndarray:
        """The blocks of a window, filled by the words of the lengths in it."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, _, codes in _by_length(batch):
                    hashes = sum(_letter_hashes(i, codes[:, i]) for i in range(length))
                    block, bits = _blocks_and_bits(hashes, *self.ranges[length])
                    arrays = [pa.array(block - start), pa.array(bits.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(arrays, ["block", "bits"])

        filled = (
            words.where(F.length("word").isin(self.lengths_in(start)))
            .mapInArrow(set_bits, "block long, bits long")
            .where(F.col("block").between(0, WINDOW_BLOCKS - 1))
            .groupBy("block").agg(F.bit_or("bits").alias("bits"))
            .toArrow()  # at most one row for each block of the window
        )
        blocks = np.zeros(WINDOW_BLOCKS, np.uint64)
        blocks[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        return blocks


def _edits(codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The hashes of all words made by leaving out or replacing one letter.

    Yields the new length, the place of the edit, the hashes (a row for each
    word) and the letters put in (none for a deletion). Edits that change
    nothing, or repeat the edit before, have the hash zero. Words with a
    letter more are found from the other side.
    """
    length = codes.shape[1]
    here = [_letter_hashes(i, codes[:, i]) for i in range(length)]
    alphabet = np.array(list(map(ord, LETTERS)), np.uint64)
    whole = sum(here)
    before, after = np.zeros(len(codes), np.uint64), sum(_letter_hashes(i - 1, codes[:, i]) for i in range(1, length))
    for i in range(length):
        replaced = (whole - here[i])[:, None] + _letter_hashes(i, alphabet)
        yield length, i, np.where(codes[:, i, None] == alphabet, 0, replaced), alphabet
        repeats = codes[:, i] == codes[:, i - 1] if i else np.zeros(len(codes), bool)
        yield length - 1, i, np.where(repeats, 0, before + after)[:, None], alphabet[:0]
        before = before + here[i]
        if i + 1 < length:
            after = after - _letter_hashes(i, codes[:, i + 1])


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of vocabulary words that one edit tells apart."""
    spark = words.sparkSession
    lengths = words.groupBy(F.length("word").alias("length")).count()
    filters = Filters({row["length"]: row["count"] for row in lengths.toLocalIterator()})
    found = words.select("word", F.col("word").alias("near")).where("false")
    for start in range(0, filters.blocks, WINDOW_BLOCKS):
        reached = filters.lengths_in(start)
        window = spark.sparkContext.broadcast(filters.window(words, start))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = window.value
            for batch in batches:
                for _, same, codes in _by_length(batch):
                    pairs = []
                    for length, i, hashes, letters in _edits(codes):
                        if length not in filters.ranges:
                            continue
                        block, bits = _blocks_and_bits(hashes, *filters.ranges[length])
                        block -= start
                        inside = (block >= 0) & (block < WINDOW_BLOCKS) & (hashes != 0)
                        hits = inside & (known[np.where(inside, block, 0)] & bits == bits)
                        for row, column in zip(*np.nonzero(hits)):
                            letter = chr(letters[column]) if len(letters) else ""
                            pairs.append((same[row], same[row][:i] + letter + same[row][i + 1 :]))
                    if pairs:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*pairs))), ["word", "near"])

        edited = words.where(F.length("word").isin(reached) | (F.length("word") - 1).isin(reached))
        edits = materialize(edited.select("word").mapInArrow(probe, "word string, near string"), "edits")
        window.destroy()
        found = found.union(edits)
    exact = found.join(words.select(F.col("word").alias("near")), "near").select("word", "near")
    shorter = exact.where(F.length("near") < F.length("word"))
    return exact.union(shorter.select("near", "word"))


def spelling_groups(words: DataFrame, dominance: int = 10) -> DataFrame:
    """The usual spelling of every word of a vocabulary.

    ``words`` holds distinct ``word`` values of :data:`LETTERS` and their
    occurrences ``n``. The result adds ``n_near`` (near words), ``form`` (the
    near word with the largest ``n``, in a tie the first in code-point order,
    if it occurs at least ``dominance`` times as often; else null), ``form_n``
    and ``root`` (where following the forms ends; the word itself without a
    form). An empty vocabulary gives an empty result; null words are left out.
    Other columns are not read.
    """
    words = materialize(words.select("word", "n").where("word is not null"), "vocabulary")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (
        near_words(words).join(counts, "near").groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("negative"), "near")).alias("best"))
    )
    usual = -F.col("best.negative") >= dominance * F.col("n")
    groups = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.negative")).alias("form_n"),
        ),
        "spellings",
    )
    roots = materialize(_follow(groups.where("form is not null").select("word", F.col("form").alias("root"))), "roots")
    return groups.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _follow(roots: DataFrame) -> DataFrame:
    """Replace each word's root by the root of that, until none has a further one.

    Occurrences grow with each step, so the chains are short and end; each
    round doubles the steps taken.
    """
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(roots.join(further, "root", "left"), "roots")
        if joined.where("further is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
