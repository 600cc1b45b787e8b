"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights are
learned with the follow-the-regularised-leader rule (FTRL-Proximal), whose
elastic-net penalty keeps them sparse, and a temperature fitted on held-back
rows makes the scores honest probabilities.

Document frequencies come from every training row. The classifier itself is
fitted on a bounded number of rows per language, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 15
LONGEST_NGRAM = 3
MIXERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Code points that are featurised at a time.
TEXT_BLOCK = 1 << 20
UNDETERMINED = "und"
# Most rows per language that the classifier is fitted on, on average.
ROWS_PER_LANGUAGE = 1500
# FTRL: learning rate, its offset, and the weights of the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-4
EPOCHS = 3
TEMPERATURES = np.geomspace(0.05, 5, 80)


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in chars), np.uint32, 0x110000)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed n-grams of letters and word borders; all zero without a letter."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    if not (codes != 32).any():
        return counts
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    for at in range(0, len(codes), TEXT_BLOCK):
        block = codes[at : at + TEXT_BLOCK + LONGEST_NGRAM - 1]
        hashes = np.zeros(len(block), np.uint32)
        for size in range(1, LONGEST_NGRAM + 1):
            hashes = (hashes[: len(block) - size + 1] ^ block[size - 1 :]) * np.uint32(MIXERS[size - 1])
            own = hashes[:TEXT_BLOCK]
            counts += np.bincount(own >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their TF-IDF weights, of length one."""
    buckets = np.flatnonzero(counts)
    weights = (1 + np.log(counts[buckets])) * idf[buckets]
    weights /= np.sqrt((weights**2).sum()) or 1
    return buckets.astype(np.int32), weights.astype(np.float32)


@dataclass
class LanguageModel:
    """Learned languages, inverse document frequencies and weights (language by bucket)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` without a letter or without any learned language."""
        counts = ngram_counts(text or "")
        if not self.languages or not counts.any():
            return UNDETERMINED, 0.0
        buckets, values = weigh(counts, self.idf)
        scores = _softmax(self.weights[:, buckets] @ values)
        return self.languages[int(scores.argmax())], float(scores.max())


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> np.ndarray:
    """Weights (class by bucket) from rows of class, buckets and values."""
    z = np.zeros((classes, 1 << BUCKET_BITS))
    n = np.zeros_like(z)

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            label, buckets, values = rows[i]
            w = weights(z[:, buckets], n[:, buckets])
            error = _softmax(w @ values)
            error[label] -= 1
            gradient = error[:, None] * values
            rate = (np.sqrt(n[:, buckets] + gradient**2) - np.sqrt(n[:, buckets])) / ALPHA
            z[:, buckets] += gradient - rate * w
            n[:, buckets] += gradient**2
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes held-back labels most likely."""
    if not len(labels):
        return 1.0
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in TEMPERATURES]
    return float(TEMPERATURES[int(np.argmin(loss))])


def _inverse_frequencies(rows: DataFrame, total: int) -> np.ndarray:
    """From all rows, how rare each bucket is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen += ngram_counts(text.as_py()) > 0
        buckets = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(seen[buckets])], ["bucket", "docs"])

    found = np.zeros(1 << BUCKET_BITS)
    for bucket, docs in rows.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").sum("docs").collect():
        found[bucket] = docs
    return np.log((1 + total) / (1 + found)) + 1


def sample_chance(*columns: str) -> Column:
    """A number from 0 to 1 for each row, by a hash of its columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) / 1_000_000


def train(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from labelled rows; those with a null text or label teach nothing.

    Document frequencies cover all rows. The classifier is fitted on about
    ``rows_per_language`` whole texts of each language, chosen by a hash of
    id and text, a fifth of which set the temperature. Rows that repeat both
    are chosen together.
    """
    rows = rows.select(
        rows[id_column].alias("id"), rows[text_column].alias("text"), rows[label_column].alias("label")
    ).where("text is not null and label is not null")
    sizes = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(1 << BUCKET_BITS), np.zeros((0, 1 << BUCKET_BITS)))
    idf = _inverse_frequencies(rows, sum(sizes.values()))
    chance = sample_chance("id", "text")
    share = F.create_map(*[F.lit(x) for label in languages for x in (label, rows_per_language / sizes[label])])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                counts = ngram_counts(text.as_py())
                if counts.any():
                    known.append((languages.index(label), *weigh(counts, idf)))
        held, fitted = known[::5] if len(known) >= 50 else [], [r for i, r in enumerate(known) if len(known) < 50 or i % 5]
        weights = fit_ftrl(fitted, len(languages))
        scores = np.array([weights[:, buckets] @ values for _, buckets, values in held]).reshape(-1, len(languages))
        weights /= fit_temperature(scores, np.array([label for label, *_ in held], int))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])

    sample = rows.where(chance < share[F.col("label")]).select("label", "text").repartition(1)
    weights = np.frombuffer(sample.mapInArrow(fit, "weights binary").first().weights, np.float32)
    return LanguageModel(languages, idf, weights.reshape(len(languages), -1))


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of every whole text, as a struct.

    A null text, or one without a letter, is ``und`` with score 0. Only the
    text decides.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        languages, scores = zip(*found) if found else ([], [])
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return label(text)


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; a null text has none."""

    @F.arrow_udf("boolean")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], pa.bool_())

    return find(text)


def fold(id_column: str | Column, folds: int = 4) -> Column:
    """A row's fold from the CRC-32 of its id as text; null ids fall in that of the empty text."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds
