"""Benchmark decontamination by templates.

A question copied with other numbers or names is still the same question.
Texts become templates: numbers, names of any length and units are replaced
by typed placeholders. Windows of template words are hashed, and documents are
joined with benchmark items on equal windows. A match counts only if its slots
are consistent: wherever the item repeats a value, the document repeats one
too. Windows of the words as they stand are compared as well, so copies are
found that keep the words but have few of them besides numbers and names.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.common import BoundedCache, materialize

# Units that take a placeholder after a number.
UNITS = set(
    "mm cm m km in ft mi mile miles g kg mg lb lbs oz ton tons l ml s sec second seconds min minute minutes h hour "
    "hours day days week weeks month months year years % percent degree degrees dollar dollars euro euros cent cents "
    "meter meters metre metres kilometer kilometers gram grams kilogram kilograms liter liters litre litres".split()
)
NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*%?")
MARKS = ".,;:!?\"'()[]{}<>*#«»“”‘’…-–—"
# What is known of a word, in the low bits of its code.
IS_NUMBER, IS_UNIT, IS_NAME, ENDS_SENTENCE, IS_MARK, FLAG_BITS = 1, 2, 4, 8, 16, 5
# Codes of the placeholders for a number, a unit and a name.
PLACEHOLDERS = np.array([xxh64_intdigest(kind, 1) for kind in ("<number>", "<unit>", "<name>")], np.uint64)
MIXER = np.uint64(0x9E3779B97F4A7C15)
# Words that a window must have besides placeholders.
PLAIN_WORDS = 3
# Items of fewer words occur in ordinary prose, so they must have a line to themselves.
WORDS_WITHIN_PROSE = 3
# Most benchmark windows that are sent to the workers at a time (8 bytes each).
WINDOWS_PER_PASS = 4_000_000
FILTER_BITS = 22


def _word_code(word: str) -> int:
    """A hash of the word in lower case, and its flags."""
    core = word.strip(MARKS)
    flags = ENDS_SENTENCE if word.rstrip("\"')]”’").endswith((".", "!", "?", ":")) else 0
    if NUMBER.fullmatch(core):
        flags |= IS_NUMBER
    if core.lower() in UNITS or word == "%":
        flags |= IS_UNIT
    elif not core:
        flags |= IS_MARK
    if core[:1].isupper() and core[1:].islower():
        flags |= IS_NAME
    return xxh64_intdigest(core.lower(), 1) >> FLAG_BITS << FLAG_BITS | flags


def template(text: str, known: BoundedCache) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's words and their codes; of its template the first word, the code and whether it is a slot, each.

    A run of name words is one slot.
    """
    words = text.split()
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    flags = codes & np.uint64((1 << FLAG_BITS) - 1)
    has = lambda flag: (flags & np.uint64(flag)) > 0
    after = lambda values, first: np.concatenate([[first], values[:-1]]).astype(bool) if len(values) else values
    number = has(IS_NUMBER)
    unit = has(IS_UNIT) & after(number, False)
    name = has(IS_NAME) & ~after(has(ENDS_SENTENCE), True) & ~unit & ~number
    literal = codes >> np.uint64(FLAG_BITS)
    codes = np.select([number, unit, name], list(PLACEHOLDERS), literal)
    slots = number | unit | name
    kept = ~has(IS_MARK)
    if not kept.all():
        words = [word for word, keep in zip(words, kept) if keep]
        literal, codes, slots, name = literal[kept], codes[kept], slots[kept], name[kept]
    starts = np.flatnonzero(~(name & after(name, False)))
    return words, literal, starts, codes[starts], slots[starts]


def window_hashes(codes: np.ndarray, size: int, templated: bool) -> np.ndarray:
    """The hash of every window of ``size`` words; those of other sizes or of the other kind differ."""
    count = max(0, len(codes) - size + 1)
    hashes = np.full(count, 2 * size + templated, np.uint64)
    for i in range(size):
        hashes = (hashes ^ codes[i : i + count]) * MIXER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def lines_of(length: int, text: str, known: BoundedCache) -> np.ndarray:
    """Where the lines of ``length`` words start, in words; marks alone are no words."""
    counts = np.array([sum(not known[word] & IS_MARK for word in line.split()) for line in text.splitlines()], np.int64)
    return (np.cumsum(counts) - counts)[counts == length]


def _windows(source: DataFrame, size: int, wanted=None, kinds: list[tuple[bool, int]] = ()) -> DataFrame:
    """Windows of the words and of the template, with slot values; of documents, only the wanted ones.

    Items shorter than ``size`` are one window. ``kinds`` tells which windows
    of documents to look at: whether of the template, and how many words.
    ``copy`` tells apart texts with the same id.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BoundedCache(_word_code, 100_000)  # of this task only
        if wanted is not None:
            keys = wanted.value
            near = np.zeros(1 << FILTER_BITS, bool)
            near[keys >> np.uint64(64 - FILTER_BITS)] = True
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                words, literal, starts, codes, slots = template(text, known)
                copy = None
                own = [(False, min(size, len(words))), (True, min(size, len(codes)) if len(words) >= size else 0)]
                for templated, length in own if wanted is None else kinds:
                    sequence = codes if templated else literal
                    if not 0 < length <= len(sequence):
                        continue
                    hashes = window_hashes(sequence, length, templated)
                    if wanted is None:
                        places = np.arange(len(hashes))
                    else:
                        places = np.flatnonzero(near[hashes >> np.uint64(64 - FILTER_BITS)])
                        at = np.minimum(np.searchsorted(keys, hashes[places]), len(keys) - 1)
                        places = places[keys[at] == hashes[places]]
                    if templated and len(places):
                        filled = np.concatenate([[0], np.cumsum(slots)])
                        places = places[length - (filled[places + length] - filled[places]) >= PLAIN_WORDS]
                    elif wanted is not None and len(places) and length < WORDS_WITHIN_PROSE:
                        places = np.intersect1d(places, lines_of(length, text, known))[:1]
                    elif length < size:  # a whole item, which one place shows as well as many
                        places = places[np.unique(hashes[places], return_index=True)[1]]
                    if len(places) and copy is None:
                        copy = xxh64_intdigest(text.encode("utf-8", "replace")) >> 1
                    for at in places.tolist():
                        values = []
                        for i in range(at, at + length) if templated else ():
                            if slots[i]:
                                end = starts[i + 1] if i + 1 < len(starts) else len(words)
                                values.append(" ".join(word.strip(MARKS).lower() for word in words[starts[i] : end]))
                        window = int(hashes[at].view(np.int64))
                        rows.append((doc_id, copy, window, at, templated, length, len(places), len(sequence), values))
            types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * 3,
                     pa.list_(pa.string())]
            columns = zip(*rows) if rows else [[]] * len(types)
            names = ["id", "copy", "window", "place", "templated", "size", "windows", "words", "slot_values"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        find, f"id {id_type}, copy long, window long, place long, templated boolean, size long, windows long, words long, "
        "slot_values array<string>",
    )


def _in_order(matches: list[dict]) -> list[dict]:
    """The most matches, given in the item's order, that the document has in the same order."""
    ends, last, before = [], [], []
    for number, match in enumerate(matches):
        at = bisect_left(ends, match["place"])
        ends[at:at + 1], last[at:at + 1] = [match["place"]], [number]
        before.append(last[at - 1] if at else None)
    chain, number = [], last[-1] if last else None
    while number is not None:
        chain.append(matches[number])
        number = before[number]
    return chain


def best_alignment(matches: list[dict], windows: int, reach: int, coverage: float) -> tuple[float, int] | None:
    """The greatest coverage of an item by matched windows, and how many slots have another value there.

    Windows count together at one offset between item and document, and with
    those up to ``reach`` words off it, as inserted and missing words move
    the rest. None if no consistent windows reach ``coverage``.
    """
    found = []
    by_item_place = defaultdict(list)
    for match in matches:
        by_item_place[match["item_place"]].append(match)
    places = sorted(by_item_place)
    for offset in {match["place"] - match["item_place"] for match in matches}:
        off = lambda match: abs(match["place"] - match["item_place"] - offset)
        nearest = [min(by_item_place[place], key=off) for place in places]
        for chosen in ([m for m in nearest if not off(m)], _in_order([m for m in nearest if off(m) <= reach])):
            slots = {pair for m in chosen for pair in zip(m["item_values"], m["slot_values"])}
            if len(chosen) >= coverage * windows and len(dict(slots)) == len(slots):
                found.append((len(chosen) / windows, -sum(a != b for a, b in slots)))
    return (max(found)[0], -max(found)[1]) if found else None


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 5,
    coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, word for word or re-parameterised.

    A document holds an item if at least ``coverage`` of the item's windows
    occur in it in the item's order, with at most half the item's length
    inserted or left out: either windows of its template, with consistent
    slots, or windows of its very words. An item of fewer than ``window``
    words must occur as a whole, and one of fewer than three words on a line
    of its own: "Yes" is no trace of a benchmark within a sentence. The result has one row for each such document
    and item: the id, the item's id, ``coverage`` and ``changed_slots`` (slots
    of the matched windows with another value than the item's). Clean
    documents have no row. Null and empty texts match nothing; rows with a
    null id are matched like others. Other input columns are not read.
    """
    spark = docs.sparkSession
    items = materialize(
        _windows(benchmark.select(benchmark[item_column].alias("id"), benchmark[item_text_column].alias("text")), window),
        "benchmark-windows",
    ).select(
        F.col("id").alias("item"), F.col("copy").alias("item_copy"), "window", F.col("place").alias("item_place"),
        "templated", "size", F.col("windows").alias("item_windows"), F.col("slot_values").alias("item_values"),
        F.greatest(F.lit(1), F.expr("words div 2")).alias("reach"),
    )
    kinds = [tuple(row) for row in items.select("templated", "size").distinct().collect()]
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    passes = max(1, math.ceil(items.count() / WINDOWS_PER_PASS))
    columns = ["id", "copy", "window", "place", "slot_values"]
    found = None
    for number in range(passes):
        part = items.where(F.pmod("window", F.lit(passes)) == number).select("window").distinct()
        keys = np.sort(np.array([row.window for row in part.toLocalIterator()], np.int64).view(np.uint64))
        if len(keys):
            matches = _windows(source, window, spark.sparkContext.broadcast(keys), kinds).select(*columns)
            found = matches if found is None else found.union(matches)
    if found is None:
        found = _windows(source.limit(0), window).select(*columns)

    @F.arrow_udf("coverage double, changed_slots int")
    def align(matches: pa.Array, windows: pa.Array, reach: pa.Array) -> pa.Array:
        best = [best_alignment(*row, coverage) for row in zip(matches.to_pylist(), windows.to_pylist(), reach.to_pylist())]
        columns = zip(*[pair or (None, None) for pair in best]) if best else ([], [])
        types = {"coverage": pa.float64(), "changed_slots": pa.int32()}
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    # Stretches of offsets overlap by half, so any offset is in one together with all that are within reach.
    stretch = F.floor((F.col("place") - F.col("item_place")) / (2 * F.col("reach")))
    match = F.struct("item_place", "place", "item_values", "slot_values")
    return (
        found.join(items, "window")
        .withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
        .groupBy("id", "copy", "item", "item_copy", "templated", "item_windows", "reach", "stretch")
        .agg(F.collect_set(match).alias("matches"))
        .where(F.size(F.array_distinct("matches.item_place")) >= coverage * F.col("item_windows"))
        .select("id", "item", align("matches", "item_windows", "reach").alias("best"))
        .where("best.coverage is not null")
        .groupBy("id", "item")
        .agg(F.max(F.struct("best.coverage", (-F.col("best.changed_slots")).alias("kept"))).alias("best"))
        .select(
            F.col("id").alias(id_column), F.col("item").alias(item_column), "best.coverage",
            (-F.col("best.kept")).alias("changed_slots"),
        )
    )
