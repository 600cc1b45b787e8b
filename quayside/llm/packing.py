"""Harmonic packing of tokenized documents into training sequences.

Class ``k`` of harmonic packing holds the documents that fit ``k`` times, but
not ``k + 1`` times, into a sequence, and each of its sequences takes exactly
``k`` of them. What room they leave is filled from one document after another,
so only these are cut and a full sequence has no padding. A class needs no
knowledge of the others or of other workers: each task packs its own documents
and nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from quayside.llm.common import LATIN, BoundedCache, byte_symbols

# Pieces of one output batch.
BATCH_PIECES = 5_000
PIECE_FIELDS = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts under a lower-casing BPE tokenizer that drops white space.

    Such a tokenizer never joins anything across a space, so the ids of a
    text are those of its words. Words and their parts are kept while they
    are frequent. Words in Latin script are split here by the tokenizer's own
    pattern and go straight to its BPE model; all others take its full path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.parts = BoundedCache(self._part, 150_000)
        self.words = BoundedCache(self._word, 350_000)

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        if LATIN.fullmatch(word) and not self.special.search(word):
            word = word.lower()
            if word.isalpha():
                return self.parts[word]
            return b"".join(map(self.parts.__getitem__, self.pattern.findall(word)))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        symbols = part if part.isascii() else byte_symbols(part)
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()


@lru_cache(4)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, which a worker keeps between tasks."""
    return WordEncoder(path)


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Cut a length into whole sequences and descending powers of two."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1
    ]


class Piece(NamedTuple):
    """Consecutive tokens of one document, from its token ``start`` on."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece | None]:
        """The first ``length`` tokens, and the rest if there is one."""
        if self.length <= length:
            return self, None
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return self._replace(ids=head), self._replace(start=self.start + length, ids=tail)


def fill(room: int, pieces: Iterator[Piece]) -> tuple[list[Piece], Piece | None]:
    """Pieces that fill the room exactly while there are some, and the rest of the last one."""
    taken, rest = [], None
    while room and (piece := next(pieces, None)):
        part, rest = piece.cut(room)
        taken.append(part)
        room -= part.length
    return taken, rest


def harmonic_sequences(documents: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Group documents of at most ``capacity`` tokens into full sequences, by class.

    What is left at the end goes into the fewest sequences whose lengths are
    powers of two, so these need no padding either.
    """
    waiting = defaultdict(list)
    left, rest = [], None
    for document in documents:
        count = capacity // document.length
        waiting[count].append(document)
        if len(waiting[count]) < count:
            continue
        sequence = waiting.pop(count)
        room = capacity - sum(piece.length for piece in sequence)
        if room:
            taken, rest = fill(room, chain([rest] if rest else [], documents))
            sequence += taken
            room -= sum(piece.length for piece in taken)
        if room:  # no document is left to fill it
            left += sequence
        else:
            yield sequence
    left += [piece for pieces in waiting.values() for piece in pieces] + ([rest] if rest else [])
    total, rest = sum(piece.length for piece in left), None
    pieces = iter(left)
    for length in cut_lengths(total, capacity):
        sequence, rest = fill(length, chain([rest] if rest else [], pieces))
        yield sequence


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a file of the ``tokenizers`` library whose
    pretokenizer drops white space, readable on every worker; ``capacity`` is
    a power of two. Every document ends with ``end_id``. The result has one
    row for each piece: the id, ``start`` (tokens of its document before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Every
    token lies in exactly one piece, and every sequence is a power of two
    long. A null or empty text is the end token alone; repeated rows are
    packed each on their own. Other input columns are not read.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_field = source.schema["id"]
    id_type = to_arrow_type(id_field.dataType)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)

        def documents() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                    ids = encoder.ids(text.as_py() or "") + end
                    rest = Piece(doc_id, 0, ids, len(ids) // 4)
                    while rest:
                        piece, rest = rest.cut(capacity)
                        yield piece

        # Ids of different tasks differ in their upper bits.
        sequence_id = TaskContext.get().partitionId() << 33
        rows = []
        for sequence in harmonic_sequences(documents(), capacity):
            offset = 0
            for piece in sequence:
                length = piece.length
                rows.append((piece.doc_id, piece.start, length, piece.ids, piece.doc_tokens, sequence_id, offset))
                offset += length
            sequence_id += 1
            if len(rows) >= BATCH_PIECES:
                yield _batch(rows, id_type)
                rows = []
        if rows:
            yield _batch(rows, id_type)

    schema = f"id {id_field.dataType.simpleString()}, {PIECE_FIELDS}"
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
