"""Exact token counts of every prefix of a text, by dynamic programming.

In byte-pair encoding, the encoding of a prefix ends in exactly one token
``t`` that may follow the last token of the encoding before it: the pair
must survive encoding on its own. So the last token and the token count at
each position follow from earlier positions, in one pass. The resulting
table answers every question about truncation and token budgets without
encoding again.

Texts are cut at single spaces between words, which byte-level tokenizers
never join across, and the table of each distinct word is kept.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.common import LATIN, BoundedCache, byte_symbols

# White space as the tokenizer's split pattern understands it.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SINGLE_BREAK = re.compile(r"\S+\n\S+")
SPACE_RUN = re.compile(rf"[{WHITE_SPACE}]{{2,}}")
# The split pattern of byte-level BPE, applied here to Latin text only.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Contractions of two letters; cut after the first letter, they are two pretokens.
LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}
NEVER = float("inf")
ONE_MORE = array("h", [1]).tobytes()


class PrefixCounter:
    """Prefix token counts under one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {left + right: (left, right) for left, right in reversed(pairs)}
        self.tokens = ahocorasick.Automaton()
        for token in spec["model"]["vocab"]:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)"
        self.special = re.compile(f"({special})")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.edge = lru_cache(200_000)(self._edge)
        self.stands = lru_cache(200_000)(self._stands)
        self.by_word = BoundedCache(self._word)
        self.by_line_start = BoundedCache(self._line_start, 100_000)

    def counts(self, text: str) -> np.ndarray:
        """The token count of ``text[:i + 1]`` for every code point ``i``."""
        first, *rest = BETWEEN_WORDS.split(text)
        steps = b"".join([self._steps(first), *map(self.by_word.__getitem__, rest)])
        return np.frombuffer(steps, np.int16).cumsum(dtype=np.int32)

    def _word(self, word: str) -> bytes:
        """Changes of the count over a word that follows a space."""
        before, line, after = word.partition("\n")
        # A single line break between words is a token of its own.
        if line and SINGLE_BREAK.fullmatch(word) and not self.special.search(word):
            return self.by_word[before] + ONE_MORE + self.by_line_start[after]
        return self._letters("\u0120", word) or self._steps(" " + word)

    def _line_start(self, word: str) -> bytes:
        """Changes of the count over a word that follows a line break."""
        return self._letters("", word) or self._steps(word)

    def _letters(self, space: str, word: str) -> bytes | None:
        """The changes for a word of Latin letters with at most one closing mark, None for others."""
        if not word.isalpha():
            if word[-1:].isascii() and word[:-1].isalpha():  # one closing mark is one more token
                letters = self._letters(space, word[:-1]) if not space else self.by_word[word[:-1]]
                return letters and letters + ONE_MORE
            return None
        if word.isascii():
            counts = self._pretoken(space + word)
        elif LATIN.fullmatch(word):
            by_byte = self._pretoken(space + byte_symbols(word))
            counts = [by_byte[end - 1] for end in accumulate([1] * len(space) + [1 + (char > "\x7f") for char in word])]
        else:
            return None
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _steps(self, piece: str) -> bytes:
        """Changes of the count from one code point of a piece to the next."""
        counts = [0]
        parts = self.special.split(piece)
        for part, special in zip(parts[::2], [*parts[1::2], ""]):
            # Until its last character, a special token is ordinary text.
            own = self._ordinary(part + special)
            if special:
                own[-1] = (own[len(part) - 1] if part else 0) + 1
            before = counts[-1]
            counts += [before + n for n in own]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _ordinary(self, text: str) -> list[int]:
        """Prefix counts of a text without special tokens."""
        counts: list[int] = []
        before = 0
        for pretoken, chars in self._pretokens(text):
            by_byte = self._pretoken(pretoken)
            if chars in LONG_CONTRACTIONS:
                by_byte = [by_byte[0], 2, by_byte[2]]
            if len(chars) < len(pretoken):
                ends = accumulate(len(char.encode()) for char in chars)
                by_byte = [by_byte[end - 1] for end in ends]
            counts += [before + n for n in by_byte]
            before = counts[-1]
        # A prefix that ends with a run of white space has it as one pretoken;
        # a longer text gives the run's last character to what follows.
        for run in SPACE_RUN.finditer(text):
            start, end = run.span()
            if end < len(text):
                whole = "".join(pretoken for pretoken, _ in self._pretokens(run.group()))
                counts[end - 1] = (counts[start - 1] if start else 0) + self._pretoken(whole)[-1]
        return counts

    def _pretokens(self, text: str) -> list[tuple[str, str]]:
        """Pretokens as the symbols of their bytes, and as characters."""
        if LATIN.fullmatch(text, 1 if text[:1] == " " else 0):
            return [(byte_symbols(pretoken), pretoken) for pretoken in PATTERN.findall(text)]
        return [(symbols, text[start:end]) for symbols, (start, end) in self.split(text)]

    def _pretoken(self, symbols: str) -> list[int]:
        """Prefix counts of one pretoken, one entry for each byte."""
        if len(symbols) == 1:
            return [1]
        last, counts = [""], [0]
        found, stands = 0, self.stands
        for at, token in self.tokens.iter(symbols):
            if at < found:
                continue
            start = at + 1 - len(token)
            if not start or stands(last[start], token):
                last.append(token)
                counts.append(counts[start] + 1)
                found += 1
        return counts[1:]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at one side of a token while it is merged, each with the rank that ends it."""
        symbols = [(token, NEVER)]
        while len(token) > 1:
            rank = self.ranks[self.parts[token]]
            token = self.parts[token][side]
            symbols.append((token, rank))
        return symbols[::-1]

    def _stands(self, left: str, right: str) -> bool:
        """Whether two adjacent tokens stay apart: no merge across their border comes first."""
        lefts, rights = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            across = self.ranks.get((a, b), NEVER)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(lefts)
            else:
                b, b_ends = next(rights)


@lru_cache(4)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, which a worker keeps between tasks."""
    return PrefixCounter(path)


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """Code points of the longest prefix that encodes to at most ``budget`` tokens."""
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if fitting.size else 0


def token_counts(
    docs: DataFrame, tokenizer: str, budget: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token count of every whole text, and the prefix that fits a token budget.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library, readable on every worker. The result has one row for each input
    row, repeated ids included: the id, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more tokens than ``budget``) and ``fitting_chars`` (code
    points of the longest prefix within ``budget``). A null text counts as
    empty and has no tokens. Other input columns are not read.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                counts = counter.counts(text)
                total = int(counts[-1]) if text else 0
                rows.append((len(text.encode()), total, total > budget, longest_prefix(counts, budget)))
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    schema = f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return source.mapInArrow(count, schema).withColumnRenamed("id", id_column)
