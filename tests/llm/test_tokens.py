"""Token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.packing import Piece, cut_lengths, harmonic_sequences, pack_sequences, word_encoder
from quayside.llm.queries import tokenizer_file, with_checksums
from quayside.llm.token_counts import PrefixCounter, longest_prefix, prefix_counter, token_counts

PARTS = [
    "don't", "we're", " ", "  ", "\n", "\n\n", "\t", "it'll've", "<|endoftext|>", "<|endof", "ééà", "日本語", "🙂👍🏽",
    "1234", "!!!", "==========", "hello", " world", "thhehaed", "İ", "ß", "\x1c", "\x85", "\xa0", "'r", "'", "\x00",
    "aaaaaaaaaaaa", "\r\n", "ſ", "</w>",
]


def odd_texts(count: int) -> list[str]:
    chosen = random.Random(7)
    return ["".join(chosen.choice(PARTS) for _ in range(chosen.randint(0, 9))) for _ in range(count)]


def test_every_prefix_is_counted_as_the_library_does():
    path = tokenizer_file("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), prefix_counter(path)
    for text in odd_texts(400):
        expected = [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert counter.counts(text).tolist() == expected, repr(text)


def test_accented_words_and_line_breaks_are_counted_without_splitting_by_the_full_pattern():
    path = tokenizer_file("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), PrefixCounter(path)
    split, whole = [], counter._steps
    counter._steps = lambda piece: split.append(piece) or whole(piece)
    text = "Un \u00e9l\u00e8ve \u00e9tait l\u00e0.\n\u00c9t\u00e9, hiver\net No\u00ebl!"
    assert counter.counts(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)
    assert split == ["Un"]


def test_long_runs_take_linear_time_and_budgets_are_answered():
    counter = prefix_counter(tokenizer_file("byte_bpe_50k.json"))
    for text in ("a" * 50_000, " " * 50_000):
        counts = counter.counts(text)
        fit = longest_prefix(counts, 100)
        assert counts[fit - 1] <= 100 and (counts[fit:] > 100).all()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, "", " ", *odd_texts(80), "word " * 5000, "same", "same"])]
    return spark.createDataFrame([*rows, (None, "no id", None)], "doc_id long, text string, n_tokens string").repartition(3)


def test_counts_of_odd_rows(docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in token_counts(docs, tokenizer_file("byte_bpe_50k.json"), 512).collect()}
    for row in docs.collect():
        text = row.text or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        got = found[row.doc_id]
        assert (got.n_bytes, got.n_tokens, got.over_limit) == (len(text.encode()), expected, expected > 512)


def test_packing_keeps_every_token_once_without_padding(docs):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.token_ids) == 4 * piece.length
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for row in docs.collect():
        own = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        assert [p.offset for p in sequence] == [sum(p.length for p in sequence[:i]) for i in range(len(sequence))]
        total = sum(p.length for p in sequence)
        assert total <= 64 and total & (total - 1) == 0


def test_packing_helpers_and_empty_table(spark, docs):
    assert cut_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]
    path = tokenizer_file("word_bpe_49k.json")
    assert pack_sequences(docs.limit(0), path).count() == 0 == token_counts(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), 9).count()
    one = with_checksums(pack_sequences(docs.where("text = ''"), path)).first()
    assert one.ids_crc32 == zlib.crc32(b"\x01\0\0\0")
    with pytest.raises(ValueError):
        pack_sequences(docs, path, capacity=100)


def test_word_ids_of_all_scripts():
    path = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), word_encoder(path)
    for text in odd_texts(500):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_tokenizer_folder_is_configured():
    assert os.path.dirname(tokenizer_file("x")) == os.environ["TOKENIZER_DIR"].rstrip("/")


def test_most_documents_stay_whole_in_their_class():
    lengths = [1 + (37 * i * i) % 90 for i in range(2_000)]
    whole = [Piece(i, 0, bytes(4 * n), n) for i, n in enumerate(lengths)]
    documents = [part for piece in whole for part in piece.cut(64) if part]
    sequences = list(harmonic_sequences(iter(documents), 64))
    sizes = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert sum(sizes) == sum(lengths) and sizes == cut_lengths(sum(lengths), 64)
    pieces = Counter(piece.doc_id for sequence in sequences for piece in sequence)
    fitting = [i for i, n in enumerate(lengths) if n <= 64]
    assert sum(pieces[i] == 1 for i in fitting) > 0.7 * len(fitting)
    assert list(harmonic_sequences(iter([]), 64)) == []
