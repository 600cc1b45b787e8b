"""The corpus pipeline on a few documents made for it."""

from __future__ import annotations

import random

import corpus_pipeline
from quayside.llm.common import materialize
from quayside.llm.queries import tokenizer_file


def test_each_stage_takes_its_documents_out(spark, tmp_path):
    chosen = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("ra", "to", "ni", "su")]
    prose = lambda n: " ".join(chosen.choice(words) for _ in range(n))
    item = prose(30)
    base = prose(600)
    near = base.split(" ")
    near[300] = "changed"
    texts = {1: prose(80), 2: "12 ?!", 3: None, 4: prose(60), 6: base, 7: " ".join(near), 8: prose(40) + " " + item, 9: prose(90)}
    texts[5] = texts[4].replace(" ", "  ")
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or ""), "x") for i, t in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars int, dropped_id string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, kept = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.collect()})
    assert kept == [{1, 4, 5, 6, 7, 8, 9}, {1, 5, 6, 7, 8, 9}, {1, 5, 6, 8, 9}, {1, 5, 6, 9}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 5, 6, 9}


def test_rows_with_null_shared_and_repeated_ids(spark, tmp_path):
    chosen = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("ra", "to", "ni", "su")]
    prose = lambda n: " ".join(chosen.choice(words) for _ in range(n))
    item, copied, repeated, base = prose(30), prose(60), prose(70), prose(3000)
    near = base.replace(base.split(" ")[300], "changed", 1)
    clean = {"null": prose(80), "shared": prose(90)}
    rows = [
        (None, clean["null"]), (None, copied), (None, copied), (None, item), (None, base), (None, near),
        (1, clean["shared"]), (1, item + " " + prose(5)), (2, repeated), (2, repeated),
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, left, str(tmp_path)), name)
    texts = ["near" if r.text in (base, near) else r.text for r in left.collect()]
    assert sorted(texts) == sorted([*clean.values(), copied, repeated, "near"])


def test_documents_without_any_language_label(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 ?!", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_tokenizer_files_exist():
    assert open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read(1) == "{"
