"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (session, documents, folder of tables) and decides about
every document that the stage before it kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import language_id
from quayside.llm.common import materialize, read_table
from quayside.llm.decontamination import contaminated_documents
from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.packing import pack_sequences
from quayside.llm.queries import tokenizer_file
from quayside.llm.simhash import near_duplicates


# Tells the rows of a stage apart, whose doc_id may be null, shared or repeated. It sorts by doc_id first.
ROW_KEY = "__row_key"


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents, each with the place of its row in the files they are read from; others are written first."""
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select("*", F.struct("doc_id", *place).alias(ROW_KEY))
    except AnalysisException:
        return materialize(docs, "documents").select("*", F.struct("doc_id", *place).alias(ROW_KEY))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row key is not among the dropped ones, without the key.

    The dropped keys are written first, so Spark knows their size and sends
    them to the documents if they are few.
    """
    place = lambda df: [df[ROW_KEY]["file"], df[ROW_KEY]["row"]]
    file, row = place(dropped)
    dropped = materialize(dropped.select(file.alias("dropped_file"), row.alias("dropped_row")).distinct(), "dropped")
    file, row = place(docs)
    same = (file == dropped["dropped_file"]) & (row == dropped["dropped_row"])
    return docs.join(dropped, same, "left_anti").drop(ROW_KEY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter.

    If no document has a label, no language is learned and the letters alone decide.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter(docs["text"]))
    return docs.where(language_id.language(docs["text"], model)["lang_pred"] != language_id.UNDETERMINED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = _with_row_keys(docs)
    return _without(docs, exact_duplicates(docs, ROW_KEY).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    docs = _with_row_keys(docs)
    found = near_duplicates(docs, shingle=3, distance=3, id_column=ROW_KEY)
    return _without(docs, found.where(F.col(ROW_KEY) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _with_row_keys(docs)
    return _without(docs, contaminated_documents(docs, read_table(spark, folder, "benchmark"), id_column=ROW_KEY))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048 tokens."""
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each one's result written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
