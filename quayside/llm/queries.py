"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import language_id
from quayside.llm.common import read_table
from quayside.llm.decontamination import contaminated_documents
from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.html_text import extract_text
from quayside.llm.minhash import similar_documents
from quayside.llm.packing import pack_sequences
from quayside.llm.secrets import find_secrets, span_text
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import near_duplicates
from quayside.llm.token_counts import token_counts
from quayside.llm.warc import read_archives, write_archives
from quayside.session import scratch_folder

TOKEN_BUDGET = 512
BASE_SECRETS = ("assign", "access", "hex")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and the prefix that fits 512 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_BUDGET)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_SECRETS],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return with_checksums(pack_sequences(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their token ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through web archives, equal payloads stored once. A null id stays null."""
    pages = read_table(spark, folder, "pages")
    archives = scratch_folder(spark, "archives")
    prefix = "urn:page:"
    write_archives(
        pages.select(
            F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("id"), F.col("page_id").alias("order"),
            F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"),
        ),
        archives,
    )
    page_id = lambda column: F.replace(column, F.lit(prefix), F.lit("")).try_cast("long")
    return read_archives(spark, archives).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds and held out on the fourth."""
    docs = read_table(spark, folder, "documents")
    held_out = language_id.fold("doc_id") == 2
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by SimHash fingerprints of three-word shingles within three bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by sets of two-word shingles that have at least 80% of their union in common."""
    return similar_documents(read_table(spark, folder, "documents"), shingle=2, percent=80)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts along a curve through source, language and length."""
    shards = assign_shards(read_table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
