"""Exact deduplication as a stateful stream.

Each document arrives as a small entry: the digest of its text without white
space, a stable identifier and a locator of its content. The stream keeps one
state row per digest, on disk (RocksDB) and without expiry, so a copy is
found however much later it arrives. A digest alone decides nothing: texts
that hit a known digest are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import materialize
from quayside.session import scratch_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # An open store holds some megabytes of local disk, so each task closes its own.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
BLANKS = " \t\n\x0b\x0c\r"


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def grouped(entries: DataFrame, key: str) -> DataFrame:
    """For each key its size and ``best``, the entry that stays: most code points, then the smallest id."""
    best = F.min(F.struct((-F.col("chars")).alias("order"), "id", "locator"))
    return entries.groupBy(key).agg(best.alias("best"), F.count("*").alias("group_size"))


def track_groups(entries: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Follow a stream of entries and return the current group of every digest.

    ``entries`` is a streaming DataFrame of ``digest``, ``chars``, ``id`` and
    ``locator``. Called again with the same ``checkpoint`` and ``output``, it
    goes on from the state it left, so earlier documents are still known. The
    result has ``digest``, ``best`` (the entry that stays) and ``group_size``.
    """
    spark = entries.sparkSession
    groups = grouped(entries, "digest")

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch={batch}")

    append(spark.createDataFrame([], groups.schema), -1)
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        writer = groups.writeStream.outputMode("update").foreachBatch(append).trigger(availableNow=True)
        writer.option("checkpointLocation", checkpoint).start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    changes = spark.read.parquet(output)
    last = F.max_by(F.struct("best", "group_size"), "batch").alias("last")
    return changes.groupBy("digest").agg(last).select("digest", "last.*")


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """The group of equal texts of every document, and which document stays.

    Texts are equal if they are identical without ASCII white space; a null
    text counts as empty. Of equal texts, the one with the most code points
    stays, then the smallest id (null before all others). The result has one
    row per input row: the id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``keep_locator`` (the file that holds the kept text).
    Rows that repeat the kept id are all marked ``kept``. Other input columns
    are not read.
    """
    spark = docs.sparkSession
    text = docs[text_column]
    texts = docs.select(
        docs[id_column].alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.input_file_name().alias("locator"), without_blanks(text).alias("text"),
    ).withColumn("digest", digest(F.col("text")))
    arrivals = scratch_folder(spark, "arrivals")
    texts.withColumn("sha256", sha256(F.col("text"))).drop("text").write.parquet(arrivals)
    entries = spark.read.parquet(arrivals)
    groups = track_groups(
        spark.readStream.schema(entries.schema).parquet(arrivals),
        scratch_folder(spark, "dedup-state"), scratch_folder(spark, "dedup-groups"),
    )
    repeated = materialize(groups.where("group_size > 1"), "repeated")
    # Each task first reduces the copies it holds, so a frequent text costs no more than others.
    clashes = materialize(
        texts.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last"))
        .where("first <> last").select("digest"),
        "clashes",
    )
    found = entries.join(repeated.join(clashes, "digest", "left_anti"), "digest", "left")
    if not clashes.isEmpty():  # different texts share a digest: the texts themselves are the keys
        shared = texts.join(clashes, "digest", "left_semi").withColumn("sha256", sha256(F.col("text")))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            shared.join(grouped(shared, "text"), "text").select(*found.columns)
        )
    alone = F.col("best").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("best.id"))
    return found.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        F.when(alone, F.col("locator")).otherwise(F.col("best.locator")).alias("keep_locator"),
    )
