"""Sharding along a Hilbert curve.

Several metadata columns are quantised into cells of equal weight, and rows
are ordered by the place of their cell on a Hilbert curve. Neighbours on the
curve are neighbours in every dimension, so a run of it covers a small box:
files cut from the order have narrow ranges in all the columns, and filters
on any of them skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import materialize

ROW = 0x1FFFFFFFF  # bits of monotonically_increasing_id that count rows within a partition


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """The place of a grid point on the Hilbert curve through a cube of ``2**bits`` cells a side.

    From the top bit down, each level's sub-cube follows a Gray code in a
    frame that is turned to join the sub-cubes before and after it.
    """
    size, entry, direction, place = len(point), 0, 0, 0
    turn = lambda x, by: (x >> by | x << (size - by)) & ((1 << size) - 1)
    for level in reversed(range(bits)):
        corner = sum((value >> level & 1) << axis for axis, value in enumerate(point))
        gray = turn(corner ^ entry, (direction + 1) % size)
        step = 0
        while gray:
            step ^= gray
            gray >>= 1
        place = place << size | step
        start = 0 if step == 0 else 2 * ((step - 1) // 2)
        changed = lambda n: ((n ^ (n + 1)).bit_length() - 1) % size
        entry ^= turn(start ^ start >> 1, size - (direction + 1) % size)
        direction = (direction + (0 if step == 0 else changed(step if step & 1 else step - 1)) + 1) % size
    return place


def sortable(column: Column, kind: str) -> Column:
    """A number that orders like the column: strings by their first seven bytes, null before all."""
    if kind == "string":
        start = F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0")
        column = F.conv(start, 16, 10)
    return F.coalesce(column.cast("double"), F.lit(-1.0))


def curve_place(docs: DataFrame, dimensions: list[str], bits: int) -> Column:
    """The Hilbert index of each row's cell; cells are cut at quantiles of each dimension."""
    values = [sortable(docs[name], docs.schema[name].dataType.simpleString()) for name in dimensions]
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = docs.agg(*[F.percentile_approx(v, cuts, 1000) for v in values]).first()
    cell = F.lit(0)
    for value, found in zip(values, bounds):
        level = sum((F.when(value > bound, 1).otherwise(0) for bound in found or []), F.lit(0))
        cell = cell * (1 << bits) + level
    side = range(1 << bits)
    points = [()]
    for _ in dimensions:
        points = [(*point, i) for point in points for i in side]
    places = ",".join(str(hilbert_index(point, bits)) for point in points)
    return F.element_at(F.split(F.lit(places), ",").cast("array<int>"), cell.cast("int") + 1)


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    dimensions: tuple[str, ...] = ("source", "lang", "n_chars"),
    bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut the documents into runs of the curve whose row counts differ by one at most.

    The result has one row per input row: the id, ``size`` (UTF-8 bytes of
    the text and one more; null: one), ``text_crc32``, ``shard`` from 0 on
    and ``slot`` (the row's place in the shard, gapless from 0). Rows of one
    cell are in the order of their ids, so a cell of any weight can be cut.
    Nulls in a dimension come before all values.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(
        docs[id_column].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), curve_place(docs, list(dimensions), bits).alias("place"),
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(
        rows.repartitionByRange(partitions, "place", "id", "text_crc32").sortWithinPartitions("place", "id", "text_crc32")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33)).withColumn("row", F.col("row").bitwiseAND(ROW)),
        "curve-order",
    )
    counts = {r.part: r["count"] for r in ordered.groupBy("part").count().collect()}  # one row per partition
    before, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(part, 0)
    starts = F.split(F.lit(",".join(map(str, before or [0]))), ",").cast("array<long>")
    rank = F.element_at(starts, F.col("part").cast("int") + 1) + F.col("row")
    each, longer = divmod(total, shards)
    # The first shards take one row more.
    head = longer * (each + 1)
    shard = F.when(F.col("rank") < head, F.floor(F.col("rank") / (each + 1))).otherwise(
        longer + F.floor((F.col("rank") - head) / max(each, 1))
    )
    first = F.col("shard") * each + F.least("shard", F.lit(longer))
    return (
        ordered.withColumn("rank", rank).withColumn("shard", shard.cast("int"))
        .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("rank") - first).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, files: int, dimensions: tuple[str, ...], bits: int = 4) -> None:
    """Write documents as files that each cover a short run of the curve."""
    docs.withColumn("curve_place", curve_place(docs, list(dimensions), bits)).repartitionByRange(
        files, "curve_place"
    ).sortWithinPartitions("curve_place").drop("curve_place").write.parquet(path)
