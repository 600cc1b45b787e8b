"""Sharding along the Hilbert curve."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayside.llm.common import read_table
from quayside.llm.sharding import assign_shards, hilbert_index, write_shards
from quayside.session import scratch_folder


@pytest.mark.parametrize("size, bits", [(2, 1), (2, 4), (3, 2), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(size, bits):
    order = {hilbert_index(point, bits): point for point in product(range(1 << bits), repeat=size)}
    assert sorted(order) == list(range(1 << bits * size))
    for i in range(len(order) - 1):
        assert sum(abs(a - b) for a, b in zip(order[i], order[i + 1])) == 1


@pytest.mark.parametrize("count", [0, 1, 15, 16, 203])
def test_shards_are_even_and_slots_gapless(spark, count):
    rows = [(i, None if i % 7 == 0 else "é" * (i % 50), None if i % 5 == 0 else "s0", "en", i % 3 or None, 1) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, size int")
    found = assign_shards(docs.repartition(3)).collect()
    assert sorted(r.doc_id for r in found) == list(range(count))
    slots = defaultdict(list)
    for row in found:
        text = (rows[row.doc_id][1] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(16)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1


def test_files_have_narrow_ranges_in_every_dimension(spark, small):
    docs = read_table(spark, small, "documents")
    path = scratch_folder(spark, "shards")
    write_shards(docs, path, 8, ("lang", "n_chars"))
    written = spark.read.parquet(path)
    assert written.columns == docs.columns and written.exceptAll(docs).isEmpty()
    ranges = written.groupBy(F.input_file_name()).agg(
        F.count_distinct("lang").alias("languages"), (F.max("n_chars") - F.min("n_chars")).alias("width")
    )
    everything = docs.agg(F.count_distinct("lang"), F.max("n_chars") - F.min("n_chars")).first()
    mean = ranges.agg(F.avg("languages"), F.avg("width")).first()
    assert mean[0] < 0.75 * everything[0] and mean[1] < 0.5 * everything[1]
