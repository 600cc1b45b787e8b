"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quayside.session import scratch_folder

# Visible Latin characters, whose classes and lower case every library sees alike.
LATIN = re.compile(r"[!-~\xa1-\u017f]*")
# Byte-level vocabularies write these bytes as themselves and the others, in order, from U+0100 on.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in VISIBLE_BYTES)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the
    true size of the table, by which it picks broadcast or shuffle joins.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BoundedCache(dict):
    """Results of a function by argument, emptied whenever it reaches its limit.

    Words follow a skewed distribution, so the frequent ones return at once
    after each emptying, while memory stays bounded on any corpus.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest_key: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest_key = compute, limit, longest_key

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def byte_symbols(text: str) -> str:
    """The bytes of a text as byte-level vocabularies write them, one character each."""
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
