"""Parallel extraction of changed rows from an operational database over JDBC.

The read is split into key ranges (one task per range) and carries the
change filter and the declared column list to the database, so only
changed rows of the needed columns cross the network.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.entities import Entity
from quayside.plans.ingest import extract_changed


def key_bounds(spark: SparkSession, url: str, table: str, key: str, options: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest key, computed by the database (one row back)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(url=url, dbtable=query, **options).load().first()
    lo, hi = row[0], row[1]
    return int(lo or 0), int(hi or 0)


def extract_changed_rows_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    entity: Entity,
    mark: dt.datetime,
    num_partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Changed rows of ``table`` after ``mark``, read in ``num_partitions`` key ranges.

    The range split uses the entity's key; rows with a NULL key fall in the
    first range, as Spark's JDBC source adds ``OR key IS NULL`` there. The
    comparison with the mark is a bare column predicate, which Spark pushes
    into each range's WHERE clause.
    """
    opts = dict(options or {})
    lo, hi = key_bounds(spark, url, table, entity.key, opts)
    source = (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=entity.key,
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(max(1, num_partitions)),
            **opts,
        )
        .load()
    )
    typed = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.schema.fields])
    return extract_changed(typed, entity, mark)
