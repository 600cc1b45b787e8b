"""Maintenance rewrites of history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.entities import Entity
from quayside.sources.bronze import CREATED_DAY
from quayside.sources.tables import RunLogTable, run_id


def compact_history(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULLs equal); every distinct version stays.

    Rows that differ only in landed_at are different rows and both stay.
    Identical rows collapse in each task before the shuffle, which spreads
    rows by the hash of the whole row, so no key concentrates work.
    """
    return df.distinct()


def history_schema(entity: Entity) -> T.StructType:
    """The columns of a compacted table, which has no file to read them from while it has no rows."""
    return T.StructType([*entity.bronze_schema.fields, T.StructField(CREATED_DAY, T.DateType())])


def compact_bronze(history: DataFrame, entity: Entity, table: RunLogTable, run_ts: dt.datetime) -> DataFrame:
    """Rewrite a bronze table without repeated rows, partitioned by creation day.

    The rewrite commits as a base run: readers keep seeing the old runs
    until it is complete, then see only the rewrite.
    """
    rows = compact_history(history.select(*entity.columns, "landed_at")).withColumn(
        CREATED_DAY, F.to_date("created_at")
    )
    rid = table.commit(run_id(run_ts), rows, cluster_by=[entity.key], base=True)
    return table.read([rid]).select(*entity.columns, "landed_at")


# Reference SQL (DuckDB): the compacted table is the distinct rows of the history.
COMPACT_BRONZE_SQL = "SELECT DISTINCT * FROM bronze_order_details"
