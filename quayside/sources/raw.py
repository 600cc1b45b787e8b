"""Read the warehouse's raw tables (bronze history and landing lines).

A raw zone is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reading selects the declared columns, so scans prune
to what a plan uses and no schema is inferred from stray columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.entities import BY_BRONZE_TABLE, Entity
from quayside.functions.time import ts_literal

LANDING_LINES = "landing_lines"


class RawZone:
    """Bronze tables and landing lines stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def has(self, table: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return bool(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def bronze(self, entity: Entity) -> DataFrame:
        """The entity's bronze history with its declared columns and landed_at."""
        df = self.read(entity.bronze_table)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in entity.bronze_schema.fields])

    def stream(self, table: str, schema) -> DataFrame:
        """The table as a stream of arriving files (a single file or a folder).

        The path is written as a pattern matching the dataset itself, which
        Spark's file stream source accepts for either layout.
        """
        pattern = f"{self.root}/{table}.parque[t]"
        return self.spark.readStream.schema(schema).parquet(pattern)

    def landing_lines(self) -> DataFrame:
        return self.read(LANDING_LINES).select("object_name", "line_no", "line")


def landed_until(bronze: DataFrame, until: dt.datetime) -> DataFrame:
    """Bronze as it stood after the load of ``until``: rows landed by then."""
    return bronze.where(F.col("landed_at") <= ts_literal(until))


def entity_of(table: str) -> Entity:
    return BY_BRONZE_TABLE[table]
