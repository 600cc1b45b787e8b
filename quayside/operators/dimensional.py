"""Projection and unknown-member operators for dimensional models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def project_rename(df: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep, rename and order columns: ``[(source, target), ...]``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames])


def unknown_member(spark: SparkSession, schema_of: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """One row typed like ``schema_of`` with the given literal values."""
    cols = []
    for field in schema_of.schema.fields:
        value = values.get(field.name)
        cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return spark.range(1).select(*cols)


def with_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Prepend the unknown member (UNION ALL) to a dimension."""
    return unknown_member(dim.sparkSession, dim, values).unionByName(dim)
