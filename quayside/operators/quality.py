"""Column checks run after every build; a failure reports, never rolls back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` (NULL a value) held by more than one row."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def _table_failures(name: str, df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """All checks of one table.

    With at most one uniqueness check, one grouped pass answers everything:
    group by the unique column, count rows and NULLs of the other columns
    per group (combined before the shuffle), then count repeated values and
    sum the NULLs. Otherwise each uniqueness check gets its own aggregate.
    """
    unique_cols = [c for c, k in checks if k == UNIQUE]
    null_cols = [c for c, k in checks if k == NOT_NULL]
    if len(unique_cols) == 1:
        key = unique_cols[0]
        others = [c for c in null_cols if c != key]
        groups = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(others)],
        )
        sums: list[Column] = [F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("u0")]
        entries = [(key, UNIQUE, "u0")]
        for i, c in enumerate(null_cols):
            if c == key:
                sums.append(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias(f"n{i}"))
            else:
                sums.append(F.coalesce(F.sum(f"_null{others.index(c)}"), F.lit(0)).alias(f"n{i}"))
            entries.append((c, NOT_NULL, f"n{i}"))
        row = groups.agg(*sums)
        stack = ", ".join(f"'{c}', '{k}', CAST({a} AS BIGINT)" for c, k, a in entries)
        out = row.selectExpr(f"stack({len(entries)}, {stack}) as (column_name, check_name, failures)")
        return out.select(F.lit(name).alias("table_name"), "column_name", "check_name", "failures")
    parts: list[DataFrame] = []
    if null_cols:
        counts: list[Column] = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(null_cols)]
        row = df.agg(*counts)
        stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(null_cols))
        parts.append(
            row.selectExpr(f"stack({len(null_cols)}, {stack}) as (column_name, failures)").withColumn(
                "check_name", F.lit(NOT_NULL)
            )
        )
    for c in unique_cols:
        parts.append(
            check_unique(df, c)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(c).alias("column_name"), "failures", F.lit(UNIQUE).alias("check_name"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("table_name"), "column_name", "check_name", "failures")


def run_checks(tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Evaluate ``checks`` ({table: [(column, 'unique'|'not_null')]}) on ``tables``.

    Returns one row per check: table_name, column_name, check_name,
    failures (NULL rows, or repeated non-NULL values) and passed.
    """
    out: DataFrame | None = None
    for name, cols in checks.items():
        part = _table_failures(name, tables[name], cols)
        out = part if out is None else out.unionByName(part)
    assert out is not None
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )
