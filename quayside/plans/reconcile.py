"""Compare the warehouse with the operational table, and repair what differs.

Rows that were deleted at the source, or that the extraction never saw, leave
no change time behind. They are found by comparing checksums of key ranges,
from wide ranges to narrow ones: only ranges that differ are looked into, and
rows are compared in the last ones alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.entities import ORDERS
from quayside.functions.time import ts_literal
from quayside.operators.dimensional import project_rename
from quayside.operators.incremental import upsert, with_audit
from quayside.plans.warehouse import FACT, Warehouse
from quayside.session import scratch_folder
from quayside.sources.bronze import BronzeTable
from quayside.sources.tables import run_id

# Keys that one checksum covers, at each step.
RANGE_WIDTHS = (1 << 16, 1 << 8)
DELETED, MISSING, ALTERED = "deleted", "missing", "altered"


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width)


def _checksums(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Row count and checksum of each key range. A database can answer this without sending its rows."""
    return rows.groupBy(_range(key, width).alias("range")).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*sorted(rows.columns))).alias("checksum")
    )


def differing_ranges(ours: DataFrame, theirs: DataFrame, key: str, width: int) -> DataFrame:
    """The key ranges (``range``) in which two tables differ, written to the shared folder."""
    a, b = _checksums(ours, key, width), _checksums(theirs, key, width)
    same = [F.coalesce(a[c], F.lit(0)) == F.coalesce(b[c], F.lit(0)) for c in ("rows", "checksum")]
    folder = scratch_folder(ours.sparkSession, "ranges")
    a.join(b, "range", "full").where(~(same[0] & same[1])).select("range").write.parquet(folder)
    return ours.sparkSession.read.parquet(folder)


def differences(
    warehouse: DataFrame, source: DataFrame, key: str, widths: Sequence[int] = RANGE_WIDTHS
) -> DataFrame:
    """Rows that differ between the warehouse and its source, one per key.

    Both have the same columns and unique numeric keys; rows without a key are
    ignored. ``difference`` is 'deleted' (only the warehouse has the key),
    'missing' (only the source has it) or 'altered'. The other columns hold
    the source's values.
    """
    ours, theirs = (t.select(*source.columns).where(F.col(key).isNotNull()) for t in (warehouse, source))
    for width in widths:
        ranges = differing_ranges(ours, theirs, key, width)
        ours, theirs = (t.join(ranges, _range(key, width) == ranges["range"], "left_semi") for t in (ours, theirs))
    columns = [c for c in source.columns if c != key]
    held = ours.select(key, F.struct(*columns).alias("held"))
    found = theirs.select(key, F.struct(*columns).alias("found"))
    difference = F.when(F.col("found").isNull(), DELETED).when(F.col("held").isNull(), MISSING).otherwise(ALTERED)
    return (
        held.join(found, key, "full").where(~F.col("held").eqNullSafe(F.col("found")))
        .select(key, difference.alias("difference"), *(F.col("found")[c].alias(c) for c in columns))
    )


def repair_orders(wh: Warehouse, bronze: BronzeTable, found: DataFrame, run_ts: dt.datetime) -> None:
    """Bring orders in line with the source, given their :func:`differences`.

    Missing and altered orders are added to bronze as new versions, and no
    history is deleted. Silver takes them over, also where they carry an old
    change time, and loses the deleted orders; so does the sales fact.
    """
    changed = found.where(F.col("difference") != DELETED).select(*ORDERS.columns)
    gone = found.where(F.col("difference") == DELETED).select(F.col(ORDERS.key).alias("gone"))
    versions = changed.select("*", ts_literal(run_ts).alias("landed_at"))
    bronze.append(run_id(run_ts), versions)
    for name, code in ((ORDERS.silver_table, ORDERS.silver_key), (FACT, "dd_code_order")):
        rows = wh.current(name)
        if rows is None:
            continue
        left = rows.join(gone, rows[code] == gone["gone"], "left_anti")
        if name == ORDERS.silver_table:
            left = upsert(left, with_audit(project_rename(changed, ORDERS.renames), run_ts), [code])
        wh.replace(name, left, run_ts)
