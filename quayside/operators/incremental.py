"""Incremental-load operators: marks, change filters, dedup and upsert."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import FLOOR_MARK, ts_literal

AUDIT_CREATED = "audit_created_at"
AUDIT_UPDATED = "audit_updated_at"
# Places that the keys of a log's later runs are marked in, 64 to a row: about 16 MB at most.
KEY_SLOTS = 2**26


def high_water_mark(
    df: DataFrame | None, ts: str, floor: dt.datetime = FLOOR_MARK
) -> dt.datetime:
    """Greatest value of ``ts``, or ``floor`` for a missing or empty table.

    The scan reads this column alone, and one row comes back to the driver.
    """
    if df is None:
        return floor
    value = df.agg(F.max(ts).alias("m")).first()["m"]
    if value is None:
        return floor
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def changed_since(df: DataFrame, ts: str, mark: dt.datetime, cut_to_seconds: bool = False) -> DataFrame:
    """Rows whose ``ts`` is strictly after ``mark``; NULL times never pass.

    With ``cut_to_seconds`` the time is first cut to whole seconds, so a
    change inside the mark's own second is not taken. That test is written
    as ``ts >= mark_second + 1s``, a bare comparison Parquet and JDBC
    sources accept as a pushed filter.
    """
    if cut_to_seconds:
        whole = mark.replace(microsecond=0)
        return df.where(F.col(ts) >= ts_literal(whole + dt.timedelta(seconds=1)))
    return df.where(F.col(ts) > ts_literal(mark))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL is one key): the greatest by ``order``.

    Columns compare in the given order, NULL lowest, then the remaining
    columns break ties the same way, so the choice never depends on input
    order. The reduction is an aggregate, so each task pre-reduces its rows
    before the shuffle and a key holding a large share of rows stays cheap.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest]).select(*df.columns)


def with_audit(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stamp both audit columns with the run time."""
    stamp = ts_literal(run_ts)
    return df.withColumns({AUDIT_CREATED: stamp, AUDIT_UPDATED: stamp})


def _all_present(keys: Sequence[str], df: DataFrame | None = None) -> Column:
    cols = [df[k] if df is not None else F.col(k) for k in keys]
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond


def upsert(
    target: DataFrame | None, delta: DataFrame, keys: Sequence[str], null_is_a_key: bool = False
) -> DataFrame:
    """Merge ``delta`` (already stamped with the run's audit times) into ``target``.

    A delta row whose keys are all non-NULL and equal a target row replaces
    it but keeps the target's ``audit_created_at``; other delta rows are
    inserted; target rows absent from the delta stay; nothing is deleted.
    A NULL key never matches, so it is inserted again on every run, unless
    ``null_is_a_key`` lets it match like a value.
    """
    keys = list(keys)
    if target is None:
        return delta
    if null_is_a_key:
        same = lambda a, b: reduce(and_, [a[k].eqNullSafe(b[f"_{k}"]) for k in keys])
        marked = lambda df: df.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(AUDIT_CREATED).alias("_kept_created"))
        old, new = marked(target), marked(delta)
        joined = delta.join(old, same(delta, old), how="left")
        untouched = target.join(new, same(target, new), how="left_anti")
    else:
        old = target.where(_all_present(keys)).select(*keys, F.col(AUDIT_CREATED).alias("_kept_created"))
        joined = delta.join(old, on=keys, how="left")
        untouched = target.join(delta.where(_all_present(keys)).select(*keys), on=keys, how="left_anti")
    replaced = joined.withColumn(
        AUDIT_CREATED, F.coalesce(F.col("_kept_created"), F.col(AUDIT_CREATED))
    ).select(*delta.columns)
    return untouched.unionByName(replaced)


def resolve_latest(log: DataFrame, keys: Sequence[str], run_col: str = AUDIT_UPDATED) -> DataFrame:
    """Current rows of a table kept as a log of per-run upsert deltas.

    Each committed run holds the rows it upserted, stamped with its run
    time. A fully keyed row's current version is the one of its latest
    run, keeping the earliest ``audit_created_at`` of its versions; rows
    with a NULL key never matched and all stay. This equals applying the
    runs' upserts one after another.
    """
    keys = list(keys)
    rest = [c for c in log.columns if c not in keys and c not in (run_col, AUDIT_CREATED)]
    keyed = log.where(_all_present(keys))
    unkeyed = log.where(~_all_present(keys))
    latest = keyed.groupBy(*keys).agg(
        F.max(F.struct(F.col(run_col), *[F.col(c) for c in rest])).alias("_latest"),
        F.min(AUDIT_CREATED).alias("_first"),
    )
    resolved = latest.select(
        *keys,
        *[F.col(f"_latest.{c}").alias(c) for c in rest],
        F.col("_first").alias(AUDIT_CREATED),
        F.col(f"_latest.{run_col}").alias(run_col),
    )
    return resolved.select(*log.columns).unionByName(unkeyed.select(*log.columns))


def resolve_over_base(base: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows of a log whose first run, ``base``, holds most of them, once per key.

    This equals :func:`resolve_latest` over both, but only base rows that the
    later runs may have replaced are shuffled. The hashes of the later keys
    are marked in a table of bounded size, which every task gets; a base row
    whose hash has no mark is current as it is.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS)).alias("_slot")
    marks = (
        later.where(_all_present(keys)).select(slot)
        .groupBy(F.shiftright("_slot", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_slot & 63 as int)))").alias("_bits"))
    )
    looked_up = base.select("*", slot).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.expr("getbit(_bits, cast(_slot & 63 as int)) = 1"), F.lit(False))
    replaced = looked_up.where(marked).select(*base.columns)
    return looked_up.where(~marked).select(*base.columns).unionByName(resolve_latest(replaced.unionByName(later), keys))
