"""Timestamp parsing, truncation and the nightly run calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# The mark of an empty or missing table: nothing at or before it is ever
# extracted.
FLOOR_MARK = dt.datetime(2000, 1, 1, tzinfo=UTC)

# Nightly loads run at 01:00 UTC each day of this calendar.
FIRST_RUN = dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC)
LAST_RUN = dt.datetime(2024, 12, 31, 1, 0, tzinfo=UTC)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(col: Column | str) -> Column:
    """Text or timestamp to a timestamp cut to whole seconds; NULL on bad text."""
    return F.date_trunc("second", _col(col).try_cast("timestamp"))


def truncate_timestamp(col: Column | str, unit: str) -> Column:
    """Cut to 'day' (a date), or to 'hour' / 'second' / 'month' (a timestamp)."""
    if unit == "day":
        return F.to_date(_col(col))
    return F.date_trunc(unit, _col(col))


def month_start(col: Column | str) -> Column:
    """First instant of the timestamp's month (in the session zone, UTC)."""
    return F.date_trunc("month", _col(col))


def ts_literal(value: dt.datetime) -> Column:
    """A timezone-aware datetime as a timestamp literal."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value).cast("timestamp")


def due_run(updated_at: Column | str, first_run: dt.datetime = FIRST_RUN) -> Column:
    """The first nightly run strictly after a change time.

    Runs are daily at the clock time of ``first_run``; changes before the
    first run are due at the first run.
    """
    u = _col(updated_at)
    first = ts_literal(first_run)
    offset = F.make_dt_interval(F.lit(0), F.lit(first_run.hour), F.lit(first_run.minute), F.lit(0))
    # Shift so runs fall on midnight, take the day, then step to the next run.
    next_run = F.date_trunc("day", u - offset) + F.expr("INTERVAL 1 DAY") + offset
    return F.when(u.isNull(), F.lit(None).cast("timestamp")).when(u < first, first).otherwise(next_run)
