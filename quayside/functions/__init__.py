"""Column expressions used across the warehouse (all JVM-side built-ins)."""

from quayside.functions.keys import foreign_key, surrogate_key, timestamp_key, timestamp_text
from quayside.functions.measures import allocate_evenly, line_amount
from quayside.functions.text import normalize_country
from quayside.functions.time import (
    FLOOR_MARK,
    due_run,
    month_start,
    parse_timestamp,
    truncate_timestamp,
)

__all__ = [
    "FLOOR_MARK",
    "allocate_evenly",
    "due_run",
    "foreign_key",
    "line_amount",
    "month_start",
    "normalize_country",
    "parse_timestamp",
    "surrogate_key",
    "timestamp_key",
    "timestamp_text",
    "truncate_timestamp",
]
