"""Reusable DataFrame operators. They know keys and column names, not retail."""

from quayside.operators.dimensional import project_rename, unknown_member, with_unknown_member
from quayside.operators.incremental import (
    changed_since,
    high_water_mark,
    latest_per_key,
    resolve_latest,
    resolve_over_base,
    upsert,
    with_audit,
)
from quayside.operators.quality import (
    check_not_null,
    check_unique,
    check_unique_combination,
    run_checks,
)

__all__ = [
    "changed_since",
    "check_not_null",
    "check_unique",
    "check_unique_combination",
    "high_water_mark",
    "latest_per_key",
    "project_rename",
    "resolve_latest",
    "resolve_over_base",
    "run_checks",
    "unknown_member",
    "upsert",
    "with_audit",
    "with_unknown_member",
]
