"""Reference SQL (DuckDB dialect) for validating landed export lines.

DuckDB's json_type reports each field's JSON kind, which states the same
validity rule as the Spark loader: integers as JSON integers, timestamps as
ISO-8601 text with an offset, Price as a number or decimal text, text as
strings; absent or null fields are fine and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

from quayside.entities import ALL, ORDER_DETAILS
from quayside.plans.oracle_sql import gold_ctes

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _field_ok(field: T.StructField) -> str:
    kind = f"json_type(j, '$.\"{field.name}\"')"
    text = f"json_extract_string(j, '$.\"{field.name}\"')"
    dtype = field.dataType
    if isinstance(dtype, T.LongType):
        ok = f"{kind} IN ('BIGINT', 'UBIGINT')"
    elif isinstance(dtype, T.TimestampType):
        ok = f"({kind} = 'VARCHAR' AND regexp_matches({text}, '{_ISO}') AND TRY_CAST({text} AS TIMESTAMPTZ) IS NOT NULL)"
    elif isinstance(dtype, T.DecimalType):
        ok = f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({kind} = 'VARCHAR' AND TRY_CAST({text} AS DECIMAL(38,9)) IS NOT NULL))"
    else:
        ok = f"{kind} = 'VARCHAR'"
    return f"({kind} IS NULL OR {kind} = 'NULL' OR {ok})"


def _valid_expr() -> str:
    cases = " ".join(
        f"WHEN '{e.name}' THEN " + " AND ".join(_field_ok(f) for f in e.schema.fields) for e in ALL
    )
    return f"COALESCE(json_type(j) = 'OBJECT' AND CASE entity {cases} ELSE false END, false)"


CLASSIFIED = f"""
SELECT *, (NOT is_blank AND {_valid_expr()}) AS is_valid FROM (
  SELECT object_name, line_no, line,
         regexp_extract(object_name, 'export/([^/]+)/result_[^/]*_(\\d{{8}}T\\d{{6}})', 1) AS entity,
         strptime(regexp_extract(object_name, 'export/([^/]+)/result_[^/]*_(\\d{{8}}T\\d{{6}})', 2), '%Y%m%dT%H%M%S')::TIMESTAMP AT TIME ZONE 'UTC' AS landed_at,
         regexp_matches(line, '^\\s*$') AS is_blank,
         TRY_CAST(line AS JSON) AS j
  FROM landing_lines)"""

LOAD_LANDING_LINES_SQL = f"""
SELECT object_name, line_no,
  {", ".join(f"CAST(json_extract(j, '$.{f.name}') AS BIGINT) AS {f.name}" for f in ORDER_DETAILS.schema.fields if isinstance(f.dataType, T.LongType))},
  TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ) AS created_at,
  TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
  landed_at
FROM ({CLASSIFIED}) WHERE is_valid AND entity = 'order_details'"""

QUARANTINE_LANDING_LINES_SQL = f"""
SELECT object_name, line_no, entity, line FROM ({CLASSIFIED}) WHERE NOT is_blank AND NOT is_valid"""

LANDING_LOAD_REPORT_SQL = f"""
SELECT object_name, any_value(entity) AS entity, any_value(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE is_blank) AS blank, count(*) FILTER (WHERE NOT is_blank AND NOT is_valid) AS invalid,
       count(*) - count(*) FILTER (WHERE is_blank) - count(*) FILTER (WHERE NOT is_blank AND NOT is_valid) AS valid
FROM ({CLASSIFIED}) GROUP BY object_name"""


def _landed_value(field: T.StructField) -> str:
    kind = {T.LongType: "BIGINT", T.TimestampType: "TIMESTAMPTZ", T.DecimalType: "DECIMAL(38,9)"}.get(type(field.dataType), "VARCHAR")
    return f"TRY_CAST(json_extract_string(j, '$.{field.name}') AS {kind}) AS {field.name}"


# Each bronze table is extended by its landed rows before the full build.
REFRESH_FROM_LANDED_EXPORTS_SQL = (
    f"WITH classified AS MATERIALIZED ({CLASSIFIED}),\n"
    + "".join(
        f"{e.bronze_table} AS (SELECT {', '.join(e.columns)} FROM main.{e.bronze_table} UNION ALL "
        f"SELECT {', '.join(map(_landed_value, e.schema.fields))} FROM classified WHERE is_valid AND entity = '{e.name}'),\n"
        for e in ALL
    )
    + gold_ctes().removeprefix("WITH ")
    + "SELECT * FROM gold_fact_order_details"
)
