"""Shared fragments of the DuckDB reference SQL the queries are tested against.

Each query module keeps its reference statement as a top-level constant built
from these fragments; the statements read the tables as views named
``landing_records``, ``api_pages`` and ``api_meta``.
"""

from __future__ import annotations

from hopvault.schema import COORDINATE_FIELDS, LEFT_TRIM_CHARS, RECORD_FIELDS, VALUE_FIELDS

# Characters trimmed from the left of country, as a DuckDB string expression.
TRIM_CHARS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in LEFT_TRIM_CHARS) + ")"

IS_SNAPSHOT_NAME = (
    "(regexp_full_match(file_name, '[0-9]{8}_data\\.json') "
    "AND try_strptime(left(file_name, 8), '%Y%m%d') IS NOT NULL)"
)
SNAPSHOT_DATE = f"CASE WHEN {IS_SNAPSHOT_NAME} THEN CAST(try_strptime(left(file_name, 8), '%Y%m%d') AS DATE) END"
IS_OBJECT = "coalesce(try(json_type(raw)) = 'OBJECT', false)"
LATEST_FILE = f"(SELECT max(file_name) FROM landing_records WHERE {IS_SNAPSHOT_NAME})"
BASELINE_FILE = "'19000101_data.json'"


def typed(prefix: str = "") -> str:
    """Typed select list over ``raw`` for rows already known to be objects."""
    parts = []
    for f in RECORD_FIELDS:
        value = f"CASE WHEN {IS_OBJECT} THEN json_extract_string({prefix}raw, '$.{f}') END"
        if f in COORDINATE_FIELDS:
            value = f"try_cast({value} AS DOUBLE)"
        parts.append(f"{value} AS {f}")
    return ", ".join(parts)


def left_trim(expr: str) -> str:
    return f"ltrim({expr}, {TRIM_CHARS_SQL})"


def any_differs(a: str, b: str) -> str:
    return "(" + " OR ".join(f"{a}.{f} IS DISTINCT FROM {b}.{f}" for f in VALUE_FIELDS) + ")"


def snapshot_cte(name: str, file_expr: str) -> str:
    """CTE ``name``: typed parseable distinct rows of one file."""
    return (
        f"{name}_raw AS (SELECT DISTINCT feed_id, page, pos, raw FROM landing_records "
        f"WHERE file_name = {file_expr}), "
        f"{name} AS (SELECT feed_id, page, pos, {typed()} FROM {name}_raw WHERE {IS_OBJECT})"
    )


def all_snapshots_cte(name: str = "typed_all") -> str:
    """CTE ``name``: typed parseable distinct rows of every snapshot file."""
    return (
        f"{name}_raw AS (SELECT DISTINCT {SNAPSHOT_DATE} AS snapshot_date, feed_id, page, pos, raw "
        f"FROM landing_records WHERE {IS_SNAPSHOT_NAME}), "
        f"{name} AS (SELECT snapshot_date, feed_id, page, pos, {typed()} FROM {name}_raw WHERE {IS_OBJECT})"
    )


def daily_views_cte(name: str = "views", since: str | None = None) -> str:
    """CTE ``name``: per (snapshot_date, id) the lowest-positioned typed record."""
    where = f"WHERE snapshot_date >= DATE '{since}'" if since else ""
    return (
        all_snapshots_cte(f"{name}_typed")
        + f", {name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, id "
        f"ORDER BY feed_id, page, pos) AS rn FROM {name}_typed WHERE id IS NOT NULL) t "
        f"{where} {'AND' if where else 'WHERE'} rn = 1)"
    )
