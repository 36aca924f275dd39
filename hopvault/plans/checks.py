"""Landing checks as jobs: per-day reports, the gate, and the quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date
from hopvault.functions.records import with_fields
from hopvault.lake import job_root, materialize, source_id, write_table
from hopvault.operators import quality as Q
from hopvault.plans import sql
from hopvault.schema import BREWERY_TYPES, RECORD_FIELDS, REQUIRED_TEXT_FIELDS
from hopvault.sources.api import announced_totals, is_json_array, read_meta, read_pages
from hopvault.sources.landing import POSITION, latest_snapshot_day, read_landing, snapshot_files, snapshot_rows


def check_payload_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (run_date, feed_id): replies with status 200, and those whose body
    is not a JSON array."""
    pages = read_pages(spark, source_dir)
    ok = F.col("http_status") == 200
    return pages.groupBy("run_date", "feed_id").agg(
        F.count_if(ok).alias("ok_replies"),
        F.count_if(ok & ~is_json_array(F.col("body"))).alias("not_array"),
    )


def check_required_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot day and source key: parseable records lacking the key."""
    return Q.missing_keys(snapshot_files(read_landing(spark, source_dir)))


def check_field_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot day and required text field: parseable records where the
    field is not a non-null JSON string."""
    return Q.field_type_violations(snapshot_files(read_landing(spark, source_dir)))


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids found at two or more positions of a snapshot day."""
    return Q.repeated_ids(snapshot_files(read_landing(spark, source_dir)))


def check_type_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown type labels and allowed labels never seen, per snapshot day."""
    return Q.type_domain_problems(snapshot_files(read_landing(spark, source_dir)))


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records against the announced total, per snapshot day."""
    rows = snapshot_files(read_landing(spark, source_dir), include_baseline=False)
    return Q.row_counts(rows, announced_totals(read_meta(spark, source_dir)))


def check_name_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with a null or absent name, and with an empty name, per day."""
    return Q.name_nulls(snapshot_files(read_landing(spark, source_dir)))


def landing_quality_gate(spark: SparkSession, source_dir: str, day=None, domain: str = "equal") -> DataFrame:
    """The seven landing checks of one day in order; ``first_failure`` names
    the check that blocks the load (null when the day passes). Pass the
    report to ``quality.enforce`` to stop a load. ``domain="subset"`` lets a
    day that lacks some type labels pass the type check."""
    landing = read_landing(spark, source_dir)
    d = as_date(day) or latest_snapshot_day(landing)
    report = Q.gate_report(snapshot_files(landing, [d]), announced_totals(read_meta(spark, source_dir)), domain, [d])
    return report.select("check_order", "check", "column", "violations", "passed", "first_failure")


def landing_gate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven landing checks for every landed snapshot day (the fixed
    baseline excluded) in one job: which day would pass the gate, and which
    check stops each failing day."""
    rows = snapshot_files(read_landing(spark, source_dir), include_baseline=False)
    report = Q.gate_report(rows, announced_totals(read_meta(spark, source_dir)))
    return report.select("snapshot_date", "check_order", "check", "column", "violations", "passed", "first_failure")


QUARANTINE_REASONS = ("not_json", "null_id", "duplicate_id", "unknown_type", "null_name")


def quarantine_split(rows: DataFrame) -> DataFrame:
    """Snapshot rows with ``reason``: the first check each row fails, or null.

    A repeated id is found by joining each row to the lowest position of its
    id, an aggregate that folds partially; a dominant id is handled by the
    skew-aware join rather than by one task holding all of its rows. Rows
    without an id never enter the join, so they cannot pile up in the one
    partition that null keys hash to.
    """
    parsed = with_fields(rows, ok="ok")
    has_id = F.col("ok") & F.col("id").isNotNull()
    keyed = parsed.where(has_id)
    firsts = keyed.groupBy("id").agg(F.min(F.struct(*POSITION)).alias("first_pos"))
    unkeyed = parsed.where(~has_id).withColumn("first_pos", F.lit(None).cast(firsts.schema["first_pos"].dataType))
    marked = keyed.join(firsts, "id").unionByName(unkeyed)
    reason = (
        F.when(~F.col("ok"), F.lit("not_json"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.struct(*POSITION) != F.col("first_pos"), F.lit("duplicate_id"))
        .when(F.col("brewery_type").isNull() | ~F.col("brewery_type").isin(*BREWERY_TYPES), F.lit("unknown_type"))
        .when(F.col("name").isNull(), F.lit("null_name"))
    )
    return marked.withColumn("reason", reason)


def quarantine_bad_records(spark: SparkSession, source_dir: str, day=None, lake_root=None) -> DataFrame:
    """Split a day's snapshot into clean typed records and quarantined rows;
    write both and return the quarantined rows with their first reason."""
    landing = read_landing(spark, source_dir)
    d = as_date(day) or latest_snapshot_day(landing)
    split = materialize(quarantine_split(snapshot_rows(landing, [d]).select(*POSITION, "raw")).select(
        *POSITION, *RECORD_FIELDS, "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")
    ))
    root = job_root(spark, "quarantine", lake_root, source=source_id(source_dir), day=d)
    write_table(split.where(F.col("reason").isNull()).select(*POSITION, *RECORD_FIELDS), f"{root}/clean")
    write_table(split.where(F.col("reason").isNotNull()).select(*POSITION, "raw", "reason"), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


_ROWS = (
    f"WITH r AS (SELECT DISTINCT {sql.SNAPSHOT_DATE} AS snapshot_date, feed_id, page, pos, raw "
    f"FROM landing_records WHERE {sql.IS_SNAPSHOT_NAME}), p AS (SELECT *, {sql.IS_OBJECT} AS ok FROM r) "
)
_KEYS = ", ".join(f"('{k}')" for k in RECORD_FIELDS)
CHECK_REQUIRED_KEYS_SQL = (
    _ROWS + f", k(key_name) AS (VALUES {_KEYS}) SELECT snapshot_date, key_name, "
    "count(*) FILTER (WHERE ok AND NOT list_contains(CASE WHEN ok THEN json_keys(raw) END, key_name)) AS missing "
    "FROM p CROSS JOIN k GROUP BY 1, 2"
)
_FIELDS7 = ", ".join(f"('{k}')" for k in REQUIRED_TEXT_FIELDS)
CHECK_FIELD_TYPES_SQL = (
    _ROWS + f", k(field) AS (VALUES {_FIELDS7}) SELECT snapshot_date, field, "
    "count(*) FILTER (WHERE ok AND coalesce(CASE WHEN ok THEN json_type(raw, '$.' || field) END, 'x') "
    "<> 'VARCHAR') AS violations FROM p CROSS JOIN k GROUP BY 1, 2"
)
CHECK_UNIQUE_KEY_SQL = (
    _ROWS + ", q AS (SELECT snapshot_date, CASE WHEN ok THEN json_extract_string(raw, '$.id') END AS id FROM p) "
    "SELECT snapshot_date, id, count(*) AS copies FROM q WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"
)
_LABELS = ", ".join(f"('{t}')" for t in BREWERY_TYPES)
CHECK_TYPE_DOMAIN_SQL = (
    _ROWS + ", q AS (SELECT snapshot_date, ok, CASE WHEN ok THEN json_extract_string(raw, '$.brewery_type') END "
    f"AS label FROM p), allowed(label) AS (VALUES {_LABELS}), "
    "c AS (SELECT snapshot_date, label, count(*) AS records FROM q WHERE ok GROUP BY 1, 2) "
    "SELECT snapshot_date, label, 'unknown' AS problem, records FROM c "
    "WHERE label IS NULL OR label NOT IN (SELECT label FROM allowed) "
    "UNION ALL SELECT d.snapshot_date, a.label, 'missing', 0 FROM (SELECT DISTINCT snapshot_date FROM q) d "
    "CROSS JOIN allowed a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.snapshot_date = d.snapshot_date "
    "AND c.label = a.label)"
)
CHECK_NAME_NOT_NULL_SQL = (
    _ROWS + ", q AS (SELECT snapshot_date, ok, CASE WHEN ok THEN json_extract_string(raw, '$.name') END AS name "
    "FROM p) SELECT snapshot_date, count(*) FILTER (WHERE ok AND name IS NULL) AS null_names, "
    "count(*) FILTER (WHERE ok AND name = '') AS empty_names FROM q GROUP BY 1"
)
_TOTALS = (
    "t AS (SELECT run_date, feed_id, arg_max(CASE WHEN regexp_full_match(try(json_extract_string(body, '$.total')), "
    "'[0-9]+') THEN CAST(try(json_extract_string(body, '$.total')) AS BIGINT) END, requested_at) "
    "FILTER (WHERE http_status = 200 AND try(json_type(body)) = 'OBJECT' AND "
    "regexp_full_match(try(json_extract_string(body, '$.total')), '[0-9]+')) AS announced "
    "FROM api_meta GROUP BY 1, 2)"
)
CHECK_ROW_COUNT_SQL = (
    _ROWS + ", " + _TOTALS + ", f AS (SELECT coalesce(l.snapshot_date, t.run_date) AS snapshot_date, "
    "l.snapshot_date IS NOT NULL AS landed, t.announced FROM (SELECT DISTINCT snapshot_date, feed_id FROM p) l "
    "FULL JOIN t ON l.snapshot_date = t.run_date AND l.feed_id = t.feed_id), "
    "a AS (SELECT snapshot_date, CASE WHEN count(*) FILTER (WHERE landed AND announced IS NULL) = 0 "
    "THEN coalesce(sum(announced), 0) END AS announced FROM f GROUP BY 1), "
    "n AS (SELECT snapshot_date, count(*) AS records FROM p GROUP BY 1) "
    "SELECT n.snapshot_date, records, announced, records - announced AS difference FROM n "
    "LEFT JOIN a USING (snapshot_date) WHERE n.snapshot_date <> DATE '1900-01-01'"
)
CHECK_PAYLOAD_ARRAY_SQL = (
    "SELECT run_date, feed_id, count(*) FILTER (WHERE http_status = 200) AS ok_replies, "
    "count(*) FILTER (WHERE http_status = 200 AND coalesce(try(json_type(body)), 'x') <> 'ARRAY') AS not_array "
    "FROM api_pages GROUP BY 1, 2"
)
QUARANTINE_BAD_RECORDS_SQL = (
    f"WITH r AS (SELECT DISTINCT feed_id, page, pos, raw FROM landing_records WHERE file_name = {sql.LATEST_FILE}), "
    f"p AS (SELECT *, {sql.IS_OBJECT} AS ok FROM r), "
    "q AS (SELECT *, CASE WHEN ok THEN json_extract_string(raw, '$.id') END AS id, "
    "CASE WHEN ok THEN json_extract_string(raw, '$.brewery_type') END AS t, "
    "CASE WHEN ok THEN json_extract_string(raw, '$.name') END AS name FROM p), "
    "w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_id, page, pos) AS rn FROM q), "
    f"x AS (SELECT feed_id, page, pos, raw, CASE WHEN NOT ok THEN 'not_json' WHEN id IS NULL THEN 'null_id' "
    f"WHEN rn > 1 THEN 'duplicate_id' WHEN t IS NULL OR t NOT IN ({', '.join(repr(t) for t in BREWERY_TYPES)}) "
    "THEN 'unknown_type' WHEN name IS NULL THEN 'null_name' END AS reason FROM w) "
    "SELECT * FROM x WHERE reason IS NOT NULL"
)

_FIRST_KEYS = "[" + ", ".join(f"'{k}'" for k in RECORD_FIELDS) + "]"
_FIRST_TYPES = " + ".join(
    f"CASE WHEN coalesce(CASE WHEN {sql.IS_OBJECT} THEN json_type(raw, '$.{f}') END, 'x') = 'VARCHAR' THEN 0 ELSE 1 END"
    for f in REQUIRED_TEXT_FIELDS
)
LANDING_QUALITY_GATE_SQL = (
    f"WITH r AS (SELECT DISTINCT feed_id, page, pos, raw FROM landing_records WHERE file_name = {sql.LATEST_FILE}), "
    f"p AS (SELECT *, {sql.IS_OBJECT} AS ok FROM r), "
    "q AS (SELECT *, CASE WHEN ok THEN json_extract_string(raw, '$.id') END AS id, "
    "CASE WHEN ok THEN json_extract_string(raw, '$.name') END AS name, "
    "CASE WHEN ok THEN json_extract_string(raw, '$.brewery_type') END AS t FROM p), "
    "f AS (SELECT raw FROM r ORDER BY feed_id, page, pos LIMIT 1), "
    f"allowed(t) AS (VALUES {_LABELS}), " + _TOTALS + ", "
    f"day AS (SELECT CAST({sql.SNAPSHOT_DATE.replace('file_name', sql.LATEST_FILE)} AS DATE) AS d), "
    "fe AS (SELECT DISTINCT feed_id FROM r), "
    "ann AS (SELECT CASE WHEN count(*) FILTER (WHERE t.announced IS NULL) = 0 THEN "
    "(SELECT coalesce(sum(announced), 0) FROM t WHERE run_date = (SELECT d FROM day)) END AS a "
    "FROM fe LEFT JOIN t ON t.feed_id = fe.feed_id AND t.run_date = (SELECT d FROM day)), "
    "c AS ("
    "SELECT 1 AS check_order, 'payload_array' AS \"check\", CAST(NULL AS VARCHAR) AS \"column\", "
    "(SELECT count(*) FILTER (WHERE NOT ok) FROM p) AS violations "
    "UNION ALL SELECT 2, 'required_keys', NULL, coalesce((SELECT 16 - len(list_intersect("
    f"coalesce(CASE WHEN {sql.IS_OBJECT} THEN json_keys(raw) END, []), {_FIRST_KEYS})) FROM f), 0) "
    f"UNION ALL SELECT 3, 'field_types', NULL, coalesce((SELECT {_FIRST_TYPES} FROM f), 0) "
    "UNION ALL SELECT 4, 'unique_key', 'id', (SELECT count(id) - count(DISTINCT id) FROM q) "
    "UNION ALL SELECT 5, 'type_domain', 'brewery_type', (SELECT count(*) FROM (SELECT DISTINCT t FROM q WHERE ok) x "
    "WHERE t IS NULL OR t NOT IN (SELECT t FROM allowed)) + (SELECT count(*) FROM allowed a "
    "WHERE a.t NOT IN (SELECT t FROM q WHERE ok AND t IS NOT NULL)) "
    "UNION ALL SELECT 6, 'row_count', NULL, (SELECT abs(count(*) - (SELECT a FROM ann)) FROM r) "
    "UNION ALL SELECT 7, 'name_not_null', 'name', (SELECT count(*) FILTER (WHERE ok AND name IS NULL) FROM q)) "
    "SELECT check_order, \"check\", \"column\", violations, coalesce(violations = 0, false) AS passed, "
    "(SELECT \"check\" FROM c c2 WHERE NOT coalesce(c2.violations = 0, false) ORDER BY check_order LIMIT 1) "
    "AS first_failure FROM c"
)
