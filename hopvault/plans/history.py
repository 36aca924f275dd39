"""History jobs over every landed snapshot day.

They start from the daily views of all days from the first daily snapshot
on (the fixed baseline is a hand-kept file, not a day of the directory),
compare each day with the snapshot day before it, and aggregate.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault import ledger
from hopvault.functions.text import left_trim
from hopvault.functions.dates import as_date
from hopvault.lake import job_root, source_id, write_table
from hopvault.operators import history as H
from hopvault.plans import sql
from hopvault.schema import BASELINE_DAY, CLOSED_TYPE, COORDINATE_FIELDS, KEY, RECORD_FIELDS, VALUE_FIELDS
from hopvault.sources.landing import daily_view, read_landing, snapshot_days, snapshot_files


def landed_days(landing: DataFrame) -> DataFrame:
    """Snapshot days by file name alone, without the fixed baseline."""
    return snapshot_days(landing).where(F.col("snapshot_date") != F.lit(BASELINE_DAY))


def _linked(spark: SparkSession, source_dir: str) -> DataFrame:
    landing = read_landing(spark, source_dir)
    return H.with_neighbours(daily_view(landing, include_baseline=False), landed_days(landing))


def change_log_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every insert, delete and update between consecutive snapshot days."""
    return H.changes(_linked(spark, source_dir)).select("snapshot_date", KEY, "previous_date", "change_type")


STORED_DAYS = "name string, runs array<string>, days array<struct<day date, landed_rows bigint, landed_at bigint>>"
VERSION_FIELDS = (*RECORD_FIELDS, "valid_from", "valid_to", "is_current")


def _landed_contents(landing: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Per snapshot day the number of landed rows and the time of the last one,
    which change when anything lands late for the day (a few values per day)."""
    files = snapshot_files(landing.select("file_name", "landed_at"), include_baseline=False)
    found = files.groupBy("snapshot_date").agg(F.count("*"), F.unix_micros(F.max("landed_at").cast("timestamp")))
    return {row[0]: (row[1], row[2]) for row in found.collect()}


def _read_versions(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    """The versions that ``runs`` closed, and those that the last of them left open."""
    fields = ", ".join(f"{name} {'double' if name in COORDINATE_FIELDS else 'string'}" for name in RECORD_FIELDS)
    schema = f"{fields}, valid_from date, valid_to date, run string, is_current boolean"
    table = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/run={run}" for run in runs))
    return table.where(~F.col("is_current") | (F.col("run") == runs[-1])).select(*VERSION_FIELDS)


def _merge_history(spark: SparkSession, source_dir: str, lake_root: str | None, only: dt.date | None = None) -> DataFrame:
    """Bring the stored versions up to date with all landed days, or with the day ``only``."""
    root = job_root(spark, "brewery_history", lake_root, source=source_id(source_dir))
    path, log = f"{root}/versions", f"{root}/merged_days"
    landing = read_landing(spark, source_dir)
    landed = _landed_contents(landing)
    stored = ledger.latest(spark, log, STORED_DAYS, "name").where("name = 'versions'").first()
    runs = list(stored.runs) if stored else []
    merged = {row.day: (row.landed_rows, row.landed_at) for row in stored.days} if stored else {}
    if only is None:
        fresh = sorted(landed.keys() - merged.keys())
        unchanged = all(landed.get(day) == content for day, content in merged.items())
        if not unchanged or (fresh and merged and fresh[0] < max(merged)):
            runs, merged, fresh = [], {}, sorted(landed)
    else:
        if only not in landed:
            raise ValueError(f"no snapshot of {only} is landed")
        if merged and only <= max(merged):
            raise ValueError(f"day {only} is not after the latest merged day {max(merged)}")
        fresh = [only]
    if fresh or not runs:
        views = daily_view(landing, fresh)
        days = landed_days(landing).where(F.col("snapshot_date").isin([*merged, *fresh]))
        if runs:
            history = H.extend_versions(_read_versions(spark, path, runs), views, days, max(merged))
        else:
            history = H.versions(H.with_neighbours(views, days))
        runs = [*runs, uuid.uuid4().hex]
        write_table(history, f"{path}/run={runs[-1]}", partition_by=("is_current",))
        merged |= {day: landed[day] for day in fresh}
        ledger.append(spark, log, STORED_DAYS, ("versions", runs, [(day, *content) for day, content in sorted(merged.items())]))
    return _read_versions(spark, path, runs)


def brewery_history_scd2(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One row per version of each brewery with the span of days it was valid,
    kept as a table that each run brings up to date.

    Days landed since the last run are merged: versions of ids that changed or
    vanished are closed and new ones opened. Only the new days and the open
    versions are read, and closed versions are never written again. If something
    landed late for a merged day, or a new day precedes one, the history is built
    anew, so the result does not depend on when the job ran.
    """
    return _merge_history(spark, source_dir, lake_root)


def merge_history_day(spark: SparkSession, source_dir: str, day, lake_root: str | None = None) -> DataFrame:
    """Merge the landed ``day`` alone into the stored version history; it must
    follow all merged days. Returns the whole history."""
    return _merge_history(spark, source_dir, lake_root, as_date(day))


def record_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last day each brewery appeared, days present, and gaps."""
    views = daily_view(read_landing(spark, source_dir), include_baseline=False)
    days = F.broadcast(H.day_table(landed_days(read_landing(spark, source_dir))))
    per_id = views.select("snapshot_date", KEY).join(days, "snapshot_date").groupBy(KEY).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_present"),
        (F.max("day_index") - F.min("day_index") + 1 - F.count(F.lit(1))).alias("gaps"),
    )
    return per_id.select(KEY, "first_seen", "last_seen", "days_present", F.col("gaps").cast("bigint"))


def type_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often breweries moved from one type label to another between
    consecutive days, over all days."""
    moved = H.pairs(_linked(spark, source_dir)).where(
        ~F.col("old.brewery_type").eqNullSafe(F.col("new.brewery_type"))
    )
    return moved.groupBy(
        F.col("old.brewery_type").alias("from_type"), F.col("new.brewery_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("n"))


def closures_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and trimmed country, breweries whose type became closed."""
    closing = H.pairs(_linked(spark, source_dir)).where(
        (F.col("new.brewery_type") == F.lit(CLOSED_TYPE))
        & ~F.col("old.brewery_type").eqNullSafe(F.lit(CLOSED_TYPE))
    )
    return closing.groupBy("snapshot_date", left_trim(F.col("new.country")).alias("country")).agg(
        F.count(F.lit(1)).alias("closures")
    )


def reopenings_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and trimmed country, breweries whose type changed from closed
    to any other label (null excluded) since the previous landed day: the
    counterpart of closures, to see directory entries coming back."""
    reopening = H.pairs(_linked(spark, source_dir)).where(
        (F.col("old.brewery_type") == F.lit(CLOSED_TYPE))
        & F.col("new.brewery_type").isNotNull()
        & (F.col("new.brewery_type") != F.lit(CLOSED_TYPE))
    )
    return reopening.groupBy("snapshot_date", left_trim(F.col("new.country")).alias("country")).agg(
        F.count(F.lit(1)).alias("reopenings")
    )


def country_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted, deleted and updated breweries per day and trimmed country
    (the country of the current record, or of the vanished one)."""
    changed = H.changes(_linked(spark, source_dir))
    country = F.when(F.col("new").isNotNull(), F.col("new.country")).otherwise(F.col("old.country"))
    return changed.groupBy("snapshot_date", left_trim(country).alias("country")).agg(
        F.count_if(F.col("change_type") == "inserted").alias("inserted"),
        F.count_if(F.col("change_type") == "deleted").alias("deleted"),
        F.count_if(F.col("change_type") == "updated").alias("updated"),
    )


def column_change_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source field: changes over all consecutive days and distinct ids
    with at least one change; all fifteen non-key fields are listed."""
    both = H.pairs(_linked(spark, source_dir))
    flags = F.array(
        *[
            F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f))
            for f in VALUE_FIELDS
        ]
    )
    exploded = both.select(KEY, F.explode(F.array_compact(flags)).alias("field"))
    per_id = exploded.groupBy("field", KEY).agg(F.count(F.lit(1)).alias("n"))
    per_field = per_id.groupBy("field").agg(F.sum("n").alias("changes"), F.count(F.lit(1)).alias("ids"))
    fields = spark.createDataFrame([(f,) for f in VALUE_FIELDS], "field string")
    return F.broadcast(fields).join(per_field, "field", "left").select(
        "field",
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids"),
    )


def gold_counts_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breweries per day (baseline included), trimmed country and type label."""
    views = daily_view(read_landing(spark, source_dir))
    return views.groupBy("snapshot_date", left_trim(F.col("country")).alias("country"), "brewery_type").agg(
        F.count(F.lit(1)).alias("num_of_breweries")
    )


# Reference SQL (DuckDB).
_VIEWS = (
    "WITH "
    + sql.daily_views_cte("v0")
    + ", v AS (SELECT * FROM v0 WHERE snapshot_date <> DATE '1900-01-01'), "
    "days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_day, "
    "row_number() OVER (ORDER BY snapshot_date) AS idx FROM (SELECT DISTINCT snapshot_date FROM v)), "
    "vd AS (SELECT v.*, days.prev_day, days.idx FROM v JOIN days USING (snapshot_date)), "
    "pairs AS (SELECT n.snapshot_date, n.id, n.prev_day, o.id AS old_id, "
    + ", ".join(f"o.{f} AS o_{f}, n.{f} AS n_{f}" for f in VALUE_FIELDS)
    + " FROM vd n LEFT JOIN v o ON o.snapshot_date = n.prev_day AND o.id = n.id WHERE n.prev_day IS NOT NULL) "
)
_DIFFERS = "(" + " OR ".join(f"o_{f} IS DISTINCT FROM n_{f}" for f in VALUE_FIELDS) + ")"
_DELETED = (
    "SELECT d.snapshot_date, o.id, d.prev_day AS previous_date, o.country AS country FROM days d "
    "JOIN v o ON o.snapshot_date = d.prev_day WHERE NOT EXISTS (SELECT 1 FROM v n "
    "WHERE n.snapshot_date = d.snapshot_date AND n.id = o.id)"
)
CHANGE_LOG_HISTORY_SQL = (
    _VIEWS + "SELECT snapshot_date, id, prev_day AS previous_date, CASE WHEN old_id IS NULL THEN 'inserted' "
    f"ELSE 'updated' END AS change_type FROM pairs WHERE old_id IS NULL OR {_DIFFERS} "
    f"UNION ALL SELECT snapshot_date, id, previous_date, 'deleted' FROM ({_DELETED})"
)
TYPE_TRANSITIONS_SQL = (
    _VIEWS + "SELECT o_brewery_type AS from_type, n_brewery_type AS to_type, count(*) AS n FROM pairs "
    "WHERE old_id IS NOT NULL AND o_brewery_type IS DISTINCT FROM n_brewery_type GROUP BY 1, 2"
)
CLOSURES_BY_COUNTRY_SQL = (
    _VIEWS + f"SELECT snapshot_date, {sql.left_trim('n_country')} AS country, count(*) AS closures FROM pairs "
    "WHERE old_id IS NOT NULL AND n_brewery_type = 'closed' AND o_brewery_type IS DISTINCT FROM 'closed' GROUP BY 1, 2"
)
REOPENINGS_BY_COUNTRY_SQL = (
    _VIEWS + f"SELECT snapshot_date, {sql.left_trim('n_country')} AS country, count(*) AS reopenings FROM pairs "
    "WHERE old_id IS NOT NULL AND o_brewery_type = 'closed' AND n_brewery_type IS NOT NULL "
    "AND n_brewery_type <> 'closed' GROUP BY 1, 2"
)
COUNTRY_CHURN_SQL = (
    _VIEWS + ", ch AS (SELECT snapshot_date, n_country AS country, CASE WHEN old_id IS NULL THEN 'inserted' "
    f"ELSE 'updated' END AS t FROM pairs WHERE old_id IS NULL OR {_DIFFERS} "
    f"UNION ALL SELECT snapshot_date, country, 'deleted' FROM ({_DELETED})) "
    f"SELECT snapshot_date, {sql.left_trim('country')} AS country, count(*) FILTER (WHERE t = 'inserted') AS inserted, "
    "count(*) FILTER (WHERE t = 'deleted') AS deleted, count(*) FILTER (WHERE t = 'updated') AS updated "
    "FROM ch GROUP BY 1, 2"
)
RECORD_LIFETIMES_SQL = (
    _VIEWS + "SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days_present, "
    "max(idx) - min(idx) + 1 - count(*) AS gaps FROM vd GROUP BY id"
)
_FIELD_ROWS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, id FROM pairs WHERE old_id IS NOT NULL AND o_{f} IS DISTINCT FROM n_{f}"
    for f in VALUE_FIELDS
)
_FIELD_NAMES = ", ".join(f"('{f}')" for f in VALUE_FIELDS)
COLUMN_CHANGE_FREQUENCY_SQL = (
    _VIEWS + f", fc AS ({_FIELD_ROWS}), names(field) AS (VALUES {_FIELD_NAMES}) "
    "SELECT names.field, count(fc.id) AS changes, count(DISTINCT fc.id) AS ids FROM names "
    "LEFT JOIN fc USING (field) GROUP BY names.field"
)
GOLD_COUNTS_HISTORY_SQL = (
    "WITH " + sql.daily_views_cte("v") + f" SELECT snapshot_date, {sql.left_trim('country')} AS country, "
    "brewery_type, count(*) AS num_of_breweries FROM v GROUP BY 1, 2, 3"
)
_SCD_FIELDS = ", ".join(f"arg_min({f}, snapshot_date) AS {f}" for f in VALUE_FIELDS)
BREWERY_HISTORY_SCD2_SQL = (
    _VIEWS + ", s AS (SELECT vd.*, CASE WHEN vd.prev_day IS NULL OR o.id IS NULL OR "
    + sql.any_differs("o", "vd")
    + " THEN 1 ELSE 0 END AS st FROM vd LEFT JOIN v o ON o.snapshot_date = vd.prev_day AND o.id = vd.id), "
    "g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY snapshot_date) AS ver FROM s), "
    f"r AS (SELECT id, ver, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_day, {_SCD_FIELDS} "
    "FROM g GROUP BY id, ver), t AS (SELECT r.*, (SELECT min(snapshot_date) FROM days "
    "WHERE days.snapshot_date > r.last_day) AS valid_to FROM r) "
    f"SELECT id, {', '.join(VALUE_FIELDS)}, valid_from, valid_to, valid_to IS NULL AS is_current FROM t"
)
