"""Jobs comparing a current snapshot with a baseline snapshot.

All of them parse both snapshots by the reading rules (untrimmed), refuse
snapshots with unparseable rows or null or repeated ids, and run one full
outer join on the id. The current day defaults to the latest landed
snapshot; the baseline to the fixed baseline of 1900-01-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date
from hopvault.functions.text import double_text
from hopvault.operators import diff as D
from hopvault.plans import sql
from hopvault.schema import (
    BASELINE_DAY,
    CHANGE_INSERTED,
    CHANGE_DELETED,
    CHANGE_UPDATED,
    CHANGE_UNCHANGED,
    COORDINATE_FIELDS,
    KEY,
    RECORD_FIELDS,
)
from hopvault.lake import materialize
from hopvault.sources.landing import latest_snapshot_day, read_landing, snapshot_files


def resolve_days(landing: DataFrame, current, baseline) -> tuple[dt.date, dt.date]:
    cur = as_date(current) or latest_snapshot_day(landing)
    return cur, as_date(baseline) or BASELINE_DAY


class KeyedDays:
    """The keyed records of some days, parsed in one pass and materialized: checks
    and diffs read them instead of the landed text."""

    def __init__(self, landing: DataFrame, days: set[dt.date]) -> None:
        self.rows = materialize(D.keyed_rows(snapshot_files(landing, days), by_day=True))
        self.problems = D.problems_by_day(self.rows)

    def diff(self, current: dt.date, baseline: dt.date) -> DataFrame:
        """Checked diff rows of two of the days.

        A current day for which nothing was landed is an error, not an empty
        snapshot: taken as one, it would mark every brewery as deleted. Without a
        baseline, as on a first run, every brewery is inserted.
        """
        for day in (baseline, current):
            found = self.problems.get(day)
            if found is None and day == current:
                raise D.SnapshotError(f"snapshot {day.isoformat()}: no file was landed for this day")
            if found is not None and not found.ok:
                raise D.SnapshotError(found.describe())
        keyed = self.rows.where(F.col(KEY).isNotNull())
        old, new = (keyed.where(F.col("snapshot_date") == F.lit(day)).select(*RECORD_FIELDS) for day in (baseline, current))
        return D.diff_records(old, new)


def diff_of(landing: DataFrame, current: dt.date, baseline: dt.date) -> DataFrame:
    """Checked diff rows of two days of ``landing``."""
    return KeyedDays(landing, {current, baseline}).diff(current, baseline)


def load_diff(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    landing = read_landing(spark, source_dir)
    cur, base = resolve_days(landing, current, baseline)
    return diff_of(landing, cur, base)


def snapshot_diff(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """id and change_type for every id of either snapshot."""
    return load_diff(spark, source_dir, current, baseline).select(KEY, "change_type")


def change_summary(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """One row: deleted, updated and inserted ids between the two snapshots."""
    return D.change_counts(load_diff(spark, source_dir, current, baseline))


def inserted_rows(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """Current records of ids absent from the baseline."""
    d = load_diff(spark, source_dir, current, baseline)
    return D.side_records(d.where(F.col("change_type") == CHANGE_INSERTED), "new")


def deleted_rows(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """Baseline records of ids no longer current."""
    d = load_diff(spark, source_dir, current, baseline)
    return D.side_records(d.where(F.col("change_type") == CHANGE_DELETED), "old")


def updated_rows(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """Current records of ids in both snapshots whose non-key fields changed."""
    d = load_diff(spark, source_dir, current, baseline)
    return D.side_records(d.where(F.col("change_type") == CHANGE_UPDATED), "new")


def surviving_rows(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """Baseline records of ids still current, changed or not."""
    d = load_diff(spark, source_dir, current, baseline)
    kept = d.where(F.col("change_type").isin(CHANGE_UPDATED, CHANGE_UNCHANGED))
    return D.side_records(kept, "old")


def _value_text(value, field: str):
    return double_text(value) if field in COORDINATE_FIELDS else value


def field_changes(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY) -> DataFrame:
    """One row per (id, field) that differs, with both values as text."""
    return D.changed_fields(load_diff(spark, source_dir, current, baseline), _value_text)


def upsert_snapshot(
    spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY, lake_root: str | None = None
) -> DataFrame:
    """Merge the current snapshot into the baseline by key and write it.

    Whole rows of current ids replace baseline rows; baseline-only ids stay.
    The merged table replaces the previous one; rerunning with the same
    current snapshot yields the same table.
    """
    from hopvault.lake import job_root, source_id, write_table

    landing = read_landing(spark, source_dir)
    cur, base = resolve_days(landing, current, baseline)
    merged = D.upsert(diff_of(landing, cur, base)).select(*RECORD_FIELDS)
    path = job_root(spark, "upsert_snapshot", lake_root, source=source_id(source_dir), baseline=base, current=cur) + "/merged"
    write_table(merged, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) over the default days: latest snapshot vs fixed baseline.
_PAIR = (
    "WITH "
    + sql.snapshot_cte("c", sql.LATEST_FILE)
    + ", "
    + sql.snapshot_cte("b", sql.BASELINE_FILE)
    + ", d AS (SELECT coalesce(c.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'inserted' "
    "WHEN c.id IS NULL THEN 'deleted' WHEN " + sql.any_differs("b", "c") + " THEN 'updated' "
    "ELSE 'unchanged' END AS change_type FROM c FULL JOIN b ON c.id = b.id) "
)
SNAPSHOT_DIFF_SQL = _PAIR + "SELECT id, change_type FROM d"
CHANGE_SUMMARY_SQL = (
    _PAIR + "SELECT count(*) FILTER (WHERE change_type = 'deleted') AS deleted, "
    "count(*) FILTER (WHERE change_type = 'updated') AS updated, "
    "count(*) FILTER (WHERE change_type = 'inserted') AS inserted FROM d"
)
_FIELDS = ", ".join(f"x.{f}" for f in RECORD_FIELDS)
INSERTED_ROWS_SQL = _PAIR + f"SELECT {_FIELDS} FROM c x JOIN d USING (id) WHERE change_type = 'inserted'"
DELETED_ROWS_SQL = _PAIR + f"SELECT {_FIELDS} FROM b x JOIN d USING (id) WHERE change_type = 'deleted'"
UPDATED_ROWS_SQL = _PAIR + f"SELECT {_FIELDS} FROM c x JOIN d USING (id) WHERE change_type = 'updated'"
SURVIVING_ROWS_SQL = (
    _PAIR + f"SELECT {_FIELDS} FROM b x JOIN d USING (id) WHERE change_type IN ('updated', 'unchanged')"
)
UPSERT_SNAPSHOT_SQL = (
    _PAIR + f"SELECT {_FIELDS} FROM c x UNION ALL SELECT {_FIELDS} FROM b x JOIN d USING (id) "
    "WHERE change_type = 'deleted'"
)
