"""Reading landed snapshot files.

``landing_records`` holds one row per landed record: the file it landed in,
its feed, page and position, the raw JSON text and the landing time. Writer
retries leave exact copies; rows equal in (file, feed, page, pos) are copies.

Three views are built on top of it:

* the *snapshot* of a day: the distinct rows of the file named exactly
  ``yyyyMMdd_data.json`` for that day;
* the *typed snapshot*: its parseable rows with the sixteen fields typed;
* the *daily view*: the typed rows with a non-null id, keeping for a
  repeated id only the record lowest in source order (feed, page, pos).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date, snapshot_date_of, snapshot_file_name
from hopvault.functions.records import with_fields
from hopvault.schema import BASELINE_DAY, RECORD_FIELDS

POSITION = ("feed_id", "page", "pos")
LANDING_TABLE = "landing_records"


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed records table under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{LANDING_TABLE}.parquet")


def with_snapshot_date(landing: DataFrame) -> DataFrame:
    """Add ``snapshot_date`` (null for files that are no snapshot)."""
    return landing.withColumn("snapshot_date", snapshot_date_of(F.col("file_name")))


def snapshot_files(
    landing: DataFrame,
    days: Iterable[dt.date] | None = None,
    include_baseline: bool = True,
    since: dt.date | None = None,
) -> DataFrame:
    """Landed rows of snapshot files, with ``snapshot_date``, copies kept.

    With ``days`` the file names are matched exactly, which Parquet can push
    down to the scan; otherwise every snapshot-named file is taken.
    """
    if days is not None:
        names = [snapshot_file_name(as_date(d)) for d in days]
        landing = landing.where(F.col("file_name").isin(names))
    out = with_snapshot_date(landing).where(F.col("snapshot_date").isNotNull())
    if not include_baseline:
        out = out.where(F.col("snapshot_date") != F.lit(BASELINE_DAY))
    if since is not None:
        out = out.where(F.col("snapshot_date") >= F.lit(since))
    return out


def snapshot_rows(
    landing: DataFrame,
    days: Iterable[dt.date] | None = None,
    include_baseline: bool = True,
    since: dt.date | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct landed rows per snapshot day: snapshot_date, feed_id, page, pos, raw.

    Copies are collapsed by a distinct on the row itself; the aggregation is
    partial, so a record landed many times is folded before the shuffle.
    """
    files = snapshot_files(landing, days, include_baseline, since)
    return files.select("snapshot_date", *POSITION, "raw", *extra).distinct()


def parse_rows(rows: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Add ``is_object`` and the typed fields to rows carrying ``raw``."""
    return with_fields(rows, fields)


def typed_rows(rows: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Parseable rows only, typed, without the raw text."""
    parsed = parse_rows(rows, fields)
    keep = [c for c in rows.columns if c != "raw"]
    return parsed.where(F.col("is_object")).select(*keep, *fields)


def daily_view(
    landing: DataFrame,
    days: Iterable[dt.date] | None = None,
    include_baseline: bool = True,
    since: dt.date | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (snapshot_date, id): the record lowest in (feed, page, pos).

    Built straight from the landed rows: exact copies and repeated ids are
    both folded by one ``min`` over a struct led by the position, which
    aggregates partially on the map side, so no separate distinct is needed.
    ``extra`` adds columns computed from ``raw`` that travel with the record.
    """
    extra = extra or {}
    files = snapshot_files(landing, days, include_baseline, since)
    parsed = with_fields(
        files.select("snapshot_date", *POSITION, "raw", *[c.alias(n) for n, c in extra.items()])
    ).where(F.col("is_object") & F.col("id").isNotNull())
    rest = [c for c in RECORD_FIELDS if c != "id"] + list(extra)
    first = F.min(F.struct(*POSITION, *rest)).alias("r")
    return parsed.groupBy("snapshot_date", "id").agg(first).select(
        "snapshot_date",
        *[F.col(f"r.{c}").alias(c) for c in POSITION],
        *[F.col(c) if c == "id" else F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS],
        *[F.col(f"r.{c}").alias(c) for c in extra],
    )


def snapshot_days(landing: DataFrame) -> DataFrame:
    """Distinct snapshot days present (one small row each)."""
    return (
        with_snapshot_date(landing.select("file_name").distinct())
        .where(F.col("snapshot_date").isNotNull())
        .select("snapshot_date")
        .distinct()
    )


def latest_snapshot_day(landing: DataFrame) -> dt.date:
    """The latest snapshot day besides the fixed baseline (a single value brought to the driver)."""
    row = snapshot_days(landing).where(F.col("snapshot_date") != F.lit(BASELINE_DAY)).agg(F.max("snapshot_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no snapshot file is landed")
    return row["d"]


def first_record(rows: DataFrame) -> Column:
    """Aggregate: the raw text lowest in source order."""
    return F.min_by(F.col("raw"), F.struct(*POSITION))
