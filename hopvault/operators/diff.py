"""Snapshot diff: classify every key across a baseline and a current snapshot.

A key is *inserted* when only the current snapshot has it, *deleted* when
only the baseline has it, *updated* when both have it and any non-key field
differs (null equals null; text and doubles compare exactly), else
*unchanged*. The diff is one full outer join on the key, so each snapshot is
shuffled once; nothing is compared by hash, since hashes of shifted nulls
collide.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopvault.functions.records import with_fields
from hopvault.sources.landing import POSITION, snapshot_files
from hopvault.schema import (
    CHANGE_DELETED,
    CHANGE_INSERTED,
    CHANGE_UNCHANGED,
    CHANGE_UPDATED,
    KEY,
    RECORD_FIELDS,
    VALUE_FIELDS,
)


class SnapshotError(ValueError):
    """A snapshot cannot be diffed: unparseable rows, null or repeated keys."""


@dataclass(frozen=True)
class SnapshotProblems:
    day: dt.date
    unparseable: int
    null_ids: int
    repeated_ids: int

    @property
    def ok(self) -> bool:
        return self.unparseable == 0 and self.null_ids == 0 and self.repeated_ids == 0

    def describe(self) -> str:
        return (
            f"snapshot {self.day.isoformat()}: {self.unparseable} unparseable rows, "
            f"{self.null_ids} rows with a null id, {self.repeated_ids} repeated ids"
        )


def keyed_rows(files: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per id (per ``snapshot_date`` when ``by_day``) of landed rows,
    with the sixteen typed fields and ``_copies``, the number of distinct
    source positions holding the id (1, or 2 meaning two or more).

    Unparseable rows and rows with a null id are grouped under a null id and
    counted in ``_unparseable`` and ``_null_ids``, so one aggregation serves
    both the diff and its checks. The aggregation is partial: copies of a
    record fold on the map side.
    """
    day = ["snapshot_date"] if by_day else []
    parsed = with_fields(files.select(*day, *POSITION, "raw"), ok="ok")
    rest = [c for c in RECORD_FIELDS if c != KEY]
    grouped = parsed.groupBy(*day, F.when(F.col("ok"), F.col(KEY)).alias(KEY)).agg(
        F.min(F.struct(*POSITION, *rest)).alias("first"),
        F.max(F.struct(*POSITION)).alias("last"),
        F.count_if(~F.col("ok")).alias("_unparseable"),
        F.count_if(F.col("ok") & F.col(KEY).isNull()).alias("_null_ids"),
    )
    return grouped.select(
        *day,
        KEY,
        *[F.col(f"first.{c}").alias(c) for c in rest],
        F.when(
            F.col(KEY).isNotNull(),
            F.when(F.struct(*[F.col(f"first.{p}") for p in POSITION]) == F.col("last"), 1).otherwise(2),
        ).alias("_copies"),
        "_unparseable",
        "_null_ids",
    ).select(*day, *RECORD_FIELDS, "_copies", "_unparseable", "_null_ids")


def keyed_snapshot(landing: DataFrame, day: dt.date) -> DataFrame:
    """Keyed records of one day's snapshot (see ``keyed_rows``)."""
    return keyed_rows(snapshot_files(landing, [day]))


def day_problems(keyed: DataFrame) -> DataFrame:
    """Per snapshot_date of ``keyed_rows(by_day=True)``: whether it can be diffed."""
    return keyed.groupBy("snapshot_date").agg(
        (
            (F.coalesce(F.sum("_unparseable"), F.lit(0)) == 0)
            & (F.coalesce(F.sum("_null_ids"), F.lit(0)) == 0)
            & (F.count_if(F.col("_copies") > 1) == 0)
        ).alias("diffable")
    )


def problems_by_day(keyed: DataFrame) -> dict[dt.date, SnapshotProblems]:
    """What stops a diff, for every day of ``keyed_rows(by_day=True)`` in one
    aggregation; one small row per day reaches the driver."""
    rows = keyed.groupBy("snapshot_date").agg(
        F.coalesce(F.sum("_unparseable"), F.lit(0)).alias("u"),
        F.coalesce(F.sum("_null_ids"), F.lit(0)).alias("n"),
        F.count_if(F.col("_copies") > 1).alias("r"),
    ).collect()
    return {r["snapshot_date"]: SnapshotProblems(r["snapshot_date"], int(r["u"]), int(r["n"]), int(r["r"])) for r in rows}


def snapshot_problems(keyed: DataFrame, day: dt.date) -> SnapshotProblems:
    """Count what stops a diff; one small aggregate row reaches the driver."""
    row = keyed.agg(
        F.coalesce(F.sum("_unparseable"), F.lit(0)).alias("u"),
        F.coalesce(F.sum("_null_ids"), F.lit(0)).alias("n"),
        F.count_if(F.col("_copies") > 1).alias("r"),
    ).first()
    return SnapshotProblems(day, int(row["u"]), int(row["n"]), int(row["r"]))


def require_diffable(keyed: DataFrame, day: dt.date) -> DataFrame:
    """Raise ``SnapshotError`` unless the snapshot can be diffed; return the
    keyed records (one row per id, check columns dropped)."""
    problems = snapshot_problems(keyed, day)
    if not problems.ok:
        raise SnapshotError(problems.describe())
    return keyed.where(F.col(KEY).isNotNull()).select(*RECORD_FIELDS)


def field_differs(old: Column, new: Column) -> Column:
    """Null-safe inequality: null equals null."""
    return ~old.eqNullSafe(new)


def diff_records(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join of two keyed record sets.

    Returns ``id``, ``change_type``, and the structs ``old`` and ``new``
    (null on the side that lacks the key).
    """
    old = baseline.select(KEY, F.struct(*VALUE_FIELDS).alias("old"))
    new = current.select(KEY, F.struct(*VALUE_FIELDS).alias("new"))
    joined = old.join(new, KEY, "full_outer")
    differs = F.lit(False)
    for f in VALUE_FIELDS:
        differs = differs | field_differs(F.col(f"old.{f}"), F.col(f"new.{f}"))
    change = (
        F.when(F.col("old").isNull(), F.lit(CHANGE_INSERTED))
        .when(F.col("new").isNull(), F.lit(CHANGE_DELETED))
        .when(differs, F.lit(CHANGE_UPDATED))
        .otherwise(F.lit(CHANGE_UNCHANGED))
    )
    return joined.select(KEY, change.alias("change_type"), "old", "new")


def side_records(diff: DataFrame, side: str) -> DataFrame:
    """The sixteen fields of one side (``old`` or ``new``) of diff rows."""
    return diff.select(KEY, *[F.col(f"{side}.{f}").alias(f) for f in VALUE_FIELDS])


def change_counts(diff: DataFrame) -> DataFrame:
    """One row: deleted, updated, inserted (zeros reported as 0)."""
    return diff.agg(
        F.count_if(F.col("change_type") == CHANGE_DELETED).alias("deleted"),
        F.count_if(F.col("change_type") == CHANGE_UPDATED).alias("updated"),
        F.count_if(F.col("change_type") == CHANGE_INSERTED).alias("inserted"),
    )


def upsert(diff: DataFrame) -> DataFrame:
    """Whole-row replace by key: the current row when the key is current,
    else the baseline row. A field that became null stays null."""
    pick = F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old"))
    return diff.select(KEY, pick.alias("r")).select(KEY, *[F.col(f"r.{f}").alias(f) for f in VALUE_FIELDS])


def changed_fields(diff: DataFrame, to_text) -> DataFrame:
    """One row per (id, field) that differs between both sides, values as text."""
    both = diff.where(F.col("old").isNotNull() & F.col("new").isNotNull())
    entries = [
        F.struct(
            F.lit(f).alias("field"),
            to_text(F.col(f"old.{f}"), f).alias("old_value"),
            to_text(F.col(f"new.{f}"), f).alias("new_value"),
            field_differs(F.col(f"old.{f}"), F.col(f"new.{f}")).alias("differs"),
        )
        for f in VALUE_FIELDS
    ]
    exploded = both.select(KEY, F.explode(F.array(*entries)).alias("e"))
    return exploded.where(F.col("e.differs")).select(KEY, "e.field", "e.old_value", "e.new_value")
