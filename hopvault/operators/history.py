"""Changes between consecutive snapshot days, for all days in one pass.

The daily views of all days are shuffled once by id; a window over each id's
days (at most one row per day) yields the record it had on its previous
day. A small table of the snapshot days (one row per day, so bounded by the
calendar and broadcast) gives every day its predecessor and successor, and
comparing the two tells whether an id was inserted, updated or deleted
between a day and the snapshot day before it. No day is joined to another
day, so the cost does not grow with the number of day pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopvault.operators.diff import field_differs
from hopvault.schema import (
    CHANGE_DELETED,
    CHANGE_INSERTED,
    CHANGE_UPDATED,
    KEY,
    VALUE_FIELDS,
)


def day_table(landed_days: DataFrame) -> DataFrame:
    """Every landed snapshot_date, days without a valid record included, with its 1-based index and the previous and next day."""
    days = landed_days.select("snapshot_date").distinct()
    order = Window.orderBy("snapshot_date")
    return days.select(
        "snapshot_date",
        F.row_number().over(order).alias("day_index"),
        F.lag("snapshot_date").over(order).alias("prev_day"),
        F.lead("snapshot_date").over(order).alias("next_day"),
    )


def with_neighbours(views: DataFrame, landed_days: DataFrame | None = None) -> DataFrame:
    """Daily view rows with the day table and, per id, the previous and next
    day the id was seen and the record it had on the previous one."""
    days = F.broadcast(day_table(views if landed_days is None else landed_days))
    by_id = Window.partitionBy(KEY).orderBy("snapshot_date")
    return (
        views.join(days, "snapshot_date")
        .withColumn("rec", F.struct(*VALUE_FIELDS))
        .withColumn("prev_seen", F.lag("snapshot_date").over(by_id))
        .withColumn("prev_rec", F.lag("rec").over(by_id))
        .withColumn("next_seen", F.lead("snapshot_date").over(by_id))
    )


def record_differs(a: str, b: str) -> Column:
    out = F.lit(False)
    for f in VALUE_FIELDS:
        out = out | field_differs(F.col(f"{a}.{f}"), F.col(f"{b}.{f}"))
    return out


def changes(linked: DataFrame) -> DataFrame:
    """One row per (snapshot_date, id) that changed since the previous day:
    snapshot_date, id, previous_date, change_type, old and new records.

    Each view row yields at most two events in one pass: its own change
    against the previous day, and its deletion on the next day when the id
    is absent there.
    """
    on_both = F.coalesce(F.col("prev_seen") == F.col("prev_day"), F.lit(False))
    rec_type = linked.schema["rec"].dataType
    own = F.when(
        F.col("prev_day").isNotNull() & (~on_both | record_differs("prev_rec", "rec")),
        F.struct(
            F.col("snapshot_date").alias("snapshot_date"),
            F.col("prev_day").alias("previous_date"),
            F.when(on_both, F.lit(CHANGE_UPDATED)).otherwise(F.lit(CHANGE_INSERTED)).alias("change_type"),
            F.when(on_both, F.col("prev_rec")).alias("old"),
            F.col("rec").alias("new"),
        ),
    )
    gone = F.col("next_day").isNotNull() & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_day")))
    deletion = F.when(
        gone,
        F.struct(
            F.col("next_day").alias("snapshot_date"),
            F.col("snapshot_date").alias("previous_date"),
            F.lit(CHANGE_DELETED).alias("change_type"),
            F.col("rec").alias("old"),
            F.lit(None).cast(rec_type).alias("new"),
        ),
    )
    events = linked.select(KEY, F.explode(F.array_compact(F.array(own, deletion))).alias("e"))
    return events.select(
        F.col("e.snapshot_date").alias("snapshot_date"),
        KEY,
        F.col("e.previous_date").alias("previous_date"),
        F.col("e.change_type").alias("change_type"),
        F.col("e.old").alias("old"),
        F.col("e.new").alias("new"),
    )


def pairs(linked: DataFrame) -> DataFrame:
    """Ids present on a day and on the snapshot day before it: snapshot_date,
    id, old and new records."""
    return linked.where(F.col("prev_seen") == F.col("prev_day")).select(
        "snapshot_date", KEY, F.col("prev_rec").alias("old"), F.col("rec").alias("new")
    )


def versions(linked: DataFrame, began: str = "snapshot_date") -> DataFrame:
    """Slowly changing history: one row per maximal run of consecutive days
    with identical fields, with valid_from (the least ``began``), valid_to and is_current.

    The version number is a running sum of run starts over the id's window;
    the grouping reuses the id partitioning, so it adds no shuffle.
    """
    by_id = Window.partitionBy(KEY).orderBy("snapshot_date")
    starts = ~F.coalesce(F.col("prev_seen") == F.col("prev_day"), F.lit(False)) | record_differs("prev_rec", "rec")
    numbered = linked.withColumn("version", F.sum(F.when(starts, 1).otherwise(0)).over(by_id))
    runs = numbered.groupBy(KEY, "version").agg(
        F.min(began).alias("valid_from"),
        F.max_by("next_day", "snapshot_date").alias("valid_to"),
        F.min_by("rec", "snapshot_date").alias("rec"),
    )
    return runs.select(
        KEY,
        *[F.col(f"rec.{f}").alias(f) for f in VALUE_FIELDS],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def extend_versions(history: DataFrame, views: DataFrame, landed_days: DataFrame, last: dt.date) -> DataFrame:
    """What becomes of the open versions of ``history``, complete up to the day
    ``last``, once the later days of ``views`` are known; closed versions are
    neither read nor returned.

    An open version stands for the record that ``last`` held. It goes through the
    same window as the new days, so any number of days costs one shuffle by id.
    """
    held = history.where("is_current").select(
        KEY, *VALUE_FIELDS, F.lit(last).alias("snapshot_date"), F.col("valid_from").alias("began")
    )
    fresh = views.select(KEY, *VALUE_FIELDS, "snapshot_date", F.col("snapshot_date").alias("began"))
    days = landed_days.select("snapshot_date").where(F.col("snapshot_date") >= F.lit(last))
    return versions(with_neighbours(held.unionByName(fresh), days), "began")


def merge_day(history: DataFrame, day_view: DataFrame, day: dt.date) -> DataFrame:
    """Merge one new day into a version history: open versions whose id is
    absent or changed get ``valid_to = day``; changed and new ids open a
    version from ``day``. Closed versions pass through untouched."""
    before = day - dt.timedelta(days=1)
    days = history.sparkSession.createDataFrame([(before,), (day,)], "snapshot_date date")
    merged = extend_versions(history, day_view.withColumn("snapshot_date", F.lit(day)), days, before)
    return history.where("NOT is_current").select(*merged.columns).unionByName(merged)
