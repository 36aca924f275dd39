"""Snapshot dates and the landed file names that carry them.

A daily snapshot is stored as ``yyyyMMdd_data.json``; anything else (a
half-written ``.tmp`` file, extra text, an impossible date) is not a snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_NAME_PATTERN = r"^[0-9]{8}_data\.json$"
SNAPSHOT_SUFFIX = "_data.json"


def snapshot_file_name(day: dt.date) -> str:
    """File name of the snapshot of ``day``."""
    return f"{day:%Y%m%d}{SNAPSHOT_SUFFIX}"


def snapshot_date_of(file_name: Column) -> Column:
    """Date of a snapshot file name, or null when the name is no snapshot."""
    return F.when(
        file_name.rlike(SNAPSHOT_NAME_PATTERN),
        F.try_to_date(F.substring(file_name, 1, 8), "yyyyMMdd"),
    )


def canonical_file_name(snapshot_date: Column) -> Column:
    """The snapshot file name of a date column (null stays null)."""
    return F.concat(F.date_format(snapshot_date, "yyyyMMdd"), F.lit(SNAPSHOT_SUFFIX))


def as_date(day: dt.date | str | None) -> dt.date | None:
    """Accept ``date`` objects or ISO ``yyyy-MM-dd`` strings."""
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))
