"""Small made-up tables written to a scratch folder, in the source layout."""

from __future__ import annotations

import datetime as dt
import json
import os

from hopvault.schema import BREWERY_TYPES, RECORD_FIELDS

LANDING_SCHEMA = "file_name string, feed_id bigint, page int, pos int, raw string, landed_at timestamp"
META_SCHEMA = "run_date date, feed_id bigint, requested_at timestamp, http_status int, body string"
PAGES_SCHEMA = "fetch_id bigint, run_date date, feed_id bigint, page int, requested_at timestamp, http_status int, body string"


def record(id_, **fields):
    """A made-up brewery record with every key present."""
    base = {f: None for f in RECORD_FIELDS}
    base.update(
        id=id_,
        name=f"Brewery {id_}",
        brewery_type="micro",
        address_1="1 Main St",
        city="Town",
        country="Land",
        state="Region",
        state_province="Region",
        postal_code="00123",
        longitude=1.5,
        latitude=2.5,
        street="1 Main St",
    )
    base.update(fields)
    return base


def landing_rows(file_name, records, feed_id=1, landed_at=None):
    """Rows of landing_records for records landed in order, 50 per page."""
    landed_at = landed_at or dt.datetime(2026, 3, 1, 23, 0)
    out = []
    for i, rec in enumerate(records):
        raw = rec if isinstance(rec, str) else json.dumps(rec)
        out.append((file_name, feed_id, i // 50 + 1, i % 50, raw, landed_at))
    return out


def write_tables(spark, folder, landing=(), meta=(), pages=()):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(landing), LANDING_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "landing_records.parquet")
    )
    spark.createDataFrame(list(meta), META_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "api_meta.parquet")
    )
    spark.createDataFrame(list(pages), PAGES_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "api_pages.parquet")
    )
    return folder


def one_per_type():
    """Thirteen valid made-up records, one per type label."""
    return [record(f"b{i:02d}", brewery_type=t) for i, t in enumerate(BREWERY_TYPES)]


def meta_reply(day, total, feed_id=1):
    return (day, feed_id, dt.datetime.combine(day, dt.time(23, 0)), 200, json.dumps({"total": str(total)}))
