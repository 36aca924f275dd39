"""Jobs over the paged source: page plans, fetch reports, and landing a run day.

Landing reads the recorded page replies of a run day, keeps for every page
the good reply requested last, and writes the day's records as JSON lines
into the day's own folder. A run that stopped and resumed after midnight
simply has later replies for the pages it retried, so the same selection
covers the resumed run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date
from hopvault.functions.records import is_object, parse_record
from hopvault.plans.defaults import default_run_date
from hopvault.sources import landed
from hopvault.sources.api import (
    announced_totals,
    is_good_page,
    page_contents,
    pages_needed,
    read_meta,
    read_pages,
)
from hopvault.sources.landing import read_landing, snapshot_rows


class MissingPageError(RuntimeError):
    """A page the announced total requires has no good reply."""


class MissingTotalError(RuntimeError):
    """A feed's meta request never returned a usable total."""


def page_plan(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Per (run_date, feed_id): the announced total and ceil(total / 50)
    pages; both null for a feed whose meta request never succeeded, or, with
    ``strict``, ``MissingTotalError`` naming those feeds."""
    totals = announced_totals(read_meta(spark, source_dir))
    if strict:
        require_totals(totals)
    return totals.select("run_date", "feed_id", "announced", pages_needed(F.col("announced")).alias("pages"))


def require_totals(totals: DataFrame) -> None:
    bad = totals.where(F.col("announced").isNull()).select("run_date", "feed_id").limit(10).collect()
    if bad:
        raise MissingTotalError(
            "no usable meta reply for " + ", ".join(f"run {r['run_date']} feed {r['feed_id']}" for r in bad)
        )


def fetch_retry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (run_date, feed_id): requests, failures, retried and unrecovered
    pages, records served by the latest good replies, and the announced total."""
    pages = read_pages(spark, source_dir).withColumn("good", is_good_page(F.col("http_status"), F.col("body")))
    per_page = pages.groupBy("run_date", "feed_id", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("good")).alias("bad"),
        F.max_by(F.when(F.col("good"), F.json_array_length("body")), F.when(F.col("good"), F.struct("requested_at", "fetch_id"))).alias(
            "records"
        ),
        F.max("good").alias("recovered"),
        F.min("requested_at").alias("first"),
        F.max("requested_at").alias("last"),
    )
    per_feed = per_page.groupBy("run_date", "feed_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("bad").alias("bad_requests"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("requests") > 1).alias("retried_pages"),
        F.count_if(~F.col("recovered")).alias("unrecovered_pages"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.min("first").alias("first_request"),
        F.max("last").alias("last_request"),
    )
    totals = announced_totals(read_meta(spark, source_dir))
    joined = per_feed.join(totals, ["run_date", "feed_id"], "left")
    return joined.select(
        "run_date",
        "feed_id",
        F.col("requests").cast("bigint"),
        F.col("bad_requests").cast("bigint"),
        "pages",
        "retried_pages",
        "unrecovered_pages",
        "records",
        "announced",
        "first_request",
        "last_request",
    )


def page_shift_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot day and feed: landed rows, distinct and repeated ids, and
    the announced total, exposing records served twice or never."""
    landing = read_landing(spark, source_dir)
    rows = snapshot_rows(landing, include_baseline=False)
    parsed = rows.select(
        "snapshot_date", "feed_id", is_object(F.col("raw")).alias("ok"), parse_record(F.col("raw"), ("id",))[0]
    )
    per_id = parsed.groupBy("snapshot_date", "feed_id", F.when(F.col("ok"), F.col("id")).alias("id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_feed = per_id.groupBy("snapshot_date", "feed_id").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("id").isNotNull()).alias("distinct_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    )
    totals = announced_totals(read_meta(spark, source_dir)).withColumnRenamed("run_date", "snapshot_date")
    joined = per_feed.join(totals, ["snapshot_date", "feed_id"], "left")
    return joined.select(
        "snapshot_date",
        "feed_id",
        F.col("rows").cast("bigint"),
        "distinct_ids",
        "repeated_ids",
        "announced",
        (F.col("announced") - F.col("distinct_ids")).alias("missing"),
    )


def required_pages(totals: DataFrame) -> DataFrame:
    """(run_date, feed_id, page) for pages 1 to ceil(total / 50)."""
    pages = totals.where(pages_needed(F.col("announced")) > 0).select(
        "run_date",
        "feed_id",
        F.explode(F.sequence(F.lit(1).cast("bigint"), pages_needed(F.col("announced")))).alias("page"),
    )
    return pages.withColumn("page", F.col("page").cast("int"))


def landed_records(pages: DataFrame, meta: DataFrame, run_date: dt.date) -> DataFrame:
    """The records of one run day as (run_date, feed_id, page, pos, raw).

    Raises ``MissingTotalError`` or ``MissingPageError`` before anything is
    written when a feed has no usable total or a required page no good reply.
    """
    totals = announced_totals(meta.where(F.col("run_date") == F.lit(run_date)))
    require_totals(totals)
    needed = required_pages(totals)
    contents = page_contents(pages.where(F.col("run_date") == F.lit(run_date)))
    planned = needed.join(contents, ["run_date", "feed_id", "page"], "left")
    missing = planned.where(F.col("body").isNull()).select("feed_id", "page").orderBy("feed_id", "page").limit(10).collect()
    if missing:
        raise MissingPageError(
            f"run {run_date.isoformat()}: no good reply for "
            + ", ".join(f"feed {r['feed_id']} page {r['page']}" for r in missing)
        )
    return planned.select(
        "run_date", "feed_id", "page", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "raw")
    ).select("run_date", "feed_id", "page", F.col("pos").cast("int"), "raw")


def land_day(spark: SparkSession, source_dir: str, run_date: dt.date, lake_root: str | None = None) -> str:
    """Write a run day's records as JSON lines into its own snapshot-date
    folder, the announced totals beside them for the gate, and let them replace
    any earlier landing of that day; returns the new folder."""
    meta = read_meta(spark, source_dir)
    records = landed_records(read_pages(spark, source_dir), meta, run_date)
    root = landed.landing_root(spark, source_dir, lake_root)
    folder = landed.new_day_folder(root, run_date)
    records.drop("run_date").write.json(f"{folder}/records")
    totals = announced_totals(meta.where(F.col("run_date") == F.lit(run_date)))
    totals.select("feed_id", "announced").write.parquet(f"{folder}/announced")
    landed.publish_day(spark, root, run_date, folder)
    return folder


def api_to_landing(spark: SparkSession, source_dir: str, run_date=None, lake_root: str | None = None) -> DataFrame:
    """Land one run day from the recorded page replies and return the landed
    rows read back from the written JSON lines."""
    day = as_date(run_date) or default_run_date(spark, source_dir)
    return landed.read_day(spark, land_day(spark, source_dir, day, lake_root), day).drop("attempt")


PAGE_PLAN_SQL = (
    "SELECT run_date, feed_id, announced, CAST(ceil(announced / 50) AS BIGINT) AS pages FROM ("
    "SELECT run_date, feed_id, arg_max(CASE WHEN regexp_full_match(try(json_extract_string(body, '$.total')), '[0-9]+') "
    "THEN CAST(try(json_extract_string(body, '$.total')) AS BIGINT) END, CASE WHEN http_status = 200 AND "
    "try(json_type(body)) = 'OBJECT' AND regexp_full_match(try(json_extract_string(body, '$.total')), '[0-9]+') "
    "THEN requested_at END) AS announced FROM api_meta GROUP BY 1, 2)"
)


# Reference SQL (DuckDB).
_GOOD = "(http_status = 200 AND coalesce(try(json_type(body)), 'x') = 'ARRAY')"
_TOTALS_SQL = (
    "t AS (SELECT run_date, feed_id, arg_max(CAST(try(json_extract_string(body, '$.total')) AS BIGINT), "
    "requested_at) FILTER (WHERE http_status = 200 AND try(json_type(body)) = 'OBJECT' AND "
    "regexp_full_match(try(json_extract_string(body, '$.total')), '[0-9]+')) AS announced FROM api_meta GROUP BY 1, 2)"
)
FETCH_RETRY_REPORT_SQL = (
    f"WITH {_TOTALS_SQL}, g AS (SELECT *, {_GOOD} AS good FROM api_pages), "
    "pg AS (SELECT run_date, feed_id, page, count(*) AS requests, count(*) FILTER (WHERE NOT good) AS bad, "
    "bool_or(good) AS recovered, arg_max(CASE WHEN good THEN json_array_length(body) END, (requested_at, fetch_id)) "
    "FILTER (WHERE good) AS records, min(requested_at) AS first, max(requested_at) AS last FROM g GROUP BY 1, 2, 3) "
    "SELECT pg.run_date, pg.feed_id, sum(requests)::BIGINT AS requests, sum(bad)::BIGINT AS bad_requests, "
    "count(*) AS pages, count(*) FILTER (WHERE requests > 1) AS retried_pages, "
    "count(*) FILTER (WHERE NOT recovered) AS unrecovered_pages, coalesce(sum(records), 0)::BIGINT AS records, "
    "any_value(t.announced) AS announced, min(first) AS first_request, max(last) AS last_request "
    "FROM pg LEFT JOIN t ON t.run_date = pg.run_date AND t.feed_id = pg.feed_id GROUP BY 1, 2"
)
PAGE_SHIFT_ANOMALIES_SQL = (
    f"WITH {_TOTALS_SQL}, r AS (SELECT DISTINCT CAST(strptime(left(file_name, 8), '%Y%m%d') AS DATE) AS snapshot_date, "
    "feed_id, page, pos, raw FROM landing_records WHERE regexp_full_match(file_name, '[0-9]{8}_data\\.json') "
    "AND try_strptime(left(file_name, 8), '%Y%m%d') IS NOT NULL AND file_name <> '19000101_data.json'), "
    "q AS (SELECT snapshot_date, feed_id, CASE WHEN coalesce(try(json_type(raw)) = 'OBJECT', false) "
    "THEN json_extract_string(raw, '$.id') END AS id FROM r), "
    "c AS (SELECT snapshot_date, feed_id, id, count(*) AS n FROM q GROUP BY 1, 2, 3) "
    "SELECT c.snapshot_date, c.feed_id, sum(n)::BIGINT AS rows, count(id) AS distinct_ids, "
    "count(id) FILTER (WHERE n > 1) AS repeated_ids, any_value(t.announced) AS announced, "
    "any_value(t.announced) - count(id) AS missing FROM c LEFT JOIN t ON t.run_date = c.snapshot_date "
    "AND t.feed_id = c.feed_id GROUP BY 1, 2"
)
API_TO_LANDING_SQL = (
    f"WITH {_TOTALS_SQL}, day AS (SELECT min(run_date) AS d FROM api_pages WHERE run_date > (SELECT "
    "max(CAST(try_strptime(left(file_name, 8), '%Y%m%d') AS DATE)) FROM landing_records WHERE "
    "regexp_full_match(file_name, '[0-9]{8}_data\\.json'))), "
    "need AS (SELECT t.run_date, t.feed_id, CAST(p.page AS INTEGER) AS page FROM t, "
    "range(1, CAST(ceil(t.announced / 50) AS BIGINT) + 1) p(page) WHERE t.run_date = (SELECT d FROM day)), "
    f"content AS (SELECT run_date, feed_id, page, arg_max(body, (requested_at, fetch_id)) AS body FROM api_pages "
    f"WHERE {_GOOD} AND run_date = (SELECT d FROM day) GROUP BY 1, 2, 3), "
    "el AS (SELECT n.run_date, n.feed_id, n.page, unnest(CAST(json(c.body) AS JSON[])) AS raw, "
    "unnest(range(CAST(json_array_length(c.body) AS BIGINT))) AS pos FROM need n JOIN content c USING "
    "(run_date, feed_id, page)) SELECT run_date, feed_id, page, CAST(pos AS INTEGER) AS pos, CAST(raw AS VARCHAR) "
    "AS raw FROM el"
)
