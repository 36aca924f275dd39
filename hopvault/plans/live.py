"""Landing a run day straight from the paged source, request by request.

The source is anything that answers requests: the live web service, or replies
recorded earlier. Requests are rows of a table, spread over tasks; each is
repeated until its reply is good. What was served is written to a folder of its
own and becomes the day's landing only once every page is there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date
from hopvault.plans.defaults import default_run_date
from hopvault.plans.fetch import required_pages
from hopvault.schema import PAGE_SIZE
from hopvault.sources import landed
from hopvault.sources.api import read_meta, read_pages
from hopvault.sources.paged import (
    ATTEMPTS,
    RETRY_WAIT,
    PageFetchError,
    ask_until_good,
    fetch_text,
    page_elements,
    page_url,
    total_announced,
)


class Source(Protocol):
    """Where replies come from. Tables of requests have ``feed_id``, ``page``
    (null for the total) and whatever ``ask`` needs to find the reply."""

    ask: Callable[[dict, int], tuple[int, str]]

    def feeds(self, run_date: dt.date) -> DataFrame: ...

    def pages(self, plan: DataFrame, run_date: dt.date) -> DataFrame: ...


@dataclass(frozen=True)
class WebSource:
    """The live web service: one address per feed; ``tasks`` of them ask at a time."""

    spark: SparkSession = field(repr=False)
    urls: dict[int, str]
    tasks: int = 8
    meta_path: str = "/meta"
    page_param: str = "page"
    timeout: float = 30.0

    @property
    def ask(self) -> Callable[[dict, int], tuple[int, str]]:
        meta_path, page_param, timeout = self.meta_path, self.page_param, self.timeout

        def ask(request: dict, attempt: int) -> tuple[int, str]:
            url, page = request["url"], request["page"]
            return fetch_text(url + meta_path if page is None else page_url(url, page_param, page, PAGE_SIZE), timeout)

        return ask

    def feeds(self, run_date: dt.date) -> DataFrame:
        rows = [(feed, None, url.rstrip("/")) for feed, url in self.urls.items()]
        return self.spark.createDataFrame(rows, "feed_id bigint, page int, url string").repartition(self.tasks)

    def pages(self, plan: DataFrame, run_date: dt.date) -> DataFrame:
        urls = self.feeds(run_date).select("feed_id", "url")
        return plan.join(F.broadcast(urls), "feed_id").repartition(self.tasks)


def recorded_reply(request: dict, attempt: int) -> tuple[int, str]:
    """The reply recorded for this attempt; nothing answers after the last one."""
    replies = request["replies"] or []
    return (replies[attempt - 1]["http_status"], replies[attempt - 1]["body"] or "") if attempt <= len(replies) else (0, "")


@dataclass(frozen=True)
class RecordedSource:
    """Replies recorded earlier, given again in the order of the requests."""

    page_replies: DataFrame
    meta_replies: DataFrame
    ask = staticmethod(recorded_reply)

    def feeds(self, run_date: dt.date) -> DataFrame:
        replies = F.array_sort(F.collect_list(F.struct("requested_at", "http_status", "body"))).alias("replies")
        found = self.meta_replies.where(F.col("run_date") == F.lit(run_date)).groupBy("feed_id").agg(replies)
        return found.select("feed_id", F.lit(None).cast("int").alias("page"), "replies")

    def pages(self, plan: DataFrame, run_date: dt.date) -> DataFrame:
        replies = F.array_sort(F.collect_list(F.struct("requested_at", "fetch_id", "http_status", "body"))).alias("replies")
        found = self.page_replies.where(F.col("run_date") == F.lit(run_date)).groupBy("feed_id", "page").agg(replies)
        return plan.join(found, ["feed_id", "page"], "left").select("feed_id", "page", "replies")


FETCHED = "feed_id bigint, page int, pos int, raw string, attempt int, status int"


def fetched(requests: DataFrame, ask: Callable, read: Callable[[int, str], list[str] | None], attempts: int, wait: float) -> DataFrame:
    """One row per record of every good reply; one without ``raw`` for a request that always failed."""
    names = [column.split()[0] for column in FETCHED.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few requests at a time: each may carry its recorded replies.
        rows = (row for batch in batches for at in range(0, batch.num_rows, 32) for row in batch.slice(at, 32).to_pylist())
        for request, attempt, status, records in ask_until_good(rows, ask, read, attempts, wait):
            found = list(enumerate(records)) if records is not None else [(None, None)]
            columns = zip(*((request["feed_id"], request["page"], pos, raw, attempt, status) for pos, raw in found))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names=names)

    return requests.mapInArrow(fetch, FETCHED)


def require_replies(rows: DataFrame, run_date: dt.date, attempts: int) -> None:
    bad = rows.where("raw IS NULL").select("feed_id", "page", "status").orderBy("feed_id", "page").limit(10).collect()
    if bad:
        asked = (f"feed {row.feed_id} {'total' if row.page is None else f'page {row.page}'} (status {row.status})" for row in bad)
        raise PageFetchError(f"run {run_date.isoformat()}: no good reply in {attempts} attempts for {', '.join(asked)}")


def land_run(
    spark: SparkSession, source: Source, run_date: dt.date, root: str, attempts: int = ATTEMPTS, wait: float = RETRY_WAIT
) -> str:
    """Fetch and land one run day below ``root``; return the day's new folder.

    If any request fails for good, ``PageFetchError`` names feed, page and status,
    and an earlier landing of the day stays in force.
    """

    def read_total(status: int, body: str) -> list[str] | None:
        total = total_announced(status, body)
        return None if total is None else [str(total)]

    folder = landed.new_day_folder(root, run_date)
    fetched(source.feeds(run_date), source.ask, read_total, attempts, wait).write.parquet(f"{folder}/totals")
    totals = spark.read.schema(FETCHED).parquet(f"{folder}/totals")
    if totals.isEmpty():
        raise PageFetchError(f"run {run_date.isoformat()}: the source names no feed")
    require_replies(totals, run_date, attempts)
    totals.select("feed_id", F.col("raw").cast("bigint").alias("announced")).write.parquet(f"{folder}/announced")

    plan = required_pages(landed.read_totals(spark, folder, run_date)).select("feed_id", "page")
    fetched(source.pages(plan, run_date), source.ask, page_elements, attempts, wait).write.option("ignoreNullFields", "false").json(f"{folder}/records")
    require_replies(spark.read.schema(FETCHED).json(f"{folder}/records"), run_date, attempts)
    landed.publish_day(spark, root, run_date, folder)
    return folder


def land_from_live_source(
    spark: SparkSession,
    source_dir: str,
    run_date=None,
    lake_root: str | None = None,
    source: Source | None = None,
    attempts: int = ATTEMPTS,
    wait: float = RETRY_WAIT,
) -> DataFrame:
    """Fetch a run day with retries, land it, and return the landed rows with the
    attempt that brought each page. Without a ``source``, the replies recorded in
    the tables under ``source_dir`` stand in for it."""
    day = as_date(run_date) or default_run_date(spark, source_dir)
    source = source or RecordedSource(read_pages(spark, source_dir), read_meta(spark, source_dir))
    folder = land_run(spark, source, day, landed.landing_root(spark, source_dir, lake_root), attempts, wait)
    return landed.read_day(spark, folder, day)
