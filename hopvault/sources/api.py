"""Recorded replies of the paged source.

``api_pages`` holds every page request of a run (status and body, retries
included) and ``api_meta`` every request of the meta endpoint, whose body
announces how many records a feed holds that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.records import is_single_value
from hopvault.schema import PAGE_SIZE

PAGES_TABLE = "api_pages"
META_TABLE = "api_meta"


def read_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{PAGES_TABLE}.parquet")


def read_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{META_TABLE}.parquet")


def is_json_array(body: Column) -> Column:
    """True when the whole body is a JSON array (``[]`` included); never null."""
    return F.coalesce(F.json_array_length(body).isNotNull() & is_single_value(body), F.lit(False))


def is_good_page(status: Column, body: Column) -> Column:
    """A good page reply: status 200 and a JSON array body."""
    return (status == 200) & is_json_array(body)


def announced_total(body: Column) -> Column:
    """``total`` of a meta reply when it is a whole number, given as a JSON
    number or as a string of digits; null otherwise (and for non-objects)."""
    total_text = F.get_json_object(body, "$.total")
    return F.when(total_text.rlike(r"^[0-9]+$"), total_text.try_cast("bigint"))


def announced_totals(meta: DataFrame) -> DataFrame:
    """Announced total per (run_date, feed_id): the latest 200 reply whose
    total reads as a whole number, of several at once the largest total. Pairs
    without such a reply have null."""
    usable = meta.select(
        "run_date",
        "feed_id",
        "requested_at",
        F.when(F.col("http_status") == 200, announced_total(F.col("body"))).alias("total"),
    )
    return usable.groupBy("run_date", "feed_id").agg(
        F.max(F.when(F.col("total").isNotNull(), F.struct("requested_at", "total"))).getField("total").alias("announced")
    )


def pages_needed(total: Column) -> Column:
    """Pages required for ``total`` records: ceil(total / page size)."""
    return F.ceil(total / F.lit(PAGE_SIZE)).cast("bigint")


def page_contents(pages: DataFrame) -> DataFrame:
    """Content of each (run_date, feed_id, page): the good request with the
    latest requested_at, ties to the highest fetch_id."""
    good = pages.where(is_good_page(F.col("http_status"), F.col("body")))
    return good.groupBy("run_date", "feed_id", "page").agg(
        F.max_by(F.col("body"), F.struct("requested_at", "fetch_id")).alias("body")
    )
