"""A paged JSON web source as a Spark Python data source.

The driver asks the meta endpoint once for the announced total and plans
ceil(total / page size) pages, split into page ranges that become input
partitions; executors fetch their pages and yield one row per record:
``(page, pos, raw)`` with ``raw`` the record's JSON text as served. A request
that does not answer as it should is repeated after a wait; if it never does,
the scan fails and names the page and the last status.

Options: ``url`` (base URL), ``meta_path`` (default ``/meta``),
``page_param`` (default ``page``), ``per_page`` (default 50),
``pages_per_partition`` (default 20), ``max_partitions`` (default 64, to
bound the load on the source), ``timeout`` seconds (default 30), ``attempts``
per request (default 3), ``wait`` seconds before a retry (default 5) and
``pages`` (for example ``"3,7-9"``): fetch only those pages, to resume a run
that stopped after landing the others.

Usage::

    spark.dataSource.register(PagedJsonSource)
    df = spark.read.format("paged_json").option("url", "https://host/breweries").load()
"""

from __future__ import annotations

import json
import math
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


ATTEMPTS = 3
RETRY_WAIT = 5.0
SPACE = re.compile(r"[ \t\r\n]*")


class PageFetchError(RuntimeError):
    """The source never answered a request with what was asked for."""


def fetch_text(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` and return (status, body text), whatever the status; 0 if nothing answers."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            status = getattr(reply, "status", 200) or 200
            return status, reply.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")
    except OSError as error:
        return 0, str(error)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only looked at, never converted: elements are cut out as served.
_decoder = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_no_constant)


def array_elements(body: str) -> list[str] | None:
    """The elements of a JSON array as served; None if the text isn't one array as a whole."""
    at = SPACE.match(body).end()
    if body[at : at + 1] != "[":
        return None
    elements, at = [], SPACE.match(body, at + 1).end()
    while body[at : at + 1] != "]" or elements:
        try:
            end = _decoder.raw_decode(body, at)[1]
        except (ValueError, RecursionError):
            return None
        elements.append(body[at:end])
        at = SPACE.match(body, end).end()
        if body[at : at + 1] == "]":
            break
        if body[at : at + 1] != ",":
            return None
        at = SPACE.match(body, at + 1).end()
    return elements if SPACE.match(body, at + 1).end() == len(body) else None


def page_elements(status: int, body: str) -> list[str] | None:
    """The records of a good page reply, None for any other."""
    return array_elements(body) if status == 200 else None


def total_announced(status: int, body: str) -> int | None:
    """The whole number that a good meta reply announces, None for any other."""
    try:
        total = json.loads(body)["total"] if status == 200 else None
    except (ValueError, TypeError, KeyError, IndexError):
        return None
    whole = isinstance(total, (int, str)) and not isinstance(total, bool) and re.fullmatch("[0-9]+", str(total))
    return int(total) if whole else None


def ask_until_good(
    requests: Iterable[Any],
    ask: Callable[[Any, int], tuple[int, str]],
    read: Callable[[int, str], Any],
    attempts: int = ATTEMPTS,
    wait: float = RETRY_WAIT,
) -> Iterator[tuple[Any, int, int, Any]]:
    """Make every request until ``read`` finds its reply good (not None).

    Yields (request, attempt, status, what was read); None was read where all
    ``attempts`` failed. Requests that failed are repeated together after one
    wait, so waiting does not add up over the pages of a task.
    """
    for attempt in range(1, attempts + 1):
        failed = []
        for request in requests:
            status, body = ask(request, attempt)
            found = read(status, body)
            if found is not None or attempt == attempts:
                yield request, attempt, status, found
            else:
                failed.append(request)
        if not failed:
            return
        requests = failed
        time.sleep(wait)


def page_url(base: str, param: str, page: int, per_page: int) -> str:
    query = urllib.parse.urlencode({param: page, "per_page": per_page})
    return f"{base}{'&' if '?' in base else '?'}{query}"


def page_count(total: int, per_page: int) -> int:
    """Pages needed for ``total`` records: ceil(total / per_page)."""
    return math.ceil(total / per_page) if total > 0 else 0


def parse_pages(text: str | None) -> set[int] | None:
    """Pages named like ``"3,7-9"``; None means every page."""
    if not text:
        return None
    pages: set[int] = set()
    for part in text.split(","):
        first, _, last = part.strip().partition("-")
        pages.update(range(int(first), int(last or first) + 1))
    return pages


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.base = options["url"].rstrip("/")
        self.meta_path = options.get("meta_path", "/meta")
        self.param = options.get("page_param", "page")
        self.per_page = int(options.get("per_page", 50))
        self.per_partition = int(options.get("pages_per_partition", 20))
        self.max_partitions = int(options.get("max_partitions", 64))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("attempts", ATTEMPTS)), float(options.get("wait", RETRY_WAIT))
        self.only = parse_pages(options.get("pages"))

    def announced_total(self) -> int:
        url = self.base + self.meta_path
        _, _, status, total = next(ask_until_good([url], lambda url, _: fetch_text(url, self.timeout), total_announced, *self.retries))
        if total is None:
            raise PageFetchError(f"meta request answered {status} without a total")
        return total

    def partitions(self) -> list[InputPartition]:
        pages = page_count(self.announced_total(), self.per_page)
        if pages == 0:
            return []
        size = max(self.per_partition, math.ceil(pages / self.max_partitions))
        ranges = [PageRange(p, min(p + size - 1, pages)) for p in range(1, pages + 1, size)]
        if self.only is None:
            return ranges
        return [r for r in ranges if any(r.first <= p <= r.last for p in self.only)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        pages = (page for page in range(partition.first, partition.last + 1) if self.only is None or page in self.only)

        def ask(page: int, _: int) -> tuple[int, str]:
            return fetch_text(page_url(self.base, self.param, page, self.per_page), self.timeout)

        for page, _, status, records in ask_until_good(pages, ask, page_elements, *self.retries):
            if records is None:
                raise PageFetchError(f"page {page} answered {status} without a JSON array")
            for pos, record in enumerate(records):
                yield page, pos, record


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json")``: records of a paged JSON source."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> StructType:
        return StructType(
            [
                StructField("page", IntegerType(), False),
                StructField("pos", IntegerType(), False),
                StructField("raw", StringType(), False),
            ]
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedReader(self.options, schema)
