"""The paged source against a folder served through file URLs (no network)."""

import json
import os
import urllib.parse
import urllib.request

import pytest

from hopvault.sources import paged
from hopvault.sources.paged import PagedJsonSource, page_count


class FolderOpener:
    """Serves ``meta`` and ``page=N`` requests from files in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, timeout):
        if url.endswith("/meta"):
            name = "meta.json"
        else:
            query = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
            name = f"page-{query['page'][0]}.json"
        path = os.path.join(self.folder, name)
        if not os.path.exists(path):
            return 500, "<html>error</html>"
        with open(path, encoding="utf-8") as f:
            return 200, f.read()


def serve(folder, total, per_page=50, broken=()):
    with open(os.path.join(folder, "meta.json"), "w") as f:
        json.dump({"total": str(total), "page": "1", "per_page": str(per_page)}, f)
    for page in range(1, page_count(total, per_page) + 1):
        if page in broken:
            continue
        first = (page - 1) * per_page
        # made-up records for the test
        records = [{"id": f"r{i}", "name": f"Brewery {i}"} for i in range(first, min(first + per_page, total))]
        with open(os.path.join(folder, f"page-{page}.json"), "w") as f:
            json.dump(records, f)


@pytest.mark.parametrize("total,pages", [(0, 0), (49, 1), (50, 1), (51, 2)])
def test_page_count(total, pages):
    assert page_count(total, 50) == pages


def test_reads_every_page(spark, tmp_path, monkeypatch):
    serve(str(tmp_path), 123)
    monkeypatch.setattr(paged, "fetch_text", FolderOpener(str(tmp_path)))
    reader = paged.PagedReader({"url": "http://source.example/breweries", "pages_per_partition": "1"}, None)
    parts = reader.partitions()
    assert [(p.first, p.last) for p in parts] == [(1, 1), (2, 2), (3, 3)]
    rows = [r for p in parts for r in reader.read(p)]
    assert len(rows) == 123 and rows[50][:2] == (2, 0)
    assert json.loads(rows[-1][2])["id"] == "r122"


def test_failing_page_is_named(tmp_path, monkeypatch):
    serve(str(tmp_path), 120, broken={2})
    monkeypatch.setattr(paged, "fetch_text", FolderOpener(str(tmp_path)))
    reader = paged.PagedReader({"url": "http://source.example/breweries", "wait": "0"}, None)
    with pytest.raises(paged.PageFetchError, match="page 2 answered 500"):
        [r for p in reader.partitions() for r in reader.read(p)]


def test_registered_format_reads_file_urls(spark, tmp_path):
    serve(str(tmp_path), 60)
    spark.dataSource.register(PagedJsonSource)
    df = (
        spark.read.format("paged_json")
        .option("url", f"file://{tmp_path}")
        .option("meta_path", "/meta.json")
        .load()
    )
    assert df.schema.names == ["page", "pos", "raw"]
    assert urllib.request.urlopen(f"file://{tmp_path}/meta.json").read()


def test_resume_fetches_only_named_pages(tmp_path, monkeypatch):
    serve(str(tmp_path), 240)
    monkeypatch.setattr(paged, "fetch_text", FolderOpener(str(tmp_path)))
    reader = paged.PagedReader({"url": "http://source.example/breweries", "pages": "2,4-5", "pages_per_partition": "2"}, None)
    rows = [r for p in reader.partitions() for r in reader.read(p)]
    assert sorted({r[0] for r in rows}) == [2, 4, 5] and len(rows) == 140


@pytest.mark.parametrize("body,elements", [
    ("[]", []), (" [ ] \n", []), ('[{"a": "]\\"[,"} , 1.50,null]', ['{"a": "]\\"[,"}', "1.50", "null"]), ("[1,]", None), ("[,1]", None), ("[1", None),
    ("[1] 2", None), ("{}", None), ("", None), ("[NaN]", None), ("[1 2]", None), ("[" * 100_000, None), ("[1e999, " + "9" * 5000 + "]", ["1e999", "9" * 5000]),
])
def test_elements_are_cut_out_as_served(body, elements):
    assert paged.array_elements(body) == elements


def test_failed_requests_are_repeated_together_after_one_wait(monkeypatch):
    waits, asked = [], []
    monkeypatch.setattr(paged.time, "sleep", waits.append)

    def ask(page, attempt):
        asked.append(page)
        return (200, "[7]") if page % 3 < attempt else (503, "")

    rows = list(paged.ask_until_good(range(6), ask, paged.page_elements))
    assert asked == [0, 1, 2, 3, 4, 5, 1, 2, 4, 5, 2, 5] and waits == [5.0, 5.0]
    assert sorted(rows) == [(page, page % 3 + 1, 200, ["7"]) for page in range(6)]
    assert [row[1:] for row in paged.ask_until_good([1], lambda page, attempt: (404, ""), paged.page_elements)] == [(3, 404, None)]
