"""Web archives against Python's own gzip and hashes, and against damage."""

import base64
import glob
import gzip
import hashlib
import io
import os

import pytest

from hopvault.llm import archives, queries

SCHEMA = "page_id long, url string, html string, path string, first string"
LONG = "<p>ä \r\n\r\n</p>" * 300_000
PAGES = [
    (5, "https://a.example/x y?q=ä", "<p>same</p>", "p", "f"), (3, None, "<p>same</p>", "p", "f"), (3, "u", "<p>same</p>", "p", "f"),
    (9, "u\r\nWARC-Type: metadata", "<p>same</p>", "p", "f"), (1, "u", None, "p", "f"), (2, "u", "", "p", "f"), (4, "u", "漢字 \r\n\r\n WARC/1.1", "p", "f"),
    (None, "u", "<p>same</p>", "p", "f"), (6, "u", LONG, "p", "f"), (7, "u", LONG, "p", "f"), (8, "u", "x", "p", "f"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = f"file:{tmp_path_factory.mktemp('archives')}/made"
    return folder, archives.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder)


def test_pages_come_back_whole(written):
    rows = archives.read_archives(written[1]).where("record_type != 'warcinfo'").select("*", archives.row_id(archives.F.col("record_id")).alias("id")).collect()
    first = {digest(html): min(str(p[0]) for p in PAGES if p[0] is not None and digest(p[2]) == digest(html)) for _, _, html, _, _ in PAGES}
    assert len(rows) == len(PAGES)
    expected = sorted((str(key), len((html or "").encode()), digest(html), str(key) != first[digest(html)] and key is not None) for key, _, html, _, _ in PAGES)
    assert sorted((str(r.id), r.payload_bytes, r.payload_digest, r.record_type == "revisit") for r in rows) == expected
    texts = {str(key): (html or "").encode() for key, _, html, _, _ in PAGES}
    for r in rows:
        if r.record_type == "revisit":
            assert r.payload is None and r.refers_to == f"urn:record:{first[r.payload_digest]}"
        else:
            assert r.payload == texts[str(r.id)] and r.refers_to is None


def test_every_record_is_a_member_of_its_own(written):
    folder, listed = written
    files = {r.path: r for r in listed.collect()}
    assert len(glob.glob(f"{folder[5:]}/records/*")) == len(files)
    for path, archive in files.items():
        data = open(path[5:], "rb").read()
        offsets = sorted(r.offset for r in archives.read_archives(listed, payloads=False).where(archives.F.col("path") == path).collect())
        assert len(data) == archive.n_bytes and len(offsets) == archive.n_records + 1
        for start, end in zip(offsets, [*offsets[1:], len(data)]):
            record = gzip.decompress(data[start:end])
            head, _, rest = record.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n") and f"Content-Length: {len(rest) - 4}".encode() in head


def test_archives_are_closed_when_full(spark, tmp_path):
    pages = spark.range(20).selectExpr("id AS page_id", "'u' AS url", "sha2(string(id), 512) AS html").coalesce(1)
    listed = archives.write_archives(pages, str(tmp_path / "small"), archive_bytes=2000)
    assert listed.count() > 3 and archives.read_archives(listed).where("record_type = 'response'").count() == 20


def test_small_payloads_are_always_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    rows = archives.read_archives(archives.write_archives(pages, str(tmp_path / "made"), least_bytes=3))
    assert rows.where("record_type = 'revisit'").select("record_id").collect() == [("urn:record:4",)]


@pytest.mark.parametrize("harm", ["cut", "text", "digest", "length"])
def test_damage_is_found(harm):
    record = archives.page_member("1", "u", b"<p>some text</p>", None, "2026-01-01T00:00:00Z")
    plain = gzip.decompress(record)
    harmed = {
        "cut": record[:-20], "text": gzip.compress(plain.replace(b"some", b"same")),
        "digest": gzip.compress(plain.replace(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A")), "length": gzip.compress(plain.replace(b"\r\n\r\n", b"\r\n\r\n+", 1)),
    }[harm]
    assert len(list(archives.read_records(io.BytesIO(record * 2)))) == 2
    with pytest.raises(archives.ArchiveError):
        list(archives.read_records(io.BytesIO(record + harmed)))


def test_no_pages_make_no_archives(spark, tmp_path):
    listed = archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert listed.count() == 0 and archives.read_archives(listed).count() == 0


def test_listed_pages_match_their_hashes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = {r.page_id: r.html or "" for r in queries.table(spark, folder, "pages").collect()}
    first = {}
    for key in sorted(pages):
        first.setdefault(pages[key], key)
    expected = [
        (key, len(html.encode()), digest(html), *(("response", None) if first[html] == key else ("revisit", first[html]))) for key, html in sorted(pages.items())
    ]
    assert sorted(map(tuple, queries.archived_pages(spark, folder).collect())) == expected
