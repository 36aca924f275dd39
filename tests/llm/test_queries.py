"""The corpus queries, column by column, against plain versions over small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from hopvault.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
rnd = random.Random(11)
WORDS = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 8))) for _ in range(900)] + ["Ünder", "漢字", "été", "#tag", "&", "x|y"]


def prose(n):
    return " ".join(rnd.choices(WORDS, k=n))


BASE, PASSAGE, ITEM = prose(150), prose(110), prose(25)
TEXTS = [
    None, "", " \n\t ", "one", "One two", "one two", BASE, BASE, BASE.replace(BASE.split()[70], "edit", 1), BASE + " end", prose(40) + " " + PASSAGE + " " + prose(30),
    PASSAGE + "\n" + prose(12), "ab " * 400, "é" * 700, "line one here\nline one here\n\nline two\nline one here", prose(30) + " " + ITEM + "! " + prose(9),
    " ".join(ITEM.upper().split()[3:15]), "short ITEM here, found", prose(40000), *(prose(rnd.randint(5, 120)) for _ in range(12)),
]
ITEMS = [("b1", ITEM), ("b2", prose(14)), ("b10", "Short item"), ("b3", None), ("b4", "..."), ("b5", ITEM.replace(" ", ", "))]


def write(spark, folder, texts, items):
    spark.createDataFrame([(i, text, "x", "s", None) for i, text in enumerate(texts)], DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, len(texts), 2)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("corpus")), TEXTS, ITEMS)


def by_id(frame, *columns):
    rows = frame.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(TEXTS)))
    return {row.doc_id: tuple(row[name] for name in columns) for row in rows}


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def test_sharded_documents(spark, corpus):
    rows = queries.sharded_documents(spark, corpus).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert {r.law for r in rows} == {"bytes"} and all(0 <= r.shard < 40 and r.grown_shard is None for r in rows)
    for shard, count in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))


def test_contaminated_documents(spark, corpus):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    expected = {}
    for i, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), set()
        for item, content in ITEMS:
            parts = words(content)
            size = min(10, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if parts else set()
            for at in range(len(own) - size + 1) if windows else ():
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        expected[i] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert by_id(queries.contaminated_documents(spark, corpus), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert max(found[2] for found in expected.values()) >= 2


def test_ruled_documents(spark, corpus):
    expected = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
    found = by_id(queries.ruled_documents(spark, corpus), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: row[:-1] for i, row in found.items()} == expected
    assert not any(row[-2] and row[-1] for row in found.values())


def test_linked_documents(spark, corpus):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    assert by_id(queries.linked_documents(spark, corpus), "n_shingles", "component_id") == {i: (len(sets[i]), component[i]) for i in sets}
    assert component[9] == 6 and component[5] == 4


def test_unrepeated_documents(spark, corpus):
    data = [(text or "").encode() for text in TEXTS]
    seen = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    expected = {}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if seen[d[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(byte for byte, out in zip(d, gone) if not out)
        expected[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert by_id(queries.unrepeated_documents(spark, corpus), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert expected[10][1] > 400


def test_packed_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, places = queries.packed_documents(spark, corpus).collect(), {}
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 1024))) and all(r.length == 1024 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))] and sum(r.length for r in pieces) == len(ids)
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(array("I", ids[r.start : r.start + r.length]).tobytes()) for r in pieces]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        ends = [0, *(offset + length for offset, length in sorted(spans))]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 1024


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write(spark, str(tmp_path / "none"), [], [])
    for query in (
        queries.sharded_documents, queries.contaminated_documents, queries.ruled_documents, queries.linked_documents, queries.unrepeated_documents,
        queries.packed_documents, queries.document_languages, queries.document_quality, queries.benchmark_neighbours,
    ):
        assert query(spark, folder).count() == 0, query.__name__
