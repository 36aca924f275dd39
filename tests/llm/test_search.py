"""Ranked search against a plain scorer that uses whole numbers only."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from hopvault.llm import queries, search

SCHEMA = "doc_id long, text string, score string, query int"
rnd = random.Random(11)
WORDS = ["".join(rnd.choices("abcdé漢", k=rnd.randint(1, 4))) for _ in range(60)]
TEXTS = [None, "", " .,!", "Aa aA\taa", *(" ".join(rnd.choices(WORDS, k=rnd.randint(1, 30))) for _ in range(80))]
TEXTS += TEXTS[5:12] * 6 + [" ".join(rnd.choices(WORDS, k=300_000))]
ITEMS = [(1, "aa"), (2, " ".join(WORDS[:9])), (2, " ".join(WORDS[:9])), (3, None), (4, "unheard-of"), (None, WORDS[7].upper()), (5, " ".join(WORDS))]


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(documents, items, top):
    counts = [(key, Counter(terms(text))) for key, text in documents]
    counts = [(key, found, sum(found.values())) for key, found in counts if found]
    n, length = len(counts), sum(total for _, _, total in counts)
    rows = []
    for item, text in dict.fromkeys(items):
        wanted = set(terms(text))
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in found for _, found, _ in counts) + 1))) for t in wanted}
        scored = []
        for key, found, total in counts:
            m = 50 + 50 * total * n // length
            scored.append((-sum(w * (10**9 * found[t] // (1000 * found[t] + 20 * m)) for t, w in weights.items() if t in found), key is None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(len(TEXTS) - i, text, "s", 1) for i, text in enumerate(TEXTS)], SCHEMA).repartition(4)


@pytest.mark.parametrize("top,block_cells", [(7, 1 << 22), (40, 1), (500, 200)])
def test_ranks_match_a_plain_scorer(spark, documents, top, block_cells):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = search.ranked_documents(documents, items, top=top, block_cells=block_cells)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking([(len(TEXTS) - i, text) for i, text in enumerate(TEXTS)], ITEMS, top)


def test_best_of_a_tile_keeps_the_first_of_equals():
    scores = np.array([[5, 9, 5, 0, 5, 7], [0, 0, 1, 0, 0, 0], [0, 0, 0, 0, 0, 0]])
    query, document = search.best_of_tile(scores, 3)
    assert list(zip(query.tolist(), document.tolist())) == [(0, 0), (0, 1), (0, 5), (1, 2)]


def test_pieces_do_not_split_terms(monkeypatch):
    text = " ".join(rnd.choices(WORDS, k=500))
    whole = search.term_counts(text)
    monkeypatch.setattr(search, "PIECE_BYTES", 7)
    assert search.term_counts(text) == whole == (500, Counter(t.encode() for t in terms(text)))


def test_empty_tables(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert search.ranked_documents(documents.limit(0), items).count() == 0
    assert search.ranked_documents(documents, items.limit(0)).columns == ["query_id", "rank", "document_id", "score"]


def test_benchmark_neighbours_match_a_plain_scorer(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents, items = ([tuple(r) for r in queries.table(spark, folder, name).select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, queries.benchmark_neighbours(spark, folder).collect()), key=str) == plain_ranking(documents, items, 50)
