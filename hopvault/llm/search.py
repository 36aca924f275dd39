"""Ranked search of all documents for a table of query texts, by exact integer scores.

The queries' own words make a compact vocabulary. A tile of documents becomes
a dense matrix of word impacts, which is multiplied with the matrix of query
word weights. All factors are whole numbers, and the vocabulary is cut so that
every partial sum stays below 2**53: float64 products are then exact, and tiles
add up as 64-bit integers. Only the best rows of every task leave it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopvault.llm.textbytes import result_schema

#: Runs of ASCII letters and digits and of all characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
PIECE_BYTES = 1 << 20
TILE_DOCUMENTS = 256
#: Impacts stay below this, as the term frequency part of a score is under one million.
IMPACT_LIMIT = 1_000_000


def term_counts(text: str | None, vocabulary: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """The number of terms in a text, and how often each term of the vocabulary
    occurs (by its number; without a vocabulary, every term by itself)."""
    data = (text or "").encode().lower()
    total, counts, start = 0, Counter(), 0
    while start < len(data):
        edge = BREAK.search(data, start + PIECE_BYTES)
        end = edge.start() if edge else len(data)
        found = TERM.findall(data, start, end)
        total += len(found)
        counts.update(found if vocabulary is None else map(vocabulary.get, found))
        start = end
    counts.pop(None, None)
    return total, counts


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, their terms, and which query holds which term."""

    ids: list
    vocabulary: dict[bytes, int]
    pairs: np.ndarray


def query_blocks(queries: DataFrame, id_column: str, text_column: str, block_cells: int) -> Iterator[Queries]:
    """Blocks of queries whose matrix (queries times terms) has at most
    ``block_cells`` cells, or one query each; so any number of queries passes
    through the driver in bounded memory."""
    ids, vocabulary, pairs = [], {}, []
    for row in queries.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).distinct().toLocalIterator():
        terms = term_counts(row.text)[1]
        fresh = sum(term not in vocabulary for term in terms)
        if ids and (len(ids) + 1) * (len(vocabulary) + fresh) > block_cells:
            yield Queries(ids, vocabulary, np.array(pairs, np.int64).reshape(-1, 2))
            ids, vocabulary, pairs = [], {}, []
        pairs += [(len(ids), vocabulary.setdefault(term, len(vocabulary))) for term in terms]
        ids.append(row.id)
    if ids:
        yield Queries(ids, vocabulary, np.array(pairs, np.int64).reshape(-1, 2))


def corpus_statistics(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and per vocabulary term the
    documents that hold it. Every task sends one partial sum per term at most."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                total, counts = term_counts(text.as_py(), shared.value)
                documents += total > 0
                terms += total
                holding[list(counts)] += 1
        seen = np.flatnonzero(holding)
        numbers = pa.array(np.concatenate([[-2, -1], seen]).astype(np.int64))
        yield pa.RecordBatch.from_arrays([numbers, pa.array(np.concatenate([[documents, terms], holding[seen]]).astype(np.int64))], ["term", "n"])

    sums = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row.term: row.n for row in sums}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(vocabulary))], np.int64)


def term_weights(n_documents: int, holding: np.ndarray) -> np.ndarray:
    """Rare terms weigh more: a thousand times the logarithm of their rarity, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def best_of_tile(scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and document of the ``top`` best positive scores of each query
    (rows: queries); of equal scores those of earlier documents."""
    if scores.shape[1] <= top:
        return np.nonzero(scores > 0)
    edge = np.maximum(np.partition(scores, -top, axis=1)[:, -top, None], 1)
    above, level = scores > edge, scores == edge
    level &= np.cumsum(level, axis=1) <= top - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | level)


def best_rows(rows: pa.Table, top: int) -> pa.Table:
    """The ``top`` best rows of every query: highest scores, then smallest ids, null last."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = rows.column("query").to_numpy()
    first = np.searchsorted(query, query)
    return rows.filter(pa.array(np.arange(len(query)) - first < top))


def search_block(texts: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``id``, ``query`` and ``score`` of the best documents of every task."""
    n_documents, n_terms, holding = corpus_statistics(texts.select("text"), queries.vocabulary)
    weights = term_weights(n_documents, holding)
    shared = texts.sparkSession.sparkContext.broadcast((queries.vocabulary, queries.pairs, weights, len(queries.ids)))
    tile_terms = max(1, (2**53 - 1) // (IMPACT_LIMIT * max(1, int(weights.max(initial=1)))))
    schema, target = result_schema(texts, "query int, score long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs, weights, n_queries = shared.value
        matrix = np.zeros((n_queries, len(vocabulary)))
        matrix[pairs[:, 0], pairs[:, 1]] = weights[pairs[:, 1]]
        tiles = range(0, len(vocabulary), tile_terms)
        best = target.empty_table()
        for batch in batches:
            order, found = pc.sort_indices(batch.column(0)).to_numpy(), []
            for first in range(0, batch.num_rows, TILE_DOCUMENTS):
                impacts = np.zeros((min(TILE_DOCUMENTS, batch.num_rows - first), len(vocabulary)))
                for row in range(len(impacts)):
                    total, counts = term_counts(batch.column(1)[order[first + row]].as_py(), vocabulary)
                    if counts:
                        length = 50 + (50 * total * n_documents) // n_terms
                        impacts[row, list(counts)] = [1_000_000_000 * tf // (1000 * tf + 20 * length) for tf in counts.values()]
                scores = np.zeros((n_queries, len(impacts)), np.int64)
                for at in tiles:
                    scores += (matrix[:, at : at + tile_terms] @ impacts[:, at : at + tile_terms].T).astype(np.int64)
                query, document = best_of_tile(scores, top)
                found.append(pa.table([batch.column(0).take(pa.array(order[document + first])), pa.array(query.astype(np.int32)), pa.array(scores[query, document])], schema=target))
            best = best_rows(pa.concat_tables([best, *found]).combine_chunks(), top)
        yield from best.to_batches()

    return texts.mapInArrow(search, schema)


def ranked_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 50,
    block_cells: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``top`` best documents of every query: ``query_id``, ``rank`` (from 1), ``document_id``, ``score``.

    A score adds up, over the query's distinct terms, the term's weight times its
    impact: the impact grows with the term's frequency and falls with the
    document's length. Documents that share no term with a query are never listed
    for it. Equal scores go by ascending id, rows without an id last.

    Queries without terms find nothing, as do null and empty documents. Query rows
    equal in id and text count once; others are searched on their own, even with
    equal ids. Repeated documents are ranked once per row. Very long texts are read
    piece by piece. Queries are handled in blocks, each of which reads the documents twice.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spark, result = documents.sparkSession, None
    for block in query_blocks(queries, query_id_column, query_text_column, block_cells):
        names = spark.createDataFrame([(i, key) for i, key in enumerate(block.ids)], f"query int, query_id {queries.schema[query_id_column].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        ranked = search_block(texts, block, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = ranked.join(F.broadcast(names), "query").select("query_id", "rank", F.col("id").alias("document_id"), "score")
        result = found if result is None else result.unionByName(found)
    if result is None:
        return texts.limit(0).select(F.lit(None).cast(queries.schema[query_id_column].dataType).alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("document_id"), F.lit(0).cast("long").alias("score"))
    return result
