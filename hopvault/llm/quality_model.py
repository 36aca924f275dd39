"""A supervised subword-embedding classifier of document quality.

Every word and every run of a few characters is hashed to one of a fixed number
of learned vectors; a document is the mean of its vectors, and a softmax layer
turns the mean into class probabilities. Vectors and layer are trained
together by stochastic gradient descent in numpy on a bounded sample of
labelled texts. As the softmax of two classes needs only the difference of
their scores, and the layer is linear in the mean, scoring looks up one number
per feature: the vector already multiplied with the layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopvault.llm.textbytes import NOT_SPACE, prefix_sums, result_schema, span_hashes, text_blocks, word_spans

#: Lengths of the character n-grams.
GRAMS = (2, 4)


#: Bytes of text that are hashed at once; longer texts are hashed alone.
BLOCK = 1 << 20


def features(data: np.ndarray, bounds: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and row of every feature, one kind after the other: words, pairs of words, character n-grams."""
    sums = prefix_sums(data)

    def hashed(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (span_hashes(sums, starts, ends) % np.uint64(buckets)).astype(np.int64)

    starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    yield hashed(starts, ends), rows
    yield hashed(starts[pairs], ends[pairs + 1]), rows[pairs]
    # Every byte but those that go on with a character begins one.
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    row_of = np.searchsorted(bounds, characters[:-1], side="right") - 1
    for n in GRAMS:
        first = np.flatnonzero(row_of[n - 1 :] == row_of[: len(row_of) - n + 1])
        yield hashed(characters[first], characters[first + n]), row_of[first]


def train(texts: list[str], classes: list[int], buckets: int, width: int, epochs: int, rate: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """The trained score of every bucket for class 1 against class 0, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    layer, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for _, _, data, bounds in text_blocks(pa.array(texts, pa.large_string()), 1):
        documents.append(np.unique(np.concatenate([found for found, _ in features(data, bounds, buckets)]), return_counts=True))
    order, step = np.arange(len(texts)), 0
    for _ in range(epochs):
        rng.shuffle(order)
        for i in order:
            ids, counts = documents[i]
            now = rate * (1 - step / (epochs * len(texts)))
            step += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            mean = share @ vectors[ids]
            scores = mean @ layer + bias
            chances = np.exp(scores - scores.max())
            slope = chances / chances.sum()
            slope[classes[i]] -= 1
            # A feature's own gradient is its share of the document's; the
            # usual scheme gives each feature the whole, so frequent ones learn faster.
            vectors[ids] -= now * np.minimum(1, share * 50)[:, None] * (layer @ slope)
            layer -= now * np.outer(mean, slope)
            bias -= now * slope * 0.1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def labelled_texts(documents: DataFrame, labels: DataFrame, at_most: int) -> list[tuple[str, int]]:
    """Texts and classes of up to ``at_most`` labelled documents, picked by the hash of their ids.

    Only ids are joined to pick them; of the texts, no others than those picked are sent anywhere.
    """
    known = labels.where("label IN (0, 1)").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    picked = known.join(documents.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(at_most).collect()
    chosen = documents.sparkSession.createDataFrame(picked, known.schema)
    texts = documents.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "id")
    rows = texts.groupBy("id", "label").agg(F.min("text").alias("text")).collect()
    return [(row.text, row.label) for row in sorted(rows, key=lambda row: row.id)]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    buckets: int = 1 << 18,
    width: int = 8,
    epochs: int = 6,
    rate: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """One row per document: its id and ``score``, the chance of label 1.

    ``labels`` gives ids of documents a 0 or 1; the model learns from at most
    ``max_examples`` of them, picked by the hash of their id. Other labels, rows
    without an id and null texts teach nothing; an id with both labels counts as 1,
    one with several texts teaches the first. A text without features gets the
    score of the bias alone; with no examples at all every score is 0.5. Very long
    texts are scored whole, one at a time.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_texts(rows, labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")), max_examples)
    learned, bias = train([text for text, _ in sample], [label for _, label in sample], buckets, width, epochs, rate)
    shared = documents.sparkSession.sparkContext.broadcast(learned.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            means = []
            for _, _, data, bounds in text_blocks(batch.column(1), BLOCK):
                total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64)
                for found, rows in features(data, bounds, len(learned)):
                    total += np.bincount(rows, weights=learned[found], minlength=len(total))
                    count += np.bincount(rows, minlength=len(count))
                means.append(total / np.maximum(1, count))
            chances = 1 / (1 + np.exp(-(np.concatenate(means) + bias))) if means else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances)], schema=target)

    rows = documents.select(id_column, text_column)
    schema, target = result_schema(rows, "score double")
    return rows.mapInArrow(score, schema)
