"""What the corpus operators hold in memory follows their blocks, not the size of a batch."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql import functions as F

from hopvault.llm import repeats, similar, textbytes

MOST_BYTES = 60 << 20


@pytest.fixture
def peaks(spark, monkeypatch):
    """Most bytes that each function given to ``mapInArrow`` holds when it gets all rows as one batch."""
    found, frame = {}, type(spark.range(0))
    apply = frame.mapInArrow

    def measured(rows, function, *args, **kwargs):
        batch = rows.toArrow().combine_chunks().to_batches()
        monkeypatch.setattr(textbytes, "_powers", {})
        tracemalloc.start()
        for _ in function(iter(batch)):
            pass
        found[function.__name__] = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return apply(rows, function, *args, **kwargs)

    monkeypatch.setattr(frame, "mapInArrow", measured)
    return found


@pytest.fixture
def long_batch(spark):
    """24 MB of made-up texts, each followed by one of forty passages."""
    words = F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.substring(F.sha2(F.concat_ws(":", "id", i), 256), 1, 8))
    passage = F.repeat(F.sha2((F.col("id") % 40).cast("string"), 256), 8)
    return spark.range(6000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.array_join(words, " "), passage).alias("text"))


def test_repeats_hold_few_bytes_of_a_long_batch(long_batch, peaks):
    cut = repeats.without_repeats(long_batch)
    assert cut.where(F.size("spans") == 0).count() == 0
    assert {"pick", "sort_runs", "cut"} <= set(peaks)
    assert max(peaks.values()) < MOST_BYTES, peaks


def test_similar_documents_hold_few_bytes_of_a_long_batch(long_batch, peaks):
    grouped = similar.similar_documents(long_batch)
    assert grouped.where(F.col("component") == F.col("doc_id")).count() == 6000
    assert {"described", "marked"} <= set(peaks)
    assert max(peaks.values()) < MOST_BYTES, peaks
