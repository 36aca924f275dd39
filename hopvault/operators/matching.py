"""Telling rows that a join may match from those it cannot, before any are moved.

A join of long texts with a few keys shuffles every text, though most find no
partner. Here the keys' hashes are first marked in a bitmap of bounded size
that every task receives, and only rows whose bit is set need to be joined.
More keys than the bitmap can tell apart make it let more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopvault.lake import materialize

#: Bits for each key, and in all (16 MB).
KEY_BITS = 64
MOST_BITS = 1 << 27
#: Words of 64 bits in one row of the bitmap's table.
CHUNK_WORDS = 512


def split_by_match(rows: DataFrame, keys: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that may have equals in ``keys`` by ``columns``, and all
    others, which certainly have none. Nulls equal each other. ``keys`` is read
    more than once, so it should be stored."""
    bits = CHUNK_WORDS * 64
    wanted = min(MOST_BITS, keys.count() * KEY_BITS)
    while bits < wanted:
        bits *= 2
    slot = F.xxhash64(*columns).bitwiseAND(F.lit(bits - 1))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    marked = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    blank = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = marked.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
    chunk_bits = F.transform(in_order, lambda one: one["bits"]).alias("bitmap_words")
    bitmap = materialize(words.groupBy(chunk_of(F.col("word")).alias("bitmap_chunk")).agg(chunk_bits))
    found = F.getbit(F.get("bitmap_words", word.bitwiseAND(F.lit(CHUNK_WORDS - 1)).cast("int")), bit) == 1
    on = (chunk_of(word) == F.col("bitmap_chunk")) & found
    return rows.join(F.broadcast(bitmap), on, "left_semi"), rows.join(F.broadcast(bitmap), on, "left_anti")


def chunk_of(word: Column) -> Column:
    return F.shiftright(word, CHUNK_WORDS.bit_length() - 1)
