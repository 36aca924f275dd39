"""The texts of an Arrow batch as flat UTF-8 bytes, split and hashed with numpy.

A batch is handled in blocks of a few megabytes, so a task's memory follows
the block size and the longest single text, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 4 << 20
#: Text bytes hashed at once; the hashes and what is made of them take many times their size.
HASHED_BYTES = 512 << 10

#: Odd base of the polynomial hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words: all but space and the controls from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

_powers = {}


def result_schema(rows: DataFrame, columns: str, kept: int = 1) -> tuple[T.StructType, pa.Schema]:
    """The first ``kept`` columns of ``rows``, then ``columns``, for Spark and for Arrow."""
    schema = T.StructType([*rows.schema[:kept], *T.StructType.fromDDL(columns)])
    return schema, to_arrow_schema(schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """``rows``, of which there must be one at least, as an Arrow batch."""
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def unnumbered_once(rows: DataFrame) -> DataFrame:
    """``rows`` with one row per ``text_key`` of those whose ``id`` is null, so
    that id and text together name a row."""
    return rows.where("id is not null").unionByName(rows.where("id is null").dropDuplicates(["text_key"]))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, bounds) for consecutive rows.

    Row ``first + i`` covers ``bytes[bounds[i]:bounds[i + 1]]``; null is empty.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1)
        yield first, last, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: the longest runs of bytes for which
    ``in_word`` (a table over the 256 byte values) holds, within one text."""
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = in_word[data]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside[:n]
    fresh = np.zeros(n + 1, dtype=bool)
    fresh[bounds] = True
    starts = np.flatnonzero(inside & (~before | fresh))
    ends = np.flatnonzero(before & (~inside | fresh))
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, HASHED_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` reads any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))
