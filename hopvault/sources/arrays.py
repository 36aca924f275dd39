"""Files that each hold one large JSON array, read by many tasks.

A file is cut into byte ranges. Whether a range begins inside a string, and how
deeply nested, follows from the quotes and brackets of the ranges before it: a
first pass counts those per range, for both cases, and running sums give every
range its start. The second pass cuts out the elements. A range yields those whose
leading bracket or comma lies in it, and reads on to the end of the last one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopvault.functions.records import is_single_value
from hopvault.lake import materialize

RANGE_BYTES = 8 << 20
BATCH_BYTES = 4 << 20
BLANKS = b" \t\r\n"
QUOTE, BACKSLASH, COMMA, OPEN, CLOSE = b'"\\,[]'
#: How each byte changes the depth of nesting, and the bytes that matter at all.
STEP = np.zeros(256, np.int64)
STEP[list(b"[{")], STEP[list(b"]}")] = 1, -1
MARKS = STEP != 0
MARKS[[QUOTE, COMMA]] = True


class ArrayFileError(ValueError):
    """A file is not one JSON array as a whole."""


def open_file(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
    return store.open_input_file(name)


def read_range(file: pa.NativeFile, start: int, length: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Place and byte of every bracket, comma and string's quote in a range, and its bytes."""
    slashes = 0
    while slashes < start and file.read_at(1, start - slashes - 1) == b"\\":
        slashes += 1
    data = file.read_at(length, start)
    # An odd number of backslashes before the range escapes its first byte.
    values = np.frombuffer(b"\\" * (slashes % 2) + data, np.uint8)
    at = np.flatnonzero(MARKS[values])
    plain = np.maximum.accumulate(np.where(values == BACKSLASH, -1, np.arange(len(values)))) if len(at) else at
    run = at - 1 - np.where(at > 0, plain[at - 1], -1)
    at = at[(values[at] != QUOTE) | (run % 2 == 0)]
    return at - slashes % 2, values[at], data


def outside_strings(kinds: np.ndarray, in_string: bool) -> np.ndarray:
    """Which marks are brackets and commas that no string contains."""
    quotes = kinds == QUOTE
    return ~quotes & ((np.cumsum(quotes) + in_string) % 2 == 0)


SUMMARY = "path string, size long, start long, quotes long, blank boolean, steps array<long>, commas array<map<long,long>>"


def summary(path: str, size: int, start: int, length: int) -> tuple:
    """What a range does to those after it: its quotes, whether it is blank, and,
    if it begins outside or inside a string, its change of depth and its commas by depth."""
    with open_file(path) as file:
        _, kinds, data = read_range(file, start, length)
    steps, commas = [], []
    for in_string in (False, True):
        counted = kinds[outside_strings(kinds, in_string)]
        depth = np.cumsum(STEP[counted])
        steps.append(int(depth[-1]) if len(depth) else 0)
        commas.append(list(Counter(depth[counted == COMMA].tolist()).items()))
    return path, size, start, int((kinds == QUOTE).sum()), not data.strip(BLANKS), steps, commas


def elements(path: str, size: int, start: int, length: int, in_string: bool, depth: int, opened: bool, pos: int) -> Iterator[tuple[str, int, str]]:
    """Path, position and text of the elements that begin in a range; ``pos`` counts
    the commas between elements before it."""
    wrong = ArrayFileError(f"{path}: not one JSON array")
    at, own_end, element = start, min(start + length, size), None
    with open_file(path) as file:
        while at < own_end or element is not None:
            places, kinds, data = read_range(file, at, length)
            free = outside_strings(kinds, in_string)
            in_string ^= bool((kinds == QUOTE).sum() % 2)
            places, kinds = places[free], kinds[free]
            depths = depth + np.cumsum(STEP[kinds])
            depth = int(depths[-1]) if len(depths) else depth
            # The array's own brackets and the commas between its elements.
            border = (depths <= 1) & ~((STEP[kinds] == -1) & (depths == 1))
            last = 0
            for place, kind, level in zip(places[border].tolist(), kinds[border].tolist(), depths[border].tolist()):
                piece, last = data[last:place], place + 1
                if kind == OPEN and level == 1 and not opened and not piece.strip(BLANKS):
                    opened, element = True, []
                    continue
                if not opened or (kind, level) not in ((COMMA, 1), (CLOSE, 0)):
                    raise wrong
                if element is not None:
                    text = b"".join([*element, piece]).strip(BLANKS)
                    if text or pos or kind == COMMA:
                        yield path, pos, text.decode("utf-8", "replace")
                element, pos = None, pos + 1
                if at + place >= own_end:
                    return
                if kind == COMMA:
                    element = []
            if element is not None:
                element.append(data[last:])
            elif depth <= 0 and data[last:].strip(BLANKS):
                raise wrong
            at += len(data)
            if at >= size and (depth or in_string or not opened):
                raise wrong
    if not size:
        raise wrong


def read_array_files(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path``, ``pos`` (from 0) and ``raw`` (as served) of every element of all files at ``path``.

    An empty array gives no rows. ``ArrayFileError``, or an error of the job that
    names the file, says that a file isn't one JSON array. Spark lists the files;
    tasks read their ranges themselves, so the store must be one that Arrow knows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = materialize(files.select("path", "size", F.explode(starts).alias("start")))
    tasks = max(1, ranges.count())

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.map_(pa.int64(), pa.int64()))]
        for batch in batches:
            rows = [summary(*row.values(), range_bytes) for row in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], [*batch.schema.names, "quotes", "blank", "steps", "commas"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, n_chars = [], 0
                for element in elements(length=range_bytes, **row):
                    found.append(element)
                    n_chars += len(element[-1])
                    if n_chars > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["path", "pos", "raw"])
                        found, n_chars = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["path", "pos", "raw"])

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(column: Column | str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    starts = (
        ranges.repartition(tasks).mapInArrow(summarize, SUMMARY)
        .withColumn("in_string", sum_before("quotes") % 2 == 1)
        .withColumn("case", F.when(F.col("in_string"), 1).otherwise(0))
        .withColumn("depth", sum_before(F.get("steps", "case")))
        .withColumn("between", F.coalesce(F.try_element_at(F.get("commas", "case"), 1 - F.col("depth")), F.lit(0)))
        .select("path", "size", "start", "in_string", "depth", F.coalesce(F.max(~F.col("blank")).over(before), F.lit(False)).alias("opened"), sum_before("between").alias("pos"))
    )
    found = starts.repartition(tasks).mapInArrow(cut, "path string, pos long, raw string")
    whole = F.when(is_single_value(F.col("raw")), F.col("raw")).otherwise(F.raise_error(F.concat("path", F.lit(": not one JSON array"))))
    return found.withColumn("raw", whole)
