"""Removing long passages that occur more than once in a corpus.

Texts are read as sequences of bytes, or of words, each standing for itself
by a 64-bit hash. "Units" below are whichever of the two is compared.

A suffix array lists the suffixes of all texts in order, so equal strings
stand side by side. Sorting every suffix is not needed: each stretch of
``length`` units picks one of its own positions by content (the smallest hash
of a few units), so equal stretches pick the same one, and only the suffixes
that begin at picked positions are sorted.

The sort is a distributed merge sort. A task sorts its suffixes and sends them
as runs in which each suffix is stored as the number of bytes it shares with
the one before it and the rest. Runs are merged by a tree of losers that
remembers how much each loser shares with its winner and compares only beyond
that. The merged order yields the shared lengths between neighbours, and with
the units before each position, how far a repeat reaches to both sides.
Positions with the same surroundings on both sides are sent and compared as one,
so a passage that repeats itself over and over stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopvault.lake import materialize
from hopvault.llm.textbytes import HASHED_BYTES, NOT_SPACE, as_batch, prefix_sums, result_schema, span_hashes, text_blocks, unnumbered_once, word_spans
from hopvault.operators.matching import split_by_match

#: Units hashed to pick a position.
GRAM = 16
#: Suffixes that one task merges, about.
BUCKET_SUFFIXES = 20_000
#: Suffix bytes that a task gathers before it sorts and sends them.
RUN_BYTES = 4 << 20

#: Turns the bytes and bounds of some texts into their units and the bounds of these.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def as_bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, bounds


def passage_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    # Chinese and Japanese are written without spaces: each character is a word.
    wide = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    return word_spans(data, np.unique(np.concatenate([bounds, wide, wide + 3])), NOT_SPACE)[:2]


def as_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = passage_words(data, bounds)
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, bounds)


def reach_of(length: int) -> int:
    """How many positions of a stretch compete to be picked."""
    return max(1, length * 5 // 8)


def least_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For every ``reach`` hashes in a row the smallest, its place in the lower half."""
    # The place fills the lower half, so the first of equal hashes wins.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes)).astype(np.uint64)
    width = 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (reach - width)], least[reach - width :]) if width < reach else least


def picked_positions(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that stretches of ``length`` units pick, and hashes of the
    units behind them that every such stretch contains."""
    reach = reach_of(length)
    core = length - reach + 1
    gram = min(GRAM, core)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    least = least_places(span_hashes(sums, at, at + gram), reach)
    inside = np.zeros(len(data) + 1, np.int8)
    whole = np.diff(bounds) >= length
    inside[bounds[:-1][whole]] += 1
    inside[bounds[1:][whole] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    picked = least[starts]
    picked = (picked[np.append(True, picked[1:] != picked[:-1])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    picked = np.unique(picked)
    return picked, span_hashes(sums, picked, picked + core)


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, given that ``known`` bytes are equal."""
    upto, step = min(len(a), len(b)), 64
    while known < upto and a[known : known + step] == b[known : known + step]:
        known += step
    if known >= upto:
        return upto
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return min(known, upto)


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the lengths shared with the string before, and the rests."""
    shared = [0, *(shared_length(a, b) for a, b in zip(suffixes, suffixes[1:]))]
    return shared, [suffix[n:] for n, suffix in zip(shared, suffixes)]


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs: yields (run, index in it, bytes shared with the
    string before, string) in order.

    ``shared[i]`` is what run ``i``'s next string shares with the last one
    given out. Of two strings, the one that shares more is the smaller; only
    if both share equally much are they compared, from there on.
    """
    k = len(runs)
    strings = [rests[0] if rests else None for _, rests in runs]
    shared, index = [0] * k, [0] * k

    def duel(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then remembers what it shares with the winner."""
        if strings[a] is None or strings[b] is None:
            return (b, a) if strings[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = shared_length(strings[a], strings[b], shared[a])
        winner, loser = (a, b) if strings[a][common : common + 1] <= strings[b][common : common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    losers = [0] * k
    level = {k + i: i for i in range(k)}
    for node in range(k - 1, 0, -1):
        level[node], losers[node] = duel(level[2 * node], level[2 * node + 1])
    winner = level[1] if k > 1 else 0
    while k and strings[winner] is not None:
        at, string = index[winner], strings[winner]
        yield winner, at, shared[winner], string
        own_shared, rests = runs[winner]
        index[winner] = at = at + 1
        if at < len(rests):
            strings[winner] = string[: own_shared[at]] + rests[at]
            shared[winner] = own_shared[at]
        else:
            strings[winner] = None
        node = (winner + k) // 2
        while node:
            winner, losers[node] = duel(winner, losers[node])
            node //= 2


def common_starts(rows: np.ndarray, a: np.ndarray, b: np.ndarray, at_once: int = 8192) -> np.ndarray:
    """How many leading values the rows ``a`` and ``b`` share, pair by pair."""
    out = np.empty(len(a), np.int64)
    for i in range(0, len(a), at_once):
        differ = rows[a[i : i + at_once]] != rows[b[i : i + at_once]]
        out[i : i + at_once] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def extents(shared: list[int], lefts: list[bytes], length: int, unit: np.dtype) -> list[tuple[int, int]]:
    """How far repeats reach to the left and right of equal positions, in units.

    The positions' suffixes are in order, ``shared`` being the units that each has
    in common with the next; ``lefts`` are the units before them, reversed. A
    partner counts if both sides together make ``length`` units. Partners that
    share ``r`` units to the right lie in one range of the order, and the best
    of them to the left is a neighbour in the order of ``lefts``; so each value
    of ``r`` takes one sort. (0, 0) means no repeat.
    """
    n = len(lefts)
    if n == 2:
        right, left = shared[0], shared_length(*lefts) // unit.itemsize
        return [(left, right) if left + right >= length else (0, 0)] * n
    sizes = np.array([len(left) // unit.itemsize for left in lefts])
    units = np.zeros((n, max(1, sizes.max(initial=0))), unit)
    for i, left in enumerate(lefts):
        units[i, : sizes[i]] = np.frombuffer(left, unit)
    by_left = np.array(sorted(range(n), key=lefts.__getitem__))
    common = np.array(shared, np.int64)
    best_left, best_right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for right in np.unique(common)[::-1]:
        ranges = np.append(0, np.cumsum(common < right))
        order = by_left[np.argsort(ranges[by_left], kind="stable")]
        together = ranges[order[:-1]] == ranges[order[1:]]
        a, b = order[:-1][together], order[1:][together]
        left = np.minimum(common_starts(units, a, b), np.minimum(sizes[a], sizes[b]))
        counts = left + right >= length
        for member in (a[counts], b[counts]):
            np.maximum.at(best_left, member, left[counts])
            np.maximum.at(best_right, member, right)
    return list(zip(best_left.tolist(), best_right.tolist()))


def repeated_spans(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", units: Units = as_bytes) -> DataFrame:
    """``text_key`` (the hash of a text) and ``spans``, ranges [start, end) of
    its units, for every distinct text with repeated units.

    A unit is repeated if a string of ``length`` units around it begins
    anywhere else too, in the same text or another. Texts that occur twice are
    repeated as a whole: their span may end behind the text. Null, empty and
    shorter texts have no spans. Rows without an id take part like any other.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where(F.octet_length("text") >= length)
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    texts = materialize(rows.groupBy("text_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first(F.octet_length("text")).alias("size")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column(1), HASHED_BYTES):
                values, bounds = units(data, bounds)
                places, cores = picked_positions(values, bounds, length)
                owners = np.searchsorted(bounds, places, side="right") - 1
                keys = batch.column(0)[first:last].take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([keys, pa.array(places - bounds[owners]), pa.array(cores.view(np.int64))], names=["text_key", "place", "core"])

    picked = rows.select("text_key", "text").mapInArrow(pick, "text_key long, place long, core long")
    where = F.xxhash64("text_key", "place")
    twice = materialize(picked.groupBy("core").agg(F.min(where).alias("least"), F.max(where).alias("most")).where("least < most").select("core"))
    candidates, _ = split_by_match(picked, twice, "core")
    places = materialize(candidates.join(twice, "core", "left_semi").groupBy("text_key").agg(F.collect_set(F.struct("place", "core")).alias("places")))
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    buckets = total // BUCKET_SUFFIXES + 1
    before = reach_of(length) - 1

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[int, bytes, bytes, int, int]] = []
        held = 0
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column(1), HASHED_BYTES):
                values, bounds = units(data, bounds)
                wide, n = values.itemsize, len(values)
                onward, backward = values.tobytes(), values[::-1].tobytes()
                keys, places = (batch.column(i)[first:last].to_pylist() for i in (0, 2))
                for key, found, start, end in zip(keys, places, bounds[:-1].tolist(), bounds[1:].tolist()):
                    for place in found:
                        at = start + place["place"]
                        suffix = onward[at * wide : min(at + length, end) * wide]
                        left = backward[(n - at) * wide : (n - max(start, at - before)) * wide]
                        gathered.append((place["core"] % buckets, suffix, left, key, at - start))
                        held += len(suffix) + len(left)
                        if held > RUN_BYTES:
                            yield as_runs(gathered)
                            gathered, held = [], 0
        if gathered:
            yield as_runs(gathered)

    def as_runs(gathered: list[tuple[int, bytes, bytes, int, int]]) -> pa.RecordBatch:
        gathered.sort()
        out = []
        for bucket, members in groupby(gathered, itemgetter(0)):
            suffixes, lefts, copies, keys, places = [], [], [], [], []
            for (suffix, left), alike in groupby(members, itemgetter(1, 2)):
                before_these = len(keys)
                for *_, key, at in alike:
                    keys.append(key)
                    places.append(at)
                suffixes.append(suffix)
                lefts.append(left)
                copies.append(len(keys) - before_these)
            out.append((bucket, *front_coded(suffixes), lefts, copies, keys, places))
        return as_batch(out, runs_as)

    run_columns = "bucket long, shared array<int>, rests array<binary>, lefts array<binary>, copies array<int>, keys array<long>, places array<long>"
    run_schema, runs_as = result_schema(rows, run_columns, 0)
    core = length - before
    unit = units(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].dtype

    def merge(group: pa.Table) -> pa.Table:
        shared, rests, lefts = (group[name].to_pylist() for name in ("shared", "rests", "lefts"))
        keys, places, copies = ([np.array(run, np.int64) for run in group[name].to_pylist()] for name in ("keys", "places", "copies"))
        upto = [np.append(0, np.cumsum(run)) for run in copies]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        equal: list[tuple[int, int, int]] = []
        lengths: list[int] = []

        def settle() -> None:
            """Find the repeats among the positions gathered in ``equal``, those alike on both sides taken as one."""
            alike: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
            sizes, common = [], []
            number, least = 0, length * unit.itemsize
            for (run, i, size), (_, _, last), same in zip(equal, [equal[0], *equal], [equal[0][2], *lengths]):
                number += not size == last == same
                least = min(least, same)
                members = alike.setdefault((number, lefts[run][i]), [])
                if not members:
                    sizes.append(size // unit.itemsize)
                    common.append(least // unit.itemsize)
                    least = length * unit.itemsize
                members.append((run, i))
            reaches = extents(common[1:], [left for _, left in alike], length, unit) if len(alike) > 1 else [(0, 0)]
            for (_, before_it), members, size, (left, right) in zip(alike, alike.values(), sizes, reaches):
                if sum(copies[run][i] for run, i in members) > 1:
                    left, right = len(before_it) // unit.itemsize, size
                if left + right >= length:
                    for run, i in members:
                        held = slice(upto[run][i], upto[run][i + 1])
                        found.append((keys[run][held], places[run][held] - left, places[run][held] + right))

        for run, i, common, string in merged(list(zip(shared, rests))):
            if equal and common >= core * unit.itemsize:
                lengths.append(common)
            else:
                if equal:
                    settle()
                equal, lengths = [], []
            equal.append((run, i, len(string)))
        if equal:
            settle()
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["text_key", "start", "end"])

    holders = texts.join(places.select("text_key"), "text_key").select("id", "text_key")
    held, _ = split_by_match(rows, materialize(holders), "id", "text_key")
    holders = texts.join(places, "text_key").select(F.col("id").alias("holder"), F.col("text_key").alias("held"), "places")
    same_row = (F.col("text_key") == F.col("held")) & F.col("id").eqNullSafe(F.col("holder"))
    wanted = unnumbered_once(held).join(holders, same_row).select("text_key", "text", "places")
    runs = wanted.mapInArrow(sort_runs, run_schema)
    spans = runs.groupBy("bucket").applyInArrow(merge, "text_key long, start long, end long")
    copied = texts.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    return spans.unionByName(copied).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(
    documents: DataFrame, length: int = 400, columns: tuple[str, ...] = ("doc_id",), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``columns`` of every document, ``spans`` (its repeated byte ranges
    [start, end), sorted and disjoint) and ``kept`` (the other bytes).

    What counts as repeated says ``repeated_spans``; all copies lose the
    repeated bytes, the first included. A null text has no bytes. Repeated
    rows are each returned.
    """
    return without_spans(documents, repeated_spans(documents, length, id_column, text_column), columns, text_column)


def without_passages(
    documents: DataFrame, words: int, columns: tuple[str, ...] = ("doc_id",), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Like ``without_repeats``, for stretches of ``words`` words that occur more
    than once. Words are compared, not the space between them. Cuts fall between
    words, so ``kept`` is valid UTF-8."""

    def in_bytes(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        starts, ends = passage_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        return [(int(starts[a]), int(ends[min(b, len(ends)) - 1])) for a, b in spans if len(starts) >= words]

    return without_spans(documents, repeated_spans(documents, words, id_column, text_column, as_words), columns, text_column, in_bytes)


def without_spans(
    documents: DataFrame, spans: DataFrame, columns: tuple[str, ...], text_column: str,
    in_bytes: Callable[[bytes, list[tuple[int, int]]], list[tuple[int, int]]] = lambda text, spans: spans,
) -> DataFrame:
    """``columns`` of every document, the ``spans`` listed for its text, turned into
    byte ranges by ``in_bytes`` and joined, and the bytes outside them."""
    keyed = documents.select(*(F.col(name).alias(f"c{i}") for i, name in enumerate(columns)), F.coalesce(text_column, F.lit("")).alias("text"))
    n = len(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _ in text_blocks(batch.column(n)):
                part = batch.slice(first, last - first)
                kept, found = [], []
                for text, spans in zip(part.column(n).to_pylist(), part.column(n + 1).to_pylist()):
                    text = text.encode()
                    spans = joined(in_bytes(text, [(span["start"], span["end"]) for span in spans])) if spans else []
                    edges = [0, *(edge for span in spans for edge in span), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    found.append([{"start": a, "end": b} for a, b in spans])
                arrays = [*part.columns[:n], pa.array(found, cut_as.field(n).type), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, schema=cut_as)

    # Most texts have no spans; they are cut, or rather not, where they are read.
    spans = materialize(spans)
    listed, others = split_by_match(keyed.withColumn("text_key", F.xxhash64("text")), spans, "text_key")
    whole = others.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    rows = whole.unionByName(listed.join(spans, "text_key", "left")).drop("text_key")
    schema, cut_as = result_schema(rows, "spans array<struct<start:long,end:long>>, kept binary", n)
    return rows.mapInArrow(cut, schema).toDF(*columns, "spans", "kept")
