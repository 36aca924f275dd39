"""Joining documents whose word n-grams overlap, and grouping them.

Exact set-similarity join on the Jaccard measure, in three steps.

*Candidates.* Shingle hashes are cut into ranges, one more than two linked sets
can differ in, so linked sets agree on all shingles of at least one range. Sets
that agree on a range are tied together; chains of ties form pools, and no link
ever leaves its pool. A single common line or phrase ties nothing, as a range
holds several shingles.

*Links.* A pool's sets are joined through an index of lists, one per shingle,
ordered by set size. Only the block of a list whose sizes can reach the
threshold is read. When a set resembles one that has been answered, its
overlaps are derived from that answer: lists of shingles it lacks are taken
off, lists of shingles it adds are put on. Pools of any size are cut into
blocks, and every pair of blocks is a task of its own.

*Groups.* Links become components. Equal sets are joined as one, and a task
returns only the links that connect its sets, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopvault.lake import materialize
from hopvault.llm.textbytes import HASHED_BYTES, LOWER, NOT_SPACE, mixed, prefix_sums, result_schema, span_hashes, text_blocks, unnumbered_once, word_spans
from hopvault.operators.graph import link_components
from hopvault.operators.matching import split_by_match

#: Shingles in one block of a pool; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text by text, and where each text's begin.

    A text of fewer words is one shingle of all its words; one without words
    has none.
    """
    lowered = LOWER[data]
    starts, ends, rows = word_spans(lowered, bounds, NOT_SPACE)
    hashes = span_hashes(prefix_sums(lowered), starts, ends)
    counts = np.bincount(rows, minlength=len(bounds) - 1)
    first = np.cumsum(counts) - counts
    at = np.flatnonzero((np.arange(len(rows)) - first[rows] + words <= counts[rows]) | (np.arange(len(rows)) == first[rows]) & (counts[rows] < words))
    shingles = np.zeros(len(at), np.uint64)
    for i in range(words):
        place = np.minimum(at + i, len(hashes) - 1)
        within = i < counts[rows[at]]
        shingles = np.where(within, mixed(shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[place]), shingles)
    owners = rows[at]
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[fresh], np.searchsorted(owners[fresh], np.arange(len(bounds)))


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bands of set sizes such that linked sets lie in one band or in neighbours.

    Returns each band's lowest size, and its number of hash ranges: enough that
    each set in reach of the band fills a quarter more of them than it can
    differ in from a linked one, but for chances of about one in a billion.
    """
    lowest = [1]
    while lowest[-1] <= largest:
        lowest.append(max(2 * lowest[-1], lowest[-1] * 100 // percent + 1))
    lowest.append(max(2 * lowest[-1], lowest[-1] * 100 // percent + 1))
    ranges = []
    for least, above in zip(lowest, lowest[1:]):
        n = 1
        for size in (-(-least * percent // 100), least, above - 1):
            wanted = 1.25 * most_differing(size, size * 100 // percent, percent)
            while wanted and n <= 64 * above:
                one, two = (1 - 1 / n) ** size, max(0.0, 1 - 2 / n) ** size
                spread = max(0.0, n * one * (1 - n * one) + n * (n - 1) * two) ** 0.5
                if n - n * one - 6 * spread > wanted:
                    break
                n += 1 + n // 50
        ranges.append(n)
    return np.array(lowest), np.array(ranges)


def most_differing(size: int, other: int, percent: int) -> int:
    """The most shingles that only one of two linked sets of these sizes has."""
    return (size + other) * (100 - percent) // (100 + percent)


def range_marks(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, mark) pairs: linked sets that are not equal have a mark in common.

    A mark stands for all shingles of one range. If a set can differ from a
    linked one in ``d`` ranges, the first mark that both have is among its first
    ``d + 1`` in any fixed order, so the others are left out. Marks of many
    shingles come first: they are the least likely to be shared by chance.
    """
    sizes = np.diff(first)
    lowest, ranges = size_bands(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(lowest, sizes, side="right") - 1
    owners = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    partner = sizes * 100 // percent
    sets, marks = [], []
    for step in (0, 1):
        band = np.minimum(own + step, len(ranges) - 1)
        differing = most_differing(sizes, np.minimum(partner, lowest[band + 1] - 1), percent)
        useful = (differing > 0) & ((step == 0) | (partner >= lowest[band]))
        at = np.flatnonzero(useful[owners])
        part = (shingles[at] >> np.uint64(32)) * ranges[band][owners[at]].astype(np.uint64) >> np.uint64(32)
        fresh = np.ones(len(at), bool)
        fresh[1:] = (part[1:] != part[:-1]) | (owners[at[1:]] != owners[at[:-1]])
        begins = np.flatnonzero(fresh)
        count = np.diff(np.append(begins, len(at)))
        holder = owners[at[begins]]
        mark = mixed(sums[at[begins] + count] - sums[at[begins]] + mixed(band[holder].astype(np.uint64) << np.uint64(32) | part[begins]))
        rank = np.uint64(255) - np.minimum(count, 255).astype(np.uint64) << np.uint64(56) | mark >> np.uint64(8)
        order = np.lexsort((rank, holder))
        filled = np.bincount(holder, minlength=len(sizes))
        place = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
        kept = order[place <= differing[holder]]
        # Sets that fill too few ranges to be sure of a common one are tied by their band.
        few = np.flatnonzero(useful & (filled <= differing))
        sets += [holder[kept], few]
        marks += [mark[kept], mixed(band[few].astype(np.uint64))]
    return np.concatenate(sets), np.concatenate(marks)


def links_between(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect the sets whose Jaccard measure reaches
    ``percent``; of several ways to connect the same sets only one is given."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    shingles, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), sizes)
    listed = owners[np.argsort(ids, kind="stable")]
    begin = np.searchsorted(np.sort(ids), np.arange(len(shingles) + 1))
    members = np.split(ids, np.cumsum(sizes)[:-1])
    frequency = np.diff(begin)

    def counted(own: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the shingles ``own`` each set from ``low`` to ``high`` has."""
        own = own[frequency[own] > 1]
        parts = [block[np.searchsorted(block, low) : np.searchsorted(block, high)] for block in (listed[begin[k] : begin[k + 1]] for k in own)]
        return np.bincount(np.concatenate(parts), minlength=len(order)) if parts else np.zeros(len(order), np.int64)

    parent = list(range(len(order)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    found, answered = [], []
    for i, own in enumerate(members):
        high = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        shared = None
        for other, upto, counts in answered:
            differing = sizes[i] + sizes[other] - 2 * counts[i] if i < upto else sizes[i]
            if high <= upto and differing < sizes[i] // 2:
                lacks, adds = np.setdiff1d(members[other], own, True), np.setdiff1d(own, members[other], True)
                shared = counts - counted(lacks, other, upto) + counted(adds, other, upto)
                # A shingle held by one set alone is in no list; it never counts for another set.
                break
        if shared is None:
            upto = int(np.searchsorted(sizes, 2 * sizes[i], side="right"))
            shared = counted(own, i, upto)
            answered = [(i, upto, shared), *answered[:3]]
        near = np.arange(i + 1, high)
        linked = near[100 * shared[near] >= percent * (sizes[i] + sizes[near] - shared[near])]
        for j in linked.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                found.append((order[i], order[j]))
    return found


def similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component``, the
    smallest id that links reach from it, itself included.

    Two documents are linked when their sets of ``shingle_words``-word
    shingles (A-Z in lower case) have a Jaccard measure of ``percent`` or
    more. Null, empty and wordless texts have no shingles and no links.
    Repeated rows are linked like any equal texts; rows without an id keep a
    null component unless they are linked to one that has an id.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, last_row, data, bounds in text_blocks(batch.column(2), HASHED_BYTES):
                shingles, first = shingle_sets(data, bounds, shingle_words)
                yield pa.RecordBatch.from_arrays([*(column[first_row:last_row] for column in batch.columns[:2]), pa.array(np.diff(first)), pa.array(set_keys(shingles, first))], schema=described_as)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0), HASHED_BYTES):
                shingles, first = shingle_sets(data, bounds, shingle_words)
                keys = set_keys(shingles, first)
                once = np.zeros(len(keys), bool)
                once[np.unique(keys, return_index=True)[1]] = True
                holders, marks = range_marks(shingles, first, percent)
                kept = once[holders]
                yield pa.RecordBatch.from_arrays([pa.array(keys[holders[kept]]), pa.array(marks[kept].view(np.int64))], names=["set_key", "mark"])

    schema, described_as = result_schema(rows, "size long, set_key long", 2)
    described_rows = materialize(rows.mapInArrow(described, schema))
    # Of the rows with a set, the one with the smallest id stands for it; one without an id only if none has any.
    holder = F.min(F.struct(F.col("id").isNull().alias("unnumbered"), "id", "text_key")).alias("holder")
    sets = described_rows.groupBy("set_key", "size").agg(holder).select("set_key", "size", "holder.id", "holder.text_key")
    marks = rows.select("text").mapInArrow(marked, "set_key long, mark long")
    before = F.lag("set_key").over(Window.partitionBy("mark").orderBy("set_key"))
    ties = marks.withColumn("before", before).where(F.col("before") != F.col("set_key"))
    pools = link_components(ties, "set_key", "before")

    members = materialize(pools.join(sets, F.col("node") == F.col("set_key")).select("id", "text_key", "set_key", "size", F.col("component").alias("pool")))
    blocks = members.groupBy("pool").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    # Every block meets every other once; a pool of one block meets itself.
    meeting = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block), lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    )
    placed = members.join(blocks, "pool").select(F.col("id").alias("holder"), F.col("text_key").alias("held"), "set_key", "pool", meeting.alias("tasks"))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, last_row, data, bounds in text_blocks(batch.column(1), HASHED_BYTES):
                shingles, first = shingle_sets(data, bounds, shingle_words)
                keys = set_keys(shingles, first)
                packed = pa.array([shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                kept = pa.array(keys == batch.column(2)[first_row:last_row].to_numpy(zero_copy_only=False))
                part = batch.slice(first_row, last_row - first_row)
                yield pa.RecordBatch.from_arrays([part.column(2), part.column(3), part.column(4), packed], schema=sets_as).filter(kept)

    same_row = (F.col("text_key") == F.col("held")) & F.col("id").eqNullSafe(F.col("holder"))
    pooled, _ = split_by_match(rows, members, "id", "text_key")
    wanted = unnumbered_once(pooled).join(placed, same_row).select("id", "text", "set_key", "pool", "tasks")
    set_schema, sets_as = result_schema(wanted.select("set_key", "pool", "tasks"), "shingles binary", 3)

    def linked(group: pa.Table) -> pa.Table:
        keys = group["set_key"].to_numpy()
        pairs = links_between([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(keys[a], pa.int64()), "b": pa.array(keys[b], pa.int64())})

    meetings = wanted.mapInArrow(as_sets, set_schema).select("set_key", "shingles", "pool", F.explode("tasks").alias("task"))
    links = meetings.groupBy("pool", "task").applyInArrow(linked, "a long, b long")
    groups = link_components(links, "a", "b")
    named = groups.join(sets, F.col("node") == F.col("set_key"))
    smallest = named.groupBy("component").agg(F.min("id").alias("smallest"))
    of_set = materialize(
        sets.where("size > 0").join(groups, F.col("set_key") == F.col("node"), "left").join(smallest, "component", "left")
        .select("set_key", F.coalesce("smallest", "id").alias("smallest"))
    )
    return described_rows.join(of_set, "set_key", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component")
    )
