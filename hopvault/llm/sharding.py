"""Spreading records over shards through a fixed set of virtual slots.

A record's hash names one of a few thousand slots for good. A small table
maps slots to shards. Rebalancing sums the bytes of each slot and edits that
table: slots move from the fullest shards to the emptiest, and the edited map
is stored as the next version beside the earlier ones.
"""

from __future__ import annotations

import bisect
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_OVERHEAD = 16


def rebalanced(loads: dict[int, int], slot_shards: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until no move or trade evens the shards further.

    Each step moves, from the fullest shard to the emptiest, the slot whose
    load is nearest to half of their difference; where every slot is too large
    for that, two slots change places. ``loads`` has one number per
    slot that holds data, so the work does not depend on the record count.
    """
    slot_shards = [shard % shards for shard in slot_shards]
    held: list[set[int]] = [set() for _ in range(shards)]
    totals = [0] * shards
    for slot, load in loads.items():
        held[slot_shards[slot]].add(slot)
        totals[slot_shards[slot]] += load
    while True:
        full, spare = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[spare]
        moves = [(slot, None) for slot in held[full] if 0 < loads[slot] < gap]
        if not moves:
            # No slot is small enough to move alone; trade it for a slightly smaller one.
            smaller = sorted(held[spare], key=lambda slot: (loads[slot], slot))
            sizes = [loads[slot] for slot in smaller]
            for slot in held[full]:
                at = bisect.bisect_right(sizes, loads[slot] - gap)
                if at < len(sizes) and sizes[at] < loads[slot]:
                    moves += [(slot, smaller[at]), (slot, smaller[(at + bisect.bisect_left(sizes, loads[slot]) - 1) // 2])]
        if not moves:
            return slot_shards
        moved = lambda move: loads[move[0]] - (0 if move[1] is None else loads[move[1]])
        slot, back = min(moves, key=lambda move: (abs(2 * moved(move) - gap), move[0], move[1] or 0))
        for traded, source, target in ((slot, full, spare), (back, spare, full)):
            if traded is not None:
                held[source].remove(traded)
                held[target].add(traded)
                totals[source] -= loads[traded]
                totals[target] += loads[traded]
                slot_shards[traded] = target


def map_versions(spark: SparkSession, map_path: str) -> list[int]:
    """The versions stored under ``map_path``, oldest first."""
    try:
        files = spark.read.parquet(map_path).inputFiles()
    except AnalysisException:
        return []
    return sorted({int(m[1]) for m in (re.search(r"/version=(\d+)/", file) for file in files) if m})


def edit_slot_map(slot_bytes: DataFrame, map_path: str, shards: int, slots: int) -> int:
    """Store the next version of the map at ``map_path`` and return its number.

    ``slot_bytes`` has at most ``slots`` rows of (virtual_slot, bytes). The
    first version starts from slots dealt out in turn, later ones from the map
    before them, so a rebalancing moves few slots.
    """
    spark = slot_bytes.sparkSession
    versions = map_versions(spark, map_path)
    before = [slot % shards for slot in range(slots)]
    if versions:
        for row in spark.read.parquet(f"{map_path}/version={versions[-1]}").collect():
            before[row.virtual_slot] = row.shard
    loads = {row.virtual_slot: row.bytes for row in slot_bytes.collect()}
    after = ",".join(map(str, rebalanced(loads, before, shards)))
    version = versions[-1] + 1 if versions else 1
    dealt = F.split(F.lit(after), ",")
    spark.range(1).select(F.posexplode(dealt).alias("virtual_slot", "shard")).select(
        "virtual_slot", F.col("shard").cast("int").alias("shard")
    ).write.parquet(f"{map_path}/version={version}")
    return version


def shard_records(
    documents: DataFrame,
    map_path: str,
    shards: int = 40,
    slots: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes of the text plus
    sixteen), ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` (gapless
    from 0 within the shard) and ``map_version``.

    A null text counts as empty. Repeated rows each get a place of their own;
    an empty table gives no rows and a map of slots dealt out in turn.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = documents.select(
        F.col(id_column),
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_column), text), F.lit(slots)).cast("int").alias("virtual_slot"),
    )
    per_slot = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    spark = documents.sparkSession
    version = edit_slot_map(per_slot, map_path, shards, slots)
    slot_map = spark.read.parquet(f"{map_path}/version={version}")
    # Both tables below have one row per virtual slot at most.
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slot.join(F.broadcast(slot_map), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("before")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy(id_column, "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(in_slot))
        .join(F.broadcast(starts), "virtual_slot")
        .select(
            F.col(id_column), "size", "text_crc32", "virtual_slot", "shard",
            (F.col("before") + F.col("place") - 1).alias("position"), F.lit(version).alias("map_version"),
        )
    )
