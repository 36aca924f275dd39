"""Dense 1-based positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order, tagged with
``monotonically_increasing_id`` (partition index in the high bits, row
number within the partition in the low 33 bits) and checkpointed, so the
tags cannot change if a task is recomputed. A second, tiny aggregation
counts the rows of each partition; prefix sums of those counts give every
partition its offset, and a position is offset plus row number. The offsets
table has one row per partition, a size fixed by configuration, so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopvault.lake import checkpoint_dir

_LOW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local = F.col("_tag") - F.shiftleft(F.col("_part").cast("long"), _LOW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_tag", "_offset")
    )
