"""The nearest other point of every point on a sphere, exactly and without comparing all pairs.

Points are unit vectors, so neither the poles nor the 180th meridian are special.
They are sorted along a curve that keeps near points together, and every few
hundred in a row make a block. The nearest one in its own block bounds how far a
point's neighbour can be, so it is compared only with the blocks that reach into
that distance. Each point is sent a few times, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopvault.lake import materialize

EARTH_RADIUS_KM = 6371.0
#: Points of a block.
BLOCK_POINTS = 256
#: Added to distances on the unit sphere, far above their rounding errors and under a micrometre on Earth.
SLACK = 1e-14
AXES = ("x", "y", "z")


def curve_position(axes: tuple[str, ...] = AXES) -> Column:
    """The place of a unit vector on the Z-order curve: the bits of its coordinates in turn."""
    code = F.lit(0).cast("long")
    for i, axis in enumerate(axes):
        bits = F.least(F.floor((F.col(axis) + 1) * (1 << 20)), F.lit((1 << 21) - 1)).cast("long")
        for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        code = code.bitwiseOR(F.shiftleft(bits, i))
    return code


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to sorted points their ``block`` and ``within``, the distance to the nearest one in it."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, len(batch), BLOCK_POINTS):
            part = batch.slice(start, BLOCK_POINTS)
            at = np.stack([part.column(axis).to_numpy() for axis in AXES])
            squares = ((at[:, :, None] - at[:, None, :]) ** 2).sum(axis=0)
            np.fill_diagonal(squares, 4.0)
            columns = [*part.columns, pa.array(np.full(len(part), block)), pa.array(np.sqrt(squares.min(axis=1)) * (1 + 1e-9) + SLACK)]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "block", "within"])
            block += 1


def distance_to_box(point: str, box: str) -> Column:
    """From a box (or point, where ``low`` and ``high`` are the same) to another box, at the least."""
    gaps = [F.greatest(F.col(f"{box}.low_{axis}") - F.col(f"{point}.high_{axis}"), F.col(f"{point}.low_{axis}") - F.col(f"{box}.high_{axis}"), F.lit(0.0)) for axis in AXES]
    return F.sqrt(sum(gap * gap for gap in gaps))


def central_angle(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """The angle between two points given in degrees, precise for near ones."""
    across, up = F.sin(F.radians(other_lon - lon) / 2), F.sin(F.radians(other_lat - lat) / 2)
    half = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across * across
    return 2 * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_points(points: DataFrame, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """``id``, ``nearest_id`` and ``distance`` for unique ``id``s with ``longitude`` and ``latitude`` in degrees.

    Of equally near points the smallest id is taken. A single point has null in both
    columns. Points at one place are never compared with each other: only the two
    smallest ids there matter.
    """
    # One place may have several names: both signs of 180 degrees, and any longitude at a pole.
    lon = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude") + 0.0)
    placed = materialize(points.select("id", lon.alias("lon"), (F.col("latitude") + 0.0).alias("lat")))
    places = placed.groupBy("lon", "lat").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    axes = (F.cos(F.radians("lat")) * F.cos(F.radians("lon")), F.cos(F.radians("lat")) * F.sin(F.radians("lon")), F.sin(F.radians("lat")))
    places = materialize(places.select("*", *(axis.alias(name) for axis, name in zip(axes, "xyz"))))

    others = placed.join(places.where("first != last").select("lon", "lat", "first"), ["lon", "lat"]).where("id != first")
    together = others.select("id", F.col("first").alias("nearest_id")).unionByName(
        others.groupBy("first").agg(F.min("id").alias("nearest_id")).withColumnRenamed("first", "id")
    ).withColumn("distance", F.lit(0.0))

    ordered = places.withColumn("code", curve_position())
    ordered = ordered.repartitionByRange("code", *AXES).sortWithinPartitions("code", *AXES).drop("code")
    blocks = materialize(ordered.mapInArrow(in_blocks, "lon double, lat double, first string, last string, x double, y double, z double, block long, within double"))
    edges = [edge(axis).alias(f"{name}_{axis}") for axis in AXES for name, edge in (("low", F.min), ("high", F.max))]
    boxes = materialize(blocks.groupBy("block").agg(*edges, F.max("within").alias("within")))
    reached = boxes.alias("a").join(boxes.alias("b"), distance_to_box("a", "b") <= F.col("a.within")).select(F.col("a.block").alias("block"), F.struct("b.*").alias("box"))

    alone = blocks.where("first = last")
    point = F.struct(*(F.col(axis).alias(f"{name}_{axis}") for axis in AXES for name in ("low", "high"))).alias("point")
    asking = alone.select(F.col("first").alias("id"), "lon", "lat", *AXES, "within", "block", point).join(reached, "block")
    asking = asking.where(distance_to_box("point", "box") <= F.col("within")).select("id", "lon", "lat", *AXES, "within", F.col("box.block").alias("block"))
    near = blocks.select("block", F.col("first").alias("nearest_id"), F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"), *(F.col(axis).alias(f"near_{axis}") for axis in AXES))
    square = sum((F.col(axis) - F.col(f"near_{axis}")) * (F.col(axis) - F.col(f"near_{axis}")) for axis in AXES)
    angle = central_angle(F.col("lon"), F.col("lat"), F.col("near_lon"), F.col("near_lat"))
    pairs = asking.join(near, "block").where((F.col("id") != F.col("nearest_id")) & (square <= F.col("within") * F.col("within")))
    found = pairs.groupBy("id").agg(F.min(F.struct(angle.alias("angle"), "nearest_id")).alias("best"))
    apart = alone.select(F.col("first").alias("id")).join(found, "id", "left").select("id", "best.nearest_id", (F.col("best.angle") * radius).alias("distance"))
    return together.unionByName(apart)
