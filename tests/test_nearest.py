"""Nearest points against a comparison of all pairs."""

import math
import random

from hopvault.operators.nearest import nearest_points
from hopvault.plans import clusters

from helpers import landing_rows, record, write_tables


def angle(a, b):
    (lon, lat), (other_lon, other_lat) = (map(math.radians, p) for p in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * math.asin(min(1, math.sqrt(half)))


def plain_nearest(points):
    found = {}
    for key, place in points.items():
        others = [(6371 * angle(place, other), name) for name, other in points.items() if name != key]
        least = min(others, default=(None, None))[0]
        found[key] = (least, min(name for distance, name in others if distance < least + 1e-6) if others else None)
    return found


def check(spark, points):
    table = spark.createDataFrame([(key, *map(float, place)) for key, place in points.items()], "id string, longitude double, latitude double")
    got = {r.id: (r.distance, r.nearest_id) for r in nearest_points(table).collect()}
    expected = plain_nearest(points)
    assert got.keys() == expected.keys()
    for key, (distance, name) in expected.items():
        assert got[key][1] == name and (distance is None or abs(got[key][0] - distance) < 1e-5), (key, got[key], distance, name)


def test_equals_all_pairs_everywhere(spark):
    rnd = random.Random(2)
    points = {f"w{i}": (rnd.uniform(-180, 180), math.degrees(math.asin(rnd.uniform(-1, 1)))) for i in range(150)}
    points |= {f"c{i}": (12 + rnd.gauss(0, 1e-4), 48 + rnd.gauss(0, 1e-4)) for i in range(150)}
    points |= {f"p{i}": (rnd.uniform(-180, 180), rnd.choice((-1, 1)) * (90 - 1e-3 * i)) for i in range(20)}
    points |= {f"m{i}": (rnd.choice((-1, 1)) * (180 - rnd.random() * 0.01), rnd.uniform(-60, 60)) for i in range(40)}
    points |= {f"s{i}": (12.5, 48.5) for i in range(30)}
    check(spark, points)


def test_ties_poles_and_lone_points(spark):
    check(spark, {"b": (0, 0), "c": (0, 0), "a": (0, 0), "d": (1, 0), "e": (-1, 0)})
    check(spark, {"n1": (10, 90), "n2": (-170, 90), "e1": (180, 5), "e2": (-180, 5), "x": (0, -90)})
    check(spark, {"only": (3, 4)})
    check(spark, {"far": (0, 0), "away": (180, 0)})


def test_points_are_not_copied_to_cells_of_every_size(spark):
    table = spark.range(50).selectExpr("cast(id AS string) id", "double(id) longitude", "double(id) latitude")
    assert "Generate" not in nearest_points(table)._jdf.queryExecution().optimizedPlan().toString()


def test_breweries_without_usable_coordinates_are_left_out(spark, tmp_path):
    recs = [record("a", longitude="10.5", latitude=1), record("b", longitude=10.5, latitude=1.0), record("c", longitude=181, latitude=0), record("d", latitude=None), record("a", longitude=0, latitude=0)]
    folder = write_tables(spark, str(tmp_path), landing=landing_rows("20260301_data.json", recs))
    assert sorted(map(tuple, clusters.nearest_brewery(spark, folder).collect())) == [("a", "b", 0.0), ("b", "a", 0.0)]
