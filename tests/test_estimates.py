"""Estimates against exact counts, components against a brute-force union-find,
regions against nearest centres, and the type model on held-out rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hopvault.operators.graph import connected_components, link_components
from hopvault.plans import approx, classify, clusters

from oracle import duckdb_rows


def test_distinct_estimates_within_five_percent(spark, sf01):
    got = {r.country: r.approx_breweries for r in approx.approx_distinct_ids_by_country(spark, sf01).collect()}
    _, exact = duckdb_rows(sf01, approx.EXACT_DISTINCT_IDS_BY_COUNTRY_SQL)
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n


def test_quartiles_within_rank_error(spark, sf001):
    from hopvault.plans.profiles import day_view
    from hopvault.functions.text import left_trim

    got = {r.country: r for r in approx.approx_coordinate_quantiles(spark, sf001).collect()}
    view = day_view(spark, sf001).select(left_trim(F.col("country")).alias("country"), "latitude").toPandas()
    for country, group in view.groupby("country", dropna=False):
        values = sorted(group["latitude"].dropna())
        if not values:
            continue
        key = None if (isinstance(country, float) and math.isnan(country)) else country
        n = len(values)
        for q, col in ((0.25, "lat_q1"), (0.5, "lat_q2"), (0.75, "lat_q3")):
            estimate = got[key][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("size", ["sf001", "sf01"])
def test_frequent_cities_against_exact_counts(spark, size, request):
    folder = request.getfixturevalue(size)
    found = {(r.country, r.city): r.approx_records for r in approx.approx_frequent_cities(spark, folder).collect()}
    _, exact = duckdb_rows(folder, approx.EXACT_CITY_COUNTS_SQL)
    counts = {(country, city): (n, total) for country, city, n, total in exact}
    assert {item for item, (n, total) in counts.items() if n >= 0.01 * total} <= set(found)
    for item, estimate in found.items():
        n, total = counts[item]
        assert n >= 0.009 * total and abs(estimate - n) <= 0.001 * total


def test_components_of_a_long_chain(spark):
    # ids that fall along the chain are the slowest order for label spreading
    ids = [0, *range(300, 0, -1)]
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    found = link_components(links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key in by_key:
            a, b = find(node), find(by_key[key])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    smallest = {}
    for x in parent:
        root = find(x)
        smallest[root] = min(smallest.get(root, x), x)
    return {x: smallest[find(x)] for x in parent}


def test_components_match_union_find(spark):
    edges = [(f"n{i:03d}", f"k{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(39)]
    edges += [(f"s{i:03d}", "hub") for i in range(30)] + [("lone", "k_lone"), ("p1", "x"), ("p2", "x"), ("p2", "y"), ("p3", "y")]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "id string, key string")).collect()}
    assert got == union_find(edges)


def test_regions_assign_nearest_centre(spark, sf001):
    rows = clusters.virtual_region_clusters(spark, sf001, regions=5).collect()
    centres = {r.region: (r.center_latitude, r.center_longitude) for r in rows}
    assert len(centres) == 5

    def vec(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    for r in rows:
        p = vec(r.latitude, r.longitude)
        dist = {k: sum((x - y) ** 2 for x, y in zip(p, vec(*c))) for k, c in centres.items()}
        assert dist[r.region] <= min(dist.values()) + 1e-9


def test_type_model_beats_majority_on_held_out_rows(spark):
    rnd = random.Random(11)
    words = {"taproom": "Taproom", "brewpub": "Brewpub", "micro": "Microbrewery", "bar": "Beer Bar"}
    rows = []
    for i in range(800):
        label = rnd.choice(list(words))
        # made-up names whose last word hints at the type
        rows.append((f"x{i}", f"{rnd.choice(['Red', 'Old', 'Iron'])} {rnd.choice(['Fox', 'Hop'])} {words[label]}", label))
    df = classify.with_text(
        spark.createDataFrame(rows, "id string, name string, brewery_type string")
        .withColumn("address_1", F.lit(None).cast("string"))
        .withColumn("street", F.lit(None).cast("string"))
        .withColumn("city", F.lit("Town"))
        .withColumn("state_province", F.lit(None).cast("string"))
        .withColumn("country", F.lit("Land"))
    )
    train, test = df.randomSplit([0.75, 0.25], seed=3)
    model = classify.fit_type_model(train)
    scored = classify.predict_types(model, test).select("brewery_type", "predicted_type").toPandas()
    accuracy = (scored.brewery_type == scored.predicted_type).mean()
    majority = scored.brewery_type.value_counts(normalize=True).max()
    assert accuracy > 0.9 > majority


def test_frequent_cities_against_exact_shares(spark, sf01):
    got = {(r.country, r.city): r.approx_records for r in approx.approx_frequent_cities(spark, sf01).collect()}
    _, exact = duckdb_rows(sf01, approx.EXACT_CITY_COUNTS_SQL)
    for country, city, records, total in exact:
        if records >= 0.01 * total:
            assert abs(got[(country, city)] - records) <= 0.001 * total
        elif records < 0.009 * total:
            assert (country, city) not in got


def test_duplicate_listings_match_union_find_on_landed_data(spark, sf01):
    from hopvault.functions.text import phone_digits, website_host
    from hopvault.plans.profiles import day_view

    view = day_view(spark, sf01).select(
        "id", phone_digits(F.col("phone")).alias("phone"), website_host(F.col("website_url")).alias("host")
    ).toPandas()
    edges = [(r.id, "phone:" + r.phone) for r in view.itertuples() if r.phone and len(r.phone) >= 7]
    edges += [(r.id, "host:" + r.host) for r in view.itertuples() if r.host]
    labels = union_find(edges)
    sizes = {}
    for node, label in labels.items():
        sizes[label] = sizes.get(label, 0) + 1
    expected = {node: (label, sizes[label]) for node, label in labels.items() if sizes[label] >= 2}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in clusters.duplicate_listing_clusters(spark, sf01).collect()}
    assert got == expected


def test_type_tokens_keep_every_letter(spark):
    from hopvault.plans.classify import type_pipeline

    texts = spark.createDataFrame([("café ñandú 東京 é-3 b",)], "text string")
    assert type_pipeline().getStages()[0].transform(texts).first().tokens == ["café", "ñandú", "東京", "é", "3", "b"]
