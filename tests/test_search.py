"""Compare spatial searches with brute force on dense and sparse cells at the antimeridian."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, least

from dockwise.functions import geo
from dockwise.spatial.index import SpatialIndex
from dockwise.spatial.search import (
    find_group_pairs_within_radius,
    find_linked_patches,
    with_nearest,
)
from tests.builders import values
from tests.compare import haversine_distance_m

RADIUS_M = 100


@pytest.fixture(scope="module")
def points():
    """Return normally distributed (key, id, latitude, longitude) rows, some of them co-located."""
    rng = Random(8)
    locations = [
        (rng.gauss(-17, 0.002), rng.gauss(0, 0.002) % 360 - 180) for _ in range(300)
    ]
    locations += locations[:20]
    return [
        (rng.choice("aab"), point_id, *location)
        for point_id, location in enumerate(locations)
    ]


@pytest.fixture(scope="module")
def neighbours(points):
    """Return distances by ID pair for all points that share a key and are within the radius."""
    pairs = (
        (left, right)
        for left, right in product(points, repeat=2)
        if left[0] == right[0]
    )
    distances = {
        (left[1], right[1]): haversine_distance_m(left[2:], right[2:])
        for left, right in pairs
    }
    return {
        pair: distance for pair, distance in distances.items() if distance <= RADIUS_M
    }


@pytest.fixture
def rows(spark, points, monkeypatch):
    monkeypatch.setattr("dockwise.spatial.index.CROWD", 8)
    return spark.createDataFrame(
        points, "k string, id int, latitude double, longitude double"
    )


def test_nearest_neighbour_matches_brute_force(rows, points, neighbours):
    index = SpatialIndex(rows.where("id % 3 > 0"), ["k"], RADIUS_M, col("id"))
    actual = values(with_nearest(rows.where("id % 3 = 0"), index), "id", "nearest")

    def find_nearest(query_id: int) -> int | None:
        candidates = [
            (distance, b)
            for (a, b), distance in neighbours.items()
            if a == query_id and b % 3
        ]
        return min(candidates)[1] if candidates else None

    assert actual == [
        (query_id, find_nearest(query_id)) for query_id in range(0, len(points), 3)
    ]


def test_linked_patches_match_brute_force(rows, neighbours):
    index = SpatialIndex(rows, ["k"], RADIUS_M)
    patches_df = rows.select(
        "id", "k", index.patch(geo.location_from_columns()).alias("patch")
    )
    patch_by_id = {point_id: (key, *cell) for point_id, key, cell in values(patches_df)}
    expected = {
        (patch_by_id[a], patch_by_id[b])
        for a, b in neighbours
        if patch_by_id[a] < patch_by_id[b]
    }
    actual = [
        ((key, *a), (key, *b)) for key, a, b in values(find_linked_patches(index))
    ]
    assert actual == sorted(expected)


def test_group_pairs_cover_requested_pairs_and_none_outside_radius(rows, neighbours):
    index = SpatialIndex(rows, ["k"], RADIUS_M, col("id"))
    pairs_df, locations_df = find_group_pairs_within_radius(
        index, wanted=least("one.label", "other.label") < 100
    )
    members = defaultdict(list)
    for row in rows.join(locations_df, ["k", *geo.COORDINATES]).collect():
        members[row.k, row.group].append(row.id)
    group_pairs = [
        (members[key, left], members[key, right])
        for key, left, right in pairs_df.collect()
    ]
    covered_pairs = {
        tuple(sorted(pair)) for groups in group_pairs for pair in product(*groups)
    }

    assert covered_pairs <= neighbours.keys()
    assert covered_pairs >= {(a, b) for a, b in neighbours if a <= b and a < 100}
    assert max(len(left) * len(right) for left, right in group_pairs) > 4
