"""Compare spatial jobs with brute-force results, including on dense station clusters."""

import math
from itertools import pairwise
from random import Random

import pytest

from dockwise import sqlspec
from dockwise.functions.geo import METRES_PER_DEGREE
from dockwise.registry import QUERIES
from dockwise.spatial import queries, rebalancing
from dockwise.spatial.index import CROWD
from dockwise.spatial.siting import propose_sites
from tests import builders
from tests.builders import at, reading, station, values
from tests.compare import assert_tables_equal, connect, haversine_distance_m


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a sparse network with dense clusters just inside or outside each query's radius."""
    rng, offsets = Random(11), []
    for north, width in [(0, 4), (27, 4), (329, 3), (632.5, 3), (1134, 3)]:
        jitter = [rng.uniform(-width / 2, width / 2) for _ in range(4 * CROWD)]
        offsets += [
            (north + dy, dx) for dy, dx in zip(jitter[::2], jitter[1::2], strict=True)
        ]
    offsets += [(-700, 0)] * 2 * CROWD
    offsets += [(rng.uniform(-2500, 2500), rng.uniform(400, 2500)) for _ in range(100)]

    stations, readings = [], []
    for i, (north, east) in enumerate(rng.sample(offsets, len(offsets))):
        latitude = 0.5 + north / METRES_PER_DEGREE
        longitude = 30.0 + east / METRES_PER_DEGREE
        stations.append(station(f"s{i}", latitude=latitude, longitude=longitude))
        hours = rng.choices([(0, 9), (0, 2), (3, 5), (7, 9)], weights=[97, 1, 1, 1])[0]
        for hour in hours:
            readings.append(
                reading(f"s{i}", at(hours=hour), rng.choice([0, 0, 0, 7, 10]))
            )
    data_dir = tmp_path_factory.mktemp("crowded")
    return builders.write_data_dir(data_dir, stations=stations, station_status=readings)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_available_station",
        "station_walk_clusters",
        "shortage_zones",
        "station_lineage",
    ],
)
def test_queries_match_reference_sql_on_dense_clusters(
    spark, crowded_dir, monkeypatch, name
):
    # Lower the threshold so that each cluster's subset of stations with bikes is also dense.
    monkeypatch.setattr("dockwise.spatial.index.CROWD", CROWD // 4)
    expected = connect(crowded_dir).sql(sqlspec.statement(name)).to_arrow_table()
    assert_tables_equal(QUERIES[name](spark, crowded_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_rebalancing_plan_is_feasible_and_maximal(request, spark, monkeypatch, folder):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(rebalancing, "LOT_SIZE", 400)
    eligible_stations = connect(data_dir).sql(f"""
        SELECT network, station_id, available_bikes - capacity // 2, latitude, longitude
        FROM ({sqlspec.statement("_live")})
        WHERE is_renting AND is_returning AND capacity > 0
          AND {sqlspec.statement("_is_mappable")}""")
    rows = eligible_stations.fetchall()
    surplus = {row[:2]: row[2] for row in rows}
    locations = {row[:2]: row[3:] for row in rows}

    moves = values(queries.rebalancing_plan(spark, data_dir))
    assert 0 < len(moves) == len({move[:3] for move in moves})
    for min_distance, max_distance in pairwise(
        [-1, *(1000 * fraction for fraction in rebalancing.RADIUS_FRACTIONS)]
    ):
        for network, source_id, target_id, bikes, distance in moves:
            if min_distance < distance <= max_distance:
                source, target = (network, source_id), (network, target_id)
                assert 1 <= bikes <= min(surplus[source], -surplus[target])
                assert distance == pytest.approx(
                    haversine_distance_m(locations[source], locations[target]), abs=1e-6
                )
                surplus[source] -= bikes
                surplus[target] += bikes
        assert not any(
            source[0] == target[0]
            and haversine_distance_m(locations[source], locations[target])
            <= max_distance
            for source in surplus
            if surplus[source] > 0
            for target in surplus
            if surplus[target] < 0
        )
    assert max(move[-1] for move in moves) <= 1000


def test_mean_move_distance_is_stable_across_batch_sizes(spark, monkeypatch):
    rng = Random(3)
    rows = [
        (f"s{i}", 50 + rng.random() / 25, 4 + rng.random() / 16, rng.randint(0, 10))
        for i in range(1500)
    ]
    schema = "station_id string, latitude double, longitude double, available_bikes int"
    live_df = spark.createDataFrame(rows, schema).selectExpr(
        "*",
        "'net' AS network",
        "10 AS capacity",
        "true AS is_renting",
        "true AS is_returning",
    )

    def compute_metres_per_bike(batch_size: int) -> float:
        monkeypatch.setattr(rebalancing, "LOT_SIZE", batch_size)
        return values(
            rebalancing.plan_moves(live_df), "sum(bikes * distance_m) / sum(bikes)"
        )[0]

    assert compute_metres_per_bike(200) == pytest.approx(
        compute_metres_per_bike(2000), rel=0.05
    )


def test_each_proposed_site_maximises_marginal_gain(table):
    locations = {
        "short": (50.0003, 4.0004),
        "fine": (50.0101, 4.0202),
        "rare": (49.9902, 4.0303),
    }
    empty_days = {"short": 4, "fine": 0, "rare": 2}
    stations = [
        station(name, latitude=y, longitude=x) for name, (y, x) in locations.items()
    ]
    stations.append(station("unplaced", network="other", latitude=0.0, longitude=0.0))
    readings = [
        reading(name, at(days=day), bikes=int(day >= empty_days[name]))
        for name in locations
        for day in range(5)
    ]

    weights, candidates = {}, []
    for point in (
        (y / 500, x / 500) for y in range(24985, 25015) for x in range(1985, 2030)
    ):
        distance, nearest = min(
            (haversine_distance_m(point, location), name)
            for name, location in locations.items()
        )
        if distance <= 1000:
            area = 0.22239**2 * math.cos(math.radians(point[0]))
            weights[point] = area * (
                (distance > 500) + (0.8 if nearest == "short" else 0)
            )
            candidates += [point] if distance >= 200 else []

    def compute_gain(site: tuple[float, float]) -> float:
        return sum(
            weight
            for point, weight in weights.items()
            if haversine_distance_m(site, point) <= 500
        )

    sites_df = propose_sites(
        table("stations", stations), table("station_status", readings), 4
    )
    picks = values(
        sites_df,
        "pick",
        "latitude",
        "longitude",
        "new_area_km2 + relief_km2",
        "nearest_station_id",
    )
    assert [pick[0] for pick in picks] == [1, 2, 3, 4]
    assert picks[0][-1] == "short"
    for _, latitude, longitude, actual_gain, _ in picks:
        site = (latitude, longitude)
        assert site in candidates
        assert [
            compute_gain(site),
            max(map(compute_gain, candidates)),
        ] == pytest.approx([actual_gain] * 2, abs=1e-3)
        weights = {
            point: weight
            for point, weight in weights.items()
            if haversine_distance_m(site, point) > 500
        }


def test_proposed_sites_respect_distance_limits_across_antimeridian_and_near_pole(
    spark, awkward_dir
):
    stations = connect(awkward_dir).sql(f"""
        SELECT network, latitude, longitude FROM stations
        WHERE {sqlspec.statement("_is_mappable")}""")
    existing = stations.fetchall()
    sites_df = queries.new_station_sites(spark, awkward_dir, per_network=2)
    rows = values(
        sites_df, "network", "pick", "latitude", "longitude", "nearest_station_m"
    )
    networks = sorted({row[0] for row in existing})
    assert [row[:2] for row in rows] == [
        (name, pick) for name in networks for pick in (1, 2)
    ]
    for network, _, *site, actual_distance in rows:
        expected_distance = min(
            haversine_distance_m(site, row[1:]) for row in existing if row[0] == network
        )
        assert 200 <= actual_distance <= 1000 and actual_distance == pytest.approx(
            expected_distance
        )
