"""Test that sketch estimates match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dockwise.analytics import queries, sketches
from tests.builders import values
from tests.compare import connect


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    sorted_values: list, estimates: list, probabilities: tuple, relative_error: float
) -> None:
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = relative_error * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_occupancy_quantiles(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT network, hour(timezone('Europe/Brussels', snapshot_at)), count(*),
               list_sort(list(available_bikes / capacity * 100))
        FROM station_status WHERE capacity > 0 GROUP BY 1, 2 ORDER BY 1, 2""")
    estimated = values(queries.approx_occupancy_quantiles(spark, data_dir))
    for row, (*keys_and_counts, sorted_values) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert list(row[:3]) == keys_and_counts
        assert_within_rank_error(sorted_values, list(row[3:]), (0.1, 0.5, 0.9), 0.01)


def test_source_age_quantiles(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT network, snapshot_at::date, count(*), count(age), count(*) FILTER (age > 180),
               list_sort(list(age) FILTER (age IS NOT NULL))
        FROM (SELECT *, (epoch_us(snapshot_at) - epoch_us(source_updated_at)) / 6e7 AS age
              FROM station_status)
        GROUP BY 1, 2 ORDER BY 1, 2""")
    estimated = values(queries.approx_source_age(spark, data_dir))
    for row, (*keys_and_counts, sorted_values) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert list(row[:5]) == keys_and_counts
        if sorted_values:
            assert_within_rank_error(
                sorted_values, list(row[5:]), (0.5, 0.95, 0.99), 0.005
            )
        else:
            assert row[5:] == (None, None, None)


def test_distinct_stations_per_trailing_week(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT network, day, count(*), count(DISTINCT station_id),
               count(DISTINCT station_id) FILTER (available_bikes = 0)
        FROM (SELECT DISTINCT network, snapshot_at::date AS day FROM station_status)
        JOIN station_status USING (network)
        WHERE snapshot_at::date BETWEEN day - 6 AND day
        GROUP BY 1, 2 ORDER BY 1, 2""")
    estimated = values(queries.approx_stations_affected(spark, data_dir))
    for row, expected in zip(estimated, exact.fetchall(), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05)


def test_estimates_stay_accurate_when_group_far_exceeds_sketch_size(spark):
    size = 300_000
    readings_df = spark.range(size, numPartitions=16).selectExpr(
        "'net' AS network",
        "string(id) AS station_id",
        "timestamp_seconds(0) AS snapshot_at",
        f"int(id * 7919 % {size}) AS available_bikes",
        f"{size} AS capacity",
    )
    [quantiles] = values(
        sketches.estimate_occupancy_quantiles(readings_df), "p10", "p50", "p90"
    )
    assert quantiles == pytest.approx((10, 50, 90), abs=1)
    [counts] = values(
        sketches.estimate_weekly_station_counts(readings_df),
        "active_stations_7d",
        "emptied_stations_7d",
    )
    assert counts == pytest.approx((size, 1), rel=0.05)
