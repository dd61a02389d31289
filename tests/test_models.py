"""Model tests: holdout performance against naive baselines, data leakage and edge cases."""

from datetime import datetime
from random import Random

import numpy as np
import pytest

from dockwise.models import queries
from dockwise.models.linear import Model
from dockwise.models.scoring import predict
from dockwise.sources.tables import read_tables
from dockwise.sqlspec import statement
from tests import awkward, builders
from tests.builders import at, values
from tests.compare import area_under_roc, assert_tables_equal, connect, root_mean_square

INPUT_TABLES = ("station_status", "stations", "weather_hours")
HELD_OUT_PAIRS_SQL = """
    SELECT station_id, snapshot_at, available_bikes, lead(available_bikes) OVER later AS next_bikes
    FROM station_status
    WINDOW later AS (PARTITION BY station_id ORDER BY snapshot_at)
    QUALIFY epoch_us(lead(snapshot_at) OVER later) - epoch_us(snapshot_at) BETWEEN 18e8 AND 54e8
        AND snapshot_at >= '2025-10-23'"""


def test_bikes_forecast_beats_naive_baseline_and_scores_new_polls(
    spark, sample_dir, tmp_path
):
    result = queries.station_bikes_forecast(spark, sample_dir, model_dir=str(tmp_path))
    expected = connect(sample_dir).sql(HELD_OUT_PAIRS_SQL).to_arrow_table()
    assert_tables_equal(result.drop("predicted_bikes"), expected)
    pdf = result.toPandas()
    baseline_rmse = root_mean_square(pdf.available_bikes - pdf.next_bikes)
    assert root_mean_square(pdf.predicted_bikes - pdf.next_bikes) < 0.9 * baseline_rmse

    # Truncate the history so its latest poll has a holdout prediction to compare against.
    readings, *other_inputs = read_tables(spark, sample_dir, *INPUT_TABLES)
    truncated = readings.where("snapshot_at < '2025-10-24 06:00:00Z'")
    scored = predict(
        Model.load(spark, str(tmp_path)), truncated, *other_inputs
    ).toPandas()
    joined = scored.merge(pdf, on=["station_id", "snapshot_at"])
    assert len(joined) > len(scored) / 2
    np.testing.assert_allclose(joined.predicted_bikes_x, joined.predicted_bikes_y)


def test_empty_risk_beats_bike_count_baseline_and_is_calibrated(spark, sample_dir):
    pdf = queries.empty_risk_model(spark, sample_dir).toPandas()
    pairs = (
        connect(sample_dir).sql(HELD_OUT_PAIRS_SQL).df().query("available_bikes > 0")
    )
    assert (len(pdf), pdf.became_empty.sum()) == (
        len(pairs),
        (pairs.next_bikes == 0).sum(),
    )
    baseline_auc = area_under_roc(-pdf.available_bikes, pdf.became_empty)
    assert area_under_roc(pdf.risk, pdf.became_empty) > baseline_auc + 0.03
    assert 0.7 < pdf.risk.mean() / pdf.became_empty.mean() < 1.4


def test_demand_forecast_beats_city_mean_baseline(spark, sample_dir):
    conn = connect(sample_dir)
    turnover = conn.sql(f"""
        SELECT city, observed_at, avg(abs(change)) AS truth
        FROM ({statement("_known_readings")}) WHERE is_step GROUP BY ALL""").df()
    city_means = (
        turnover[turnover.observed_at < queries.LOCAL_CUT].groupby("city").truth.mean()
    )
    holdout = conn.sql(
        "SELECT city FROM weather_hours WHERE observed_at >= '2025-10-23'"
    ).df()

    pdf = (
        queries.city_demand_forecast(spark, sample_dir)
        .toPandas()
        .merge(turnover, how="left")
    )
    assert len(pdf) == holdout.city.isin(city_means.index).sum()
    np.testing.assert_allclose(pdf.turnover, pdf.truth)
    baseline_mae = (pdf.city.map(city_means) - pdf.truth).abs().mean()
    assert (pdf.predicted_turnover - pdf.truth).abs().mean() < 0.7 * baseline_mae


@pytest.mark.parametrize(
    ("query", "key", "prediction", "highest"),
    [
        (
            queries.station_bikes_forecast,
            ["station_id", "snapshot_at"],
            "predicted_bikes",
            1e30,
        ),
        (queries.empty_risk_model, ["station_id", "snapshot_at"], "risk", 1),
        (
            queries.city_demand_forecast,
            ["city", "observed_at"],
            "predicted_turnover",
            1e30,
        ),
    ],
)
def test_future_readings_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, key, prediction, highest
):
    tables = awkward.tables(seed=1)
    readings = tables["station_status"]
    tables["station_status"] = [
        row for row in readings if row["snapshot_at"] < at(days=18)
    ]
    full_pdf = query(spark, awkward_dir, model_dir=str(tmp_path / "model")).toPandas()
    truncated_pdf = query(spark, builders.write_data_dir(tmp_path, **tables)).toPandas()

    assert full_pdf[prediction].between(0, highest).all()
    joined = truncated_pdf.merge(full_pdf, on=key)
    assert 0 < len(joined) == len(truncated_pdf)
    np.testing.assert_allclose(
        joined[f"{prediction}_x"], joined[f"{prediction}_y"], atol=1e-6
    )

    saved_model = Model.load(spark, str(tmp_path / "model"))
    scored = predict(
        saved_model, *read_tables(spark, awkward_dir, *INPUT_TABLES)
    ).toPandas()
    assert len(scored) > 0 and scored[prediction].between(0, highest).all()


def test_usage_clusters_are_compact_and_converged(spark, sample_dir):
    hourly = connect(sample_dir).sql(
        f"""
        SELECT station_id, hour(local_at) AS hour, avg(available_bikes / capacity) AS filled
        FROM ({statement("_readings")}) WHERE capacity > 0 AND isodow(local_at) < 6 GROUP BY ALL"""
    )
    profiles = (
        hourly.df().pivot(index="station_id", columns="hour", values="filled").dropna()
    )
    pdf = (
        queries.station_usage_types(spark, sample_dir)
        .toPandas()
        .set_index("station_id")
    )
    assert sorted(pdf.index) == sorted(profiles.index)
    assert set(pdf.usage_type) <= {0, 1, 2, 3}

    profiles = profiles.loc[pdf.index]
    centroids = profiles.groupby(pdf.usage_type).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(pdf.distance, distances.min(axis=1))
    assert (pdf.distance**2).sum() < 0.35 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_stuck_station_ranks_above_network_wide_inactivity(spark, tmp_path):
    rng = Random(2)
    station_ids = [f"s{i}" for i in range(12)]
    readings = []
    for station_id in station_ids:
        for hour in range(21 * 24):
            day = (hour + 2) // 24
            is_inactive = day == 15 or (station_id, day) == ("s3", 9)
            bikes = 5 if is_inactive else 2 + 5 * (hour % 2) + rng.randrange(2)
            readings.append(builders.reading(station_id, at(hours=hour), bikes))
    for hour in range(-2, 71):
        readings.append(
            builders.reading("young", at(hours=hour), 9 * (hour < 46 and hour % 2))
        )
    stations = [builders.station(station_id) for station_id in station_ids]
    data_dir = builders.write_data_dir(
        tmp_path, stations=stations, station_status=readings
    )

    ranked = queries.learned_station_anomalies(spark, data_dir)
    top, *others = values(
        ranked, "position", "station_id", "local_date", "finding", "score"
    )
    assert top[:4] == (1, "s3", datetime(2025, 10, 15).date(), "too_still")
    assert all(row[4] < top[4] / 2 for row in others if row[1] != "young")
    new_station_anomaly_date = next(row[2] for row in others if row[1] == "young")
    assert new_station_anomaly_date == datetime(2025, 10, 8).date()


def test_anomalies_overlap_reported_incidents(spark, sample_dir):
    reported = connect(sample_dir).sql(f"""
        SELECT DISTINCT station_id, timezone('Europe/Brussels', noticed_at)::date
        FROM '{sample_dir}/station_incidents.parquet'""")
    incidents = set(reported.fetchall())
    ranked = queries.learned_station_anomalies(spark, sample_dir)
    flagged = set(values(ranked, "station_id", "local_date"))
    assert len(flagged & incidents) > 0.4 * max(len(flagged), len(incidents))


@pytest.fixture(scope="module")
def commuter_dir(tmp_path_factory):
    """Write about three weeks of synthetic commuter data, including edge-case stations.

    Bikes are at office stations from 08:00 to 17:00 and at home stations otherwise.
    """
    rng, readings = Random(4), []
    for hour in range(20 * 24):
        is_work_hour = 8 <= (hour + 2) % 24 < 17
        for i in range(4):
            for station_type, has_bikes in (
                ("home", not is_work_hour),
                ("office", is_work_hour),
            ):
                bikes = rng.randint(7, 9) if has_bikes else 0
                readings.append(
                    builders.reading(f"{station_type} {i}", at(hours=hour), bikes)
                )
        readings.append(builders.reading("no capacity", at(hours=hour), capacity=0))
        if hour % 24:
            readings.append(
                builders.reading("shut at two", at(hours=hour), is_renting=False)
            )
        if hour >= 19 * 24:
            readings.append(
                builders.reading("new and unlisted", at(hours=hour), bikes=12)
            )
    known_ids = {row["station_id"] for row in readings} - {"new and unlisted"}
    hours = [
        at(hours=hour).replace(tzinfo=None).isoformat() for hour in range(24, 22 * 24)
    ]
    return builders.write_data_dir(
        tmp_path_factory.mktemp("commuters"),
        stations=[builders.station(station_id) for station_id in sorted(known_ids)],
        station_status=readings,
        weather_hours=[
            builders.weather_hour(hour, rng.choice([0, 0, 2, -1])) for hour in hours
        ],
    )


def test_home_and_office_stations_form_separate_clusters(spark, commuter_dir):
    clustered = queries.station_usage_types(spark, commuter_dir, groups=2)
    assignments = values(clustered, "split(station_id, ' ')[0]", "usage_type")
    assert len(assignments) == 8
    assert set(assignments) in (
        {("home", 0), ("office", 1)},
        {("home", 1), ("office", 0)},
    )
    assert max(values(clustered, "distance")) < 0.2


@pytest.mark.parametrize(
    "query", [queries.station_usage_types, queries.empty_risk_model]
)
def test_fit_logs_when_max_iterations_is_reached(
    spark, commuter_dir, monkeypatch, caplog, query
):
    for module in ("linear", "usage"):
        monkeypatch.setattr(f"dockwise.models.{module}.MAX_ITERATIONS", 1)
    query(spark, commuter_dir)
    assert "stopped at 1 iterations" in caplog.text


def test_models_predict_commute_pattern_on_holdout_days(spark, commuter_dir):
    bikes = queries.station_bikes_forecast(spark, commuter_dir).toPandas()
    baseline_rmse = root_mean_square(bikes.available_bikes - bikes.next_bikes)
    assert (
        root_mean_square(bikes.predicted_bikes - bikes.next_bikes) < baseline_rmse / 3
    )
    unseen = bikes[bikes.station_id == "new and unlisted"]
    assert len(unseen) == 23 and unseen.predicted_bikes.between(10, 14).all()

    risks = queries.empty_risk_model(spark, commuter_dir).toPandas()
    assert area_under_roc(risks.risk, risks.became_empty) > 0.99

    demand = queries.city_demand_forecast(spark, commuter_dir).toPandas()
    assert demand.turnover.isna().any() and demand.predicted_turnover.notna().all()
    baseline_mae = (demand.turnover - demand.turnover.mean()).abs().mean()
    assert (demand.turnover - demand.predicted_turnover).abs().mean() < baseline_mae / 3
