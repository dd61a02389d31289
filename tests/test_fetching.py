"""Tests for feed fetching, with services stubbed by local files. All URLs are fake."""

from datetime import UTC, datetime
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from dockwise import schemas
from dockwise.sources import fetching
from tests import builders
from tests.builders import values


def test_forecast_url_requests_hourly_data_in_local_timezone(table):
    cities_df = table("cities", [builders.city() | {"longitude": -1e-5}])
    [url] = values(
        fetching.build_forecast_requests(
            cities_df, "https://weather.example/v1?unit=si"
        ),
        "url",
    )
    assert parse_qs(urlsplit(url).query) == {
        "unit": ["si"],
        "hourly": ["temperature_2m,precipitation,weather_code"],
        "forecast_days": ["3"],
        "timezone": ["Europe/Brussels"],
        "latitude": ["50.000000"],
        "longitude": ["-0.000010"],
    }


def test_fetch_returns_one_row_per_request_with_ids_increasing_across_runs(
    spark, tmp_path
):
    (tmp_path / "up").write_text('{"name": "Liège"}', encoding="utf-8")
    feeds = [
        (name, "net", "Aville", (tmp_path / name).as_uri()) for name in ("up", "down")
    ]
    requests_df = spark.createDataFrame(feeds, schemas.to_ddl(schemas.FEED_LIST))

    def fetch_rows(**options) -> list:
        fetched_df = fetching.fetch(
            requests_df, schemas.STATION_FEEDS, pause_s=0, **options
        )
        assert fetched_df.dtypes == list(schemas.STATION_FEEDS.items())
        return values(fetched_df, "landing_id", "extracted_at", "source", "payload")

    started_at = datetime.now(UTC)
    rows = fetch_rows(schemes=["file"]) + fetch_rows(schemes=["file"])
    assert [row[2:] for row in rows] == [
        ("down", None),
        ("up", '{"name": "Liège"}'),
    ] * 2
    assert [row[0] for row in rows] == sorted({row[0] for row in rows})
    assert all(started_at < row[1] < datetime.now(UTC) for row in rows)
    assert [row[2:] for row in fetch_rows()] == [("down", None), ("up", None)]


def test_retries_failed_request(monkeypatch):
    responses = [BytesIO(b"at last"), TimeoutError(), ConnectionResetError()]

    def fake_urlopen(url, timeout):
        if isinstance(response := responses.pop(), Exception):
            raise response
        return response

    monkeypatch.setattr(fetching, "urlopen", fake_urlopen)
    assert (
        fetching._download("https://feed.example", 1, retries=2, pause_s=0) == "at last"
    )


@pytest.mark.parametrize(("status", "attempts"), [(404, 1), (429, 3), (503, 3)])
def test_retries_only_transient_http_errors(monkeypatch, status, attempts):
    requested_urls = []

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        raise HTTPError(url, status, "refused", {}, None)

    monkeypatch.setattr(fetching, "urlopen", fake_urlopen)
    assert fetching._download("https://feed.example", 1, retries=2, pause_s=0) is None
    assert len(requested_urls) == attempts
