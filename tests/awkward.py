"""Small edge-case tables. All data, including the malformed payloads, is synthetic.

The rows satisfy the tables' key and required-column constraints but are otherwise atypical: gaps
fall exactly on thresholds, counts are extreme, stations change network, and coordinates straddle
the antimeridian.
"""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from tests import builders
from tests.builders import ABSENT

INT_MAX = 2**31 - 1

_CITIES = ["Marnevolde", "marnevolde", "Liége", "Liége", "O'Hare \\", "￭", "🚲", ""]
_NETWORKS = ["north", "North", "sud ", "🚲"]
_IDS = [f"s{number}" for number in range(34)] + ["S1", "s1 ", "", "é", "￭", "🚲"]
_CENTRES = [(50.85, 4.35), (-16.8, 179.999), (84.998, -20.0), (0.001, -0.001)]

# Daylight saving time ends on the ninth day.
_FIRST_POLL = datetime(2025, 10, 18, 5, tzinfo=UTC)
_TICK = timedelta(microseconds=1)
_POLL_INTERVALS = [
    timedelta(minutes=minutes) for minutes in [60] * 14 + [1, 30, 30, 90, 90, 180]
]
_POLL_INTERVALS += [timedelta(minutes=30) - _TICK, timedelta(minutes=90) + _TICK]

_RAIN = [0.0] * 6 + [
    0.05,
    0.125,
    0.25,
    0.375,
    1.0,
    4.5,
    55 / 12,
    10.0,
    -0.05,
    -1.0,
    1e-7,
]
_COUNT_TEXT = [
    "0",
    "3",
    "23",
    "80",
    " 12 ",
    "3.7",
    "-0.4",
    "+5",
    "5.",
    ".5",
    "1e1",
    "007",
]
_COUNT_TEXT += [
    None,
    "",
    "n/a",
    "5+",
    "NaN",
    "Infinity",
    "12d",
    "0x10",
    "1,5",
    "99999999999",
]
_JSON_COUNTS = [
    0,
    1,
    3,
    16,
    23,
    80,
    3.7,
    -0.4,
    12.0,
    2**40,
    True,
    [1],
    {"n": 1},
    ABSENT,
]
_SOURCE_TIMES = [None, "", "0", "unknown", "1761440400", "1761440400000", "2025-10-26"]
_SOURCE_TIMES += [
    "2025-10-26 00:30:00",
    "2025-10-26T02:30:00.25+02:00",
    "2025-02-30T00:00:00Z",
]
_BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    "<html>busy</html>",
    '{"error": 1}',
]
_BAD_HOURS = [None, "", "2025-10-26 02:00", "2025-10-26T02:00:00", "2025-10-26T24:00"]
_BAD_HOURS += [
    "2025-02-30T08:00",
    "2025-10-26T8:00",
    "2025-10-26T08:00\n",
    " 2025-10-26T08:00",
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    polls_with_payload = [row for row in _generate_polls(rng) if row["payload"]]
    archived = {(row["source"], row["extracted_at"]): row for row in polls_with_payload}
    return {
        "cities": [builders.city(name) for name in _CITIES[::2]],
        "stations": _generate_stations(rng),
        "station_status": _readings(rng),
        "weather_hours": _generate_weather_hours(rng),
        "weather_records": _generate_weather_records(rng),
        "station_records": _generate_station_records(rng),
        "weather_feeds": _to_landing_records(rng, _generate_forecasts(rng)),
        "station_feeds": _to_landing_records(rng, _generate_polls(rng)),
        "payload_archive": list(archived.values()),
    }


def _maybe_inject_anomaly(
    rng: Random, default: object, anomalies: list, rate: float = 0.1
) -> object:
    return rng.choice(anomalies) if rng.random() < rate else default


def _random_timestamp(rng: Random) -> datetime:
    """Return one of a few timestamps near the DST transition, or the first stored poll time."""
    near_transition = datetime(2025, 10, 25, 22, tzinfo=UTC) + rng.randrange(
        9
    ) * timedelta(minutes=30)
    return _maybe_inject_anomaly(
        rng, near_transition, [_FIRST_POLL, near_transition + _TICK], 0.3
    )


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str:
    with_offset = timestamp.astimezone(timezone(timedelta(hours=5, minutes=30)))
    naive = timestamp.replace(tzinfo=None)
    valid_strings = [
        timestamp.isoformat(),
        with_offset.isoformat(),
        f"{naive.isoformat()}Z",
        str(naive),
    ]
    invalid_strings = [
        "",
        "pending",
        "2025-10-26T01:00Z",
        "2025-10-26T24:00:00Z",
        "1761440400",
    ]
    return _maybe_inject_anomaly(rng, rng.choice(valid_strings), invalid_strings, 0.01)


def _generate_stations(rng: Random) -> list[dict]:
    rows = []
    for index, station_id in enumerate([*_IDS[2:], "never polled"], start=2):
        latitude, longitude = _CENTRES[index % 4]
        jitter = rng.choice([0, 0.0002, 0.005, 0.005])
        latitude += rng.uniform(-jitter, jitter) + 1e-5
        longitude = (longitude + rng.uniform(-jitter, jitter) + 180.00001) % 360 - 180
        coordinates = _maybe_inject_anomaly(
            rng, (latitude, longitude), [(0.0, 0.0), (10.0, 181.0)]
        )
        rows.append(
            builders.station(
                station_id,
                network=_maybe_inject_anomaly(rng, _NETWORKS[index % 4], _NETWORKS),
                city=_maybe_inject_anomaly(rng, _CITIES[index % 4], _CITIES, 0.2),
                latitude=coordinates[0],
                longitude=coordinates[1],
                capacity=_maybe_inject_anomaly(rng, 20, [0, INT_MAX], 0.3),
                updated_at=_random_timestamp(rng),
            )
        )
    return rows


def _readings(rng: Random) -> list[dict]:
    poll_times = {network: [_FIRST_POLL] for network in _NETWORKS}
    for times in poll_times.values():
        for _ in range(300):
            long_gaps = [timedelta(hours=hours) for hours in (24, 50)]
            times.append(
                times[-1]
                + _maybe_inject_anomaly(
                    rng, rng.choice(_POLL_INTERVALS), long_gaps, 0.005
                )
            )

    rows = []
    for index, station_id in enumerate(_IDS):
        network, bikes, source_updated_at = _NETWORKS[index % 4], 5, None
        active_periods = [
            slice(0, 1),
            slice(0, 100),
            slice(99, 200),
            slice(100, 200),
            slice(250, None),
        ]
        for snapshot_at in poll_times[network][
            _maybe_inject_anomaly(rng, slice(None), active_periods, 0.4)
        ]:
            bikes = _maybe_inject_anomaly(
                rng, bikes, [0, 0, 0, 1, 3, 4, 12, 16, 23], 0.3
            )
            source_updated_at = _maybe_inject_anomaly(
                rng,
                source_updated_at,
                [None, snapshot_at, snapshot_at + timedelta(hours=1)],
                0.2,
            )
            row = builders.reading(
                station_id,
                snapshot_at,
                _maybe_inject_anomaly(rng, bikes, [-2, INT_MAX], 0.002),
                network=_maybe_inject_anomaly(rng, network, _NETWORKS, 0.002),
                source_updated_at=source_updated_at,
                capacity=_maybe_inject_anomaly(rng, 16, [0, 20, 80, -10, INT_MAX]),
                available_docks=_maybe_inject_anomaly(
                    rng, max(16 - bikes, 0), [0, 1, INT_MAX], 0.05
                ),
                is_renting=rng.random() > 0.05,
                is_returning=rng.random() > 0.05,
            )
            rows += [row] if rng.random() > 0.03 else []
    return rows


def _generate_weather_hours(rng: Random) -> list[dict]:
    start = datetime(2025, 10, 18)
    return [
        builders.weather_hour(
            (
                start
                + timedelta(
                    hours=hour, minutes=_maybe_inject_anomaly(rng, 0, [30], 0.05)
                )
            ).isoformat(),
            0.0 if city == _CITIES[1] else rng.choice(_RAIN),
            city=city,
            extracted_at=_random_timestamp(rng),
        )
        for city in _CITIES[:3] + _CITIES[4:]
        for hour in range(24 * 20)
        if rng.random() > 0.1
    ]


def _with_ingest_seq(rng: Random, rows: list[dict]) -> list[dict]:
    rng.shuffle(rows)
    return [row | {"ingest_seq": 7 * index - 50} for index, row in enumerate(rows)]


def _generate_weather_records(rng: Random) -> list[dict]:
    hours = [f"2025-10-26T{hour:02d}:00" for hour in range(9)] + ["2025-03-30T02:00"]
    rows = [
        builders.weather_record(
            0,
            _maybe_inject_anomaly(rng, rng.choice(_RAIN), [None, math.nan], 0.2),
            city=rng.choice(_CITIES),
            observed_at=_maybe_inject_anomaly(rng, rng.choice(hours), _BAD_HOURS),
            temperature_c=_maybe_inject_anomaly(
                rng, rng.randrange(-40, 40) / 4, [None, math.nan]
            ),
            weather_code=_maybe_inject_anomaly(rng, 61, [None]),
            extracted_at=_random_timestamp_string(rng, _random_timestamp(rng)),
        )
        for _ in range(500)
    ]
    return _with_ingest_seq(rng, rows)


def _generate_station_records(rng: Random) -> list[dict]:
    rows = []
    for batch_index, batch_size in enumerate(
        [1, 5, 30, 30, 30, 99, 100, 101, 104, 104, 104, 104, 104, 104]
    ):
        snapshot_at = _random_timestamp(rng)
        network = _NETWORKS[batch_index % 4]
        age = timedelta(minutes=180) + rng.choice([-_TICK, timedelta(0), _TICK])
        ids = [None, *_IDS, *(f"new{index}" for index in range(70))][:batch_size]
        faults = [
            {},
            {},
            {"station_id": None},
            {"capacity": "-9"},
            {"available_ebikes": "-1"},
        ]
        for station_id in ids:
            count_columns = (
                "capacity",
                "available_bikes",
                "available_ebikes",
                "available_docks",
            )
            row = builders.station_record(
                0,
                station_id,
                network=network,
                city=rng.choice(_CITIES[:2]),
                station_name=_maybe_inject_anomaly(
                    rng, "Quay", [None, "quay", 'Say "hi"\n']
                ),
                latitude=_maybe_inject_anomaly(rng, 50.0, [None, math.nan, 50.1]),
                is_renting=_maybe_inject_anomaly(rng, True, [None, False]),
                is_returning=_maybe_inject_anomaly(rng, True, [None, False]),
                source_updated_at=_maybe_inject_anomaly(
                    rng,
                    _random_timestamp_string(rng, snapshot_at - age),
                    _SOURCE_TIMES,
                    0.02,
                ),
                snapshot_at=_random_timestamp_string(rng, snapshot_at),
                **{
                    name: _maybe_inject_anomaly(rng, "16", _COUNT_TEXT, 0.4)
                    for name in count_columns
                },
            )
            rows.append(row | rng.choice(faults) if station_id == ids[-1] else row)
    return _with_ingest_seq(rng, rows)


def _to_landing_records(rng: Random, documents: list[dict]) -> list[dict]:
    rng.shuffle(documents)
    records = [
        row | {"landing_id": 300_000 * (index - 3)}
        for index, row in enumerate(documents)
    ]
    return records + rng.choices(records, k=8)


def _make_malformed_payloads(payload: str) -> list[str | None]:
    return [
        *_BAD_PAYLOADS,
        payload[:-1],
        f"{payload} x",
        payload * 2,
        f"{payload},{payload}",
        f"[{payload}]",
    ]


def _generate_forecasts(rng: Random) -> list[dict]:
    times = [
        "2025-10-26T01:00",
        "2025-10-26T02:00",
        "2025-10-26T02:00",
        "2025-11-30T08:00",
    ]
    valid_payload = builders.hourly_payload(times)
    payloads = [
        builders.hourly_payload(times, precipitation=rng.choices(_RAIN, k=4))
        for _ in range(30)
    ]
    payloads += [
        *_make_malformed_payloads(valid_payload),
        f" \n{valid_payload}\t",
        valid_payload.replace("hourly", "Hourly"),
    ]
    payloads += [
        '{"hourly": []}',
        builders.hourly_payload([]),
        builders.hourly_payload(times, rain=2),
    ]
    payloads += [
        builders.hourly_payload([*times, invalid]) for invalid in [*_BAD_HOURS, 5]
    ]
    payloads += [
        builders.hourly_payload(times, rain) for rain in (None, "0.5", "NaN", True, [1])
    ]
    for codes in (
        ABSENT,
        None,
        3,
        [],
        [3],
        [61.0] * 4,
        [61.5] * 4,
        [2**40] * 4,
        ["61"] * 4,
    ):
        payloads.append(builders.hourly_payload(times, weather_code=codes))
    return [
        builders.forecast(
            0,
            city=_maybe_inject_anomaly(rng, rng.choice(_CITIES[::2]), _CITIES, 0.2),
            extracted_at=_random_timestamp(rng),
            payload=payload,
        )
        for payload in payloads
    ]


def _generate_entries(rng: Random, size: int = 100) -> list[dict]:
    def random_count() -> object:
        return _maybe_inject_anomaly(
            rng, rng.randrange(12), _JSON_COUNTS + _COUNT_TEXT, 0.3
        )

    def random_flag() -> object:
        return _maybe_inject_anomaly(
            rng, True, [False, 0, 1, 1.0, 2, "1", "true", None, ABSENT], 0.3
        )

    def random_source_time() -> object:
        return rng.choice(
            [*_SOURCE_TIMES, 0, 0.0, False, True, 1761440400, 1.5, [], ABSENT]
        )

    def random_extra() -> object:
        default = builders.extra(
            slots=random_count(),
            ebikes=random_count(),
            renting=random_flag(),
            returning=random_flag(),
            last_updated=random_source_time(),
        )
        return _maybe_inject_anomaly(
            rng, default, [None, ABSENT, {}, "none", {"Slots": 3, "a b": {"c": 1}}]
        )

    ids = rng.sample([*_IDS, *(f"new{index}" for index in range(70))], size)
    return [
        builders.entry(
            station_id,
            name=rng.choice(["Quay", "", 'Say "hi"\n🚲', "123"]),
            latitude=rng.choice([50, 50.123456, -1e-7]),
            free_bikes=random_count(),
            empty_slots=random_count(),
            timestamp=random_source_time(),
            extra=random_extra(),
        )
        for station_id in ids
    ]


def _generate_polls(rng: Random) -> list[dict]:
    def build_payload(entries: object, **network_fields) -> str:
        return json.dumps(
            {"network": {"stations": entries, **network_fields}}, ensure_ascii=False
        )

    payloads = [
        build_payload(_generate_entries(rng), name=rng.choice(["Net", None, ""]))
        for _ in range(12)
    ]
    payloads += _make_malformed_payloads(payloads[0])
    payloads += [
        build_payload(invalid)
        for invalid in (None, {}, "x", [], _generate_entries(rng, 99))
    ]
    anomalous_entries = [None, 7, [], builders.entry(7), builders.entry("x", name=None)]
    anomalous_entries += [
        builders.entry("x", latitude=invalid) for invalid in ("50.1", True, ABSENT)
    ]
    anomalous_entries += [
        builders.entry("x", free_bikes=-1),
        builders.entry("x", extra={"slots": -9}),
    ]
    anomalous_entries += [builders.entry("x", **{"extra.slots": 1, "ID": 2})]
    payloads += [
        build_payload([*_generate_entries(rng), entry]) for entry in anomalous_entries
    ]
    payloads.append(build_payload(_generate_entries(rng, 60) * 2))
    return [
        builders.poll(
            0,
            source=rng.choice(["feed", "Feed", "other", "🚲"]),
            network=rng.choice(_NETWORKS),
            city=rng.choice(_CITIES),
            extracted_at=_random_timestamp(rng),
            payload=payload,
        )
        for payload in payloads + payloads[:3]
    ]
