"""Tests comparing DataFrame operators with window-function and pure Python equivalents."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, xxhash64

from dockwise.functions import clock
from dockwise.operators import merge, narrowing, ranking, sequences
from dockwise.operators.components import connected_components
from dockwise.operators.dedup import keep_first, keep_last
from tests.builders import at, values
from tests.compare import assert_tables_equal

ORDERED_WINDOW_SQL = "OVER (PARTITION BY k ORDER BY t)"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


@pytest.fixture(scope="module")
def series(spark):
    """Build a time series with unevenly distributed keys.

    Includes a half-hourly hot key, a sparse key with missing days and a single-row key.
    """
    rng = Random(3)
    ticks_by_key = {
        "hot": rng.sample(range(600), 400),
        "thin": rng.sample(range(2000), 25),
        "one": [48],
    }
    rows = [
        (
            key,
            at(minutes=30 * tick),
            rng.choice([1, 1, 1, 1, 1, 2, None]),
            rng.randrange(99),
        )
        for key, ticks in ticks_by_key.items()
        for tick in ticks
    ]
    rows += [("steady", at(hours=5 * step), 1, step) for step in range(40)]
    return spark.createDataFrame(
        rows, "k string, t timestamp, v int, n int"
    ).checkpoint()


@pytest.mark.parametrize("offset", [1, 3])
@pytest.mark.parametrize("within", [None, timedelta(minutes=90), timedelta(hours=60)])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_previous_and_next_match_lag_and_lead(series, direction, within, offset):
    operator, sql_func = {
        "previous": (sequences.with_previous, "lag"),
        "next": (sequences.with_next, "lead"),
    }[direction]
    gap = f"unix_micros({sql_func}(t, {offset}) {ORDERED_WINDOW_SQL}) - unix_micros(t)"
    in_range = f"abs({gap}) <= {clock.to_micros(within)}" if within else "true"
    exprs = (
        f"if({in_range}, {sql_func}({c}, {offset}) {ORDERED_WINDOW_SQL}, NULL)"
        for c in ("t", "v")
    )
    expected = series.selectExpr("*", *exprs).toDF(
        *series.columns, f"{direction}_t", f"{direction}_v"
    )
    assert_tables_equal(operator(series, ["k"], "t", ["v"], within, offset), expected)


@pytest.mark.parametrize("shortest", [1, 4])
@pytest.mark.parametrize("max_gap", [None, timedelta(hours=1), timedelta(hours=30)])
def test_runs_span_day_boundaries(series, max_gap, shortest):
    expected = []
    for key, rows in groupby(values(series, "k", "t", "v"), key=lambda row: row[0]):
        runs = []
        for _, time, value in rows:
            current = runs[-1] if runs else None
            if (
                current
                and current[1] == value
                and (max_gap is None or time - current[3] <= max_gap)
            ):
                current[3:5] = time, current[4] + 1
                continue
            if current:
                current[5:] = time, value
            runs.append([key, value, time, time, 1, None, None])
        expected += [tuple(run) for run in runs if run[4] >= shortest]

    actual = values(
        sequences.find_runs(series, ["k"], "t", "v", col("length") >= shortest, max_gap)
    )
    assert sorted(actual, key=lambda run: (run[0], run[2])) == expected


def test_preceding_aggregates_exclude_current_row(series):
    window = "OVER (PARTITION BY k ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = series.selectExpr(
        "*", f"coalesce(sum(v) {window}, 0) AS s", f"max(n) {window} AS m"
    )
    day = clock.periods_since_epoch("t", clock.DAY)
    assert_tables_equal(
        sequences.with_preceding_aggregates(
            series, ["k"], ["t"], day, {"s": "v"}, {"m": "n"}
        ),
        expected,
    )


def test_trailing_max_excludes_window_lower_bound(series):
    window = "PARTITION BY k ORDER BY unix_seconds(t) RANGE 7199 PRECEDING"
    actual = sequences.with_trailing_max(
        series, ["k"], "t", "n", 2 * clock.HOUR, "peak"
    )
    assert_tables_equal(
        actual, series.selectExpr("*", f"max(n) OVER ({window}) AS peak")
    )


def test_global_row_number_is_consecutive_across_partitions(series, settings):
    settings(NO_COALESCE_CONF)
    numbered = ranking.with_global_row_number(series, desc("t"), "k")
    assert numbered.rdd.getNumPartitions() > 1
    row_number_expr = "bigint(row_number() OVER (ORDER BY t DESC, k)) AS position"
    assert_tables_equal(numbered, series.selectExpr("*", row_number_expr))


def test_ties_share_a_rank(series):
    expected = series.selectExpr(
        "*", "rank() OVER (PARTITION BY k ORDER BY n DESC) AS place"
    )
    assert_tables_equal(
        ranking.rank_by_count(series, ["k"], col("n"), "place"), expected
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    revisions = [("a", 1, None), ("a", 2, "x"), ("a", 3, None)]
    df = spark.createDataFrame(revisions, "k string, o int, v string")
    assert values(keep_first(df, ["k"], "o")) == [("a", 1, None)]
    assert values(keep_last(df, ["k"], "o")) == [("a", 3, None)]


def test_prefilter_applies_only_within_broadcast_key_limit(series, monkeypatch):
    keys = series.where("k IN ('thin', 'one')").select("k")
    assert_tables_equal(
        narrowing.prefilter_by_keys(series, keys), series.where("k IN ('thin', 'one')")
    )
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", 1)
    assert narrowing.prefilter_by_keys(series, keys) is series


def test_upsert_overwrites_unless_existing_version_is_greater(spark):
    schema = "k string, version int, side string"
    existing = [("kept", 1), ("newer", 9), ("equal", 5), ("unversioned", None)]
    updates = [(key, 5) for key in ("new", "newer", "equal", "unversioned")]
    merged = merge.upsert(
        spark.createDataFrame([(*row, "stored") for row in existing], schema),
        spark.createDataFrame([(*row, "batch") for row in updates], schema),
        ["k"],
        version="version",
    )
    assert values(merged.where("side = 'stored'"), "k") == ["kept", "newer"]
    assert values(merged.where("side = 'batch'"), "k") == [
        "equal",
        "new",
        "unversioned",
    ]


@pytest.mark.parametrize(
    "cut",
    [NO_COALESCE_CONF, SMALL_ARROW_BATCH_CONF],
    ids=["many_tasks", "tiny_batches"],
)
def test_connected_components_span_partitions_and_batches(spark, settings, cut):
    settings(cut)
    chain = [(f"chain {i}", f"chain {i + 1}") for i in range(1500)]
    star = [("star hub", f"star {i}") for i in range(800)]
    pairs = [(f"pair{i} a", f"pair{i} b") for i in range(20)]
    edge_rows = chain + star + pairs * 2 + [("loop", "loop")]
    edges = spark.createDataFrame(edge_rows, "a string, b string")

    hashed_edges = edges.withColumn("anywhere", xxhash64("a", "b"))
    assignments = values(connected_components(hashed_edges, locality="anywhere"))
    assert len(assignments) == len(dict(assignments)) == 1501 + 801 + 40 + 1
    assert all(
        node.split()[0] == component.split()[0] for node, component in assignments
    )
    assert len({component for _, component in assignments}) == 23
