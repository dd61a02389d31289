"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import count, expr

from dockwise.analytics import marts, queries
from dockwise.config import MAX_POLL_GAP
from dockwise.errors import DockwiseError
from dockwise.functions import clock
from dockwise.operators import components, ranking, sequences
from dockwise.operators.groups import with_group_aggregates
from dockwise.quality.acceptance import validate_polls
from dockwise.registry import QUERIES
from dockwise.runtime import reliable_checkpoint, get_checkpoint_dir
from dockwise.session import JOB_SETTINGS
from dockwise.sources.tables import read_table, read_tables
from dockwise.spatial import rebalancing
from tests.builders import values
from tests.compare import get_physical_plan

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def one_hot_key(spark):
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, string(id), 'hot') AS k",
        "timestamp_seconds(id * 300) AS t",
        "id AS v",
    )


def max_partition_fraction(df) -> float:
    partition_ids_df = df.selectExpr("spark_partition_id() AS part")
    row_counts = values(partition_ids_df.groupBy("part").count(), "count")
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sequences.with_previous(df, ["k"], "t"),
        lambda df: sequences.with_next(df, ["k"], "t", within=MAX_POLL_GAP),
        lambda df: sequences.find_runs(df, ["k"], "t", expr("v DIV 3")),
        lambda df: sequences.with_trailing_max(df, ["k"], "t", "v", clock.DAY, "peak"),
        lambda df: sequences.with_preceding_aggregates(
            df, ["k"], ["t"], expr("v DIV 300"), {"n": "v"}
        ),
    ],
    ids=["previous", "next_within", "runs", "trailing_max", "earlier"],
)
def test_hot_key_is_distributed_across_partitions(one_hot_key, settings, operator):
    settings(NO_BROADCAST_CONF)
    assert max_partition_fraction(reliable_checkpoint(operator(one_hot_key))) < 0.25


def test_group_aggregate_join_splits_skewed_partitions_without_job_settings(
    spark, one_hot_key, settings
):
    for conf_key in JOB_SETTINGS:
        spark.conf.unset(conf_key)
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    settings(NO_BROADCAST_CONF | low_skew_thresholds)
    assert (
        max_partition_fraction(
            reliable_checkpoint(with_group_aggregates(one_hot_key, ["k"], n=count("*")))
        )
        < 0.25
    )


def test_top_n_applies_partial_limit_before_shuffle(one_hot_key):
    assert "3, Partial" in get_physical_plan(
        ranking.top_n_per_group(one_hot_key, ["k"], "v", 3)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    demand_plan = get_physical_plan(
        marts.get_demand_series(
            read_table(spark, sample_dir, "weather_hours"), "Aville"
        )
    )
    assert "EqualTo(city,Aville)" in demand_plan and "temperature_c" not in demand_plan
    most_empty_plan = get_physical_plan(queries.approx_most_empty(spark, sample_dir))
    assert (
        "EqualTo(available_bikes,0)" in most_empty_plan
        and "snapshot_at" not in most_empty_plan
    )


def test_latest_status_partially_aggregates_history_before_shuffle(
    spark, sample_dir, settings
):
    settings(NO_BROADCAST_CONF)
    readings_df, stations_df = read_tables(
        spark, sample_dir, "station_status", "stations"
    )
    latest_status_df = marts.stage_readings(
        marts.get_latest_readings(readings_df), stations_df
    )
    stages = get_physical_plan(latest_status_df).split("Exchange")
    [history_scan_stage] = [
        stage for stage in stages if "station_status.parquet" in stage
    ]
    assert (
        "HashAggregate" in history_scan_stage and "partial_max_by" in history_scan_stage
    )


def test_poll_validation_parses_each_payload_once_without_shuffle(spark, sample_dir):
    valid_df = validate_polls(read_table(spark, sample_dir, "station_feeds")).where(
        "reason IS NULL"
    )
    assert get_physical_plan(valid_df).count("parseJson") == 1
    assert "Exchange" not in get_physical_plan(valid_df)


@pytest.mark.parametrize(
    "name",
    [
        "weather_flatten",
        "station_flatten",
        "payload_field_drift",
        "source_time_fallback",
    ],
)
def test_payloads_are_parsed_once_and_not_used_as_shuffle_keys(
    spark, sample_dir, plans_of, name
):
    plan_text = "".join(plans_of(QUERIES[name], spark, sample_dir)[1])
    assert plan_text.count("parseJson") == 1
    assert not re.search(
        r"(hashpartitioning\(|keys=\[)[^)\]]*(payload|record)#", plan_text
    )


@pytest.mark.parametrize("name", ["weather_transform", "station_snapshots"])
def test_type_casting_runs_in_only_one_plan(spark, sample_dir, plans_of, name):
    assert (
        sum("RLIKE" in plan for plan in plans_of(QUERIES[name], spark, sample_dir)[1])
        == 1
    )


def test_history_is_sorted_before_joining_station_attributes(
    spark, sample_dir, plans_of
):
    sort_plan, _ = plans_of(queries.station_history, spark, sample_dir)[1]
    assert "rangepartitioning" in sort_plan and "station_name" not in sort_plan


def test_reliable_checkpoint_writes_all_partitions_to_shared_dir(spark, one_hot_key):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    checkpointed_df = reliable_checkpoint(one_hot_key)
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files)
        == checkpointed_df.rdd.getNumPartitions()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DockwiseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_task_functions_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [components._contract_edges, rebalancing._match_shortest_first]
    )
    unpickle_script = "import pickle, sys; sys.modules['dockwise'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
