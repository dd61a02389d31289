"""Tests that multi-step jobs can recover their intermediate data after executor loss."""

import pytest

from dockwise import sqlspec
from dockwise.registry import QUERIES
from tests.compare import assert_tables_equal, connect


@pytest.mark.parametrize(
    "name",
    [
        "station_history",
        "shortage_zones",
        "station_status_load",
        "stream_network_hourly",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, losses, name):
    result = QUERIES[name](spark, awkward_dir)
    assert losses
    assert_tables_equal(
        result, connect(awkward_dir).sql(sqlspec.statement(name)).to_arrow_table()
    )
