"""Tests comparing each query with its reference SQL on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from dockwise import sqlspec
from dockwise.errors import EmptyInputError
from dockwise.registry import QUERIES
from tests.compare import assert_tables_equal, connect

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

QUERIES_REQUIRING_INPUT = {
    "etl_run",
    "etl_resume",
    "constrained_import",
    "weather_load",
    "station_status_load",
    "weather_transform",
    "station_snapshots",
    "station_dimension",
    "weather_upsert",
    "station_dim_upsert",
    "snapshot_append",
    "records_ingest",
}


@pytest.fixture(scope="class")
def results(request, spark, plans_of, data_dir):
    """Run the class's selected queries concurrently, as they are mostly idle on small data."""

    def run_query(name):
        result, plans = plans_of(QUERIES[name], spark, data_dir)
        assert not any(map(UNSCALABLE_OPERATORS.search, plans))
        return result.toArrow()

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def run_reference_sql(data_dir, name):
    return connect(data_dir).sql(sqlspec.statement(name)).to_arrow_table()


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(sample_dir):
        return sample_dir

    @pytest.mark.parametrize("name", sqlspec.list_sql_queries())
    def test_query_matches_reference_sql(self, results, data_dir, name):
        expected = run_reference_sql(data_dir, name)
        assert expected.num_rows > 0
        assert_tables_equal(results[name].result(), expected)


class TestOnAwkwardRows(TestOnSampleData):
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(awkward_dir):
        return awkward_dir


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(empty_dir):
        return empty_dir

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_handles_or_rejects_empty_input(self, results, data_dir, name):
        if name in QUERIES_REQUIRING_INPUT:
            with pytest.raises(EmptyInputError):
                results[name].result()
        elif name in sqlspec.list_sql_queries():
            assert_tables_equal(
                results[name].result(), run_reference_sql(data_dir, name)
            )
        else:
            assert results[name].result().num_rows == 0
