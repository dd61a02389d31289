"""Shared pytest fixtures, including the Spark session and the test data directories."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dockwise.session import build_session
from dockwise.warehouse.catalog import Warehouse
from tests import awkward, builders
from tests.compare import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Thousands of tiny jobs gain nothing from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a fractional-hour UTC offset: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark: SparkSession):
    """Return a factory that builds a DataFrame from dicts using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(builders.arrow_table(name, rows))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def plans_of(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that runs a job and returns its result and physical plans.

    The plans cover every checkpoint and Parquet write, followed by the result itself.
    """
    sc, plans = spark.sparkContext, defaultdict(list)

    def with_plan_capture(method: Callable, get_df: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            # Unlike a thread-local variable, this property propagates to the job's child threads.
            if job_id := sc.getLocalProperty("test.job"):
                plans[job_id].append(get_physical_plan(get_df(instance).select("*")))
            return method(instance, *args, **kwargs)

        return wrapper

    def run_job(job: Callable, *args) -> tuple[DataFrame, list[str]]:
        sc.setLocalProperty("test.job", job_id := uuid4().hex)
        try:
            result = job(*args)
        finally:
            sc.setLocalProperty("test.job", None)
        return result, [*plans.pop(job_id, []), get_physical_plan(result)]

    df_class = type(spark.range(0))
    writer_class = DataFrameWriter
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_capture(df_class.checkpoint, lambda df: df),
        )
        patch.setattr(
            writer_class,
            "parquet",
            with_plan_capture(writer_class.parquet, lambda writer: writer._df),
        )
        yield run_job


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after every `checkpoint()` and `first()` call.

    Each simulated loss drops all shuffle outputs and cached blocks.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    intercepted_calls = []
    df_class = type(spark.range(0))

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            intercepted_calls.append(method)
            return result

        return wrapper

    for name in ("checkpoint", "first"):
        monkeypatch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))
    return intercepted_calls
