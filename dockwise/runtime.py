"""Runtime helpers for scratch storage, checkpointing, caching, partitioning and concurrency."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from dockwise.errors import DockwiseError

_SMALLEST_FILE, _LARGEST_FILE = 1 << 20, 64 << 20

# Roughly 400,000 readings in Parquet, which one task can sort without spilling.
_SORT_BYTES_PER_TASK = 2 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which outlives any executor.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise DockwiseError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dockwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, without creating it."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage to truncate lineage and survive executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing compressed Parquet to a new directory and reading it back."""
    spark = frame.sparkSession
    path = path or new_scratch_dir(spark, "rows")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint_compacted(frame: DataFrame) -> DataFrame:
    """Like `reliable_checkpoint`, but first coalesce to a file count based on the result size.

    A small result with many partitions would otherwise fill the checkpoint directory with small
    files, each needing its own task in every later stage. The DataFrame is cached temporarily to
    measure its size.
    """
    with cached(frame):
        frame.count()
        size_bytes = int(
            frame.select("*")
            ._jdf.queryExecution()
            .optimizedPlan()
            .stats()
            .sizeInBytes()
        )
        cores = frame.sparkSession.sparkContext.defaultParallelism
        num_files = max(
            size_bytes // _LARGEST_FILE + 1, min(size_bytes // _SMALLEST_FILE, cores)
        )
        return reliable_checkpoint(frame.coalesce(num_files))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with too few partitions, so expensive per-row work uses every core.

    Partitions by a hash of the first column, since round-robin partitioning would sort the rows
    first. If `df` is not a plain scan, pass its source scan as `like`.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(cores, xxhash64(df[0])) if num_partitions < cores / 2 else df


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a key, so later windows, aggregations and joins on it avoid another shuffle.

    The partition count is based on input file size. Adaptive query execution would use the
    compressed shuffle size and coalesce partitions until their sorts spill.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes := input_size_bytes(df):
        return df.repartition(max(cores, size_bytes // _SORT_BYTES_PER_TASK), key)
    return df.repartition(key)


def input_size_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without reading them."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
