"""Helpers for starting streaming queries and backfilling them from stored rows."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dockwise.functions.columns import null_to_zero
from dockwise.schemas import Schema, to_ddl
from dockwise.warehouse.table import Table


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Read new Parquet files as a stream, with at most `max_files` files per batch."""
    reader = spark.readStream.schema(to_ddl(schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that checkpoints under the target table's directory.

    `every` is the trigger interval. If it is None, the query processes available data and stops.
    """
    table.create()
    checkpoint_dir = f"{table.root}/{table.spec.name}/_stream"
    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(every.total_seconds())} seconds"
    ).start()


def is_batch_applied(stored: DataFrame, batch_id: int) -> bool:
    """Check the stored `batch_id` values to detect a batch that Spark replays after a failure."""
    return not stored.where(col("batch_id") >= batch_id).isEmpty()


def backfill(
    df: DataFrame,
    order_col: Column,
    deliver: Callable[[DataFrame], None],
    start_stream: Callable[[], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay stored rows through a stream in consecutive ranges of the integer column `order_col`.

    The stream is restarted for each chunk, as it would be by a scheduler.
    """
    low, high = df.agg(
        null_to_zero(F.min(order_col)), null_to_zero(F.max(order_col))
    ).first()
    step = (high - low) // num_chunks + 1
    for chunk_start in range(low, high + 1, step):
        deliver(
            df.where(order_col.between(chunk_start, min(chunk_start + step - 1, high)))
        )
        start_stream().awaitTermination()
