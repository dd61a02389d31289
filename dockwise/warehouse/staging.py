"""Stage a wide batch as temporary Parquet files for loads that make several passes over it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from dockwise.runtime import new_scratch_dir, checkpoint_to_parquet
from dockwise.warehouse.files import Folder


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame in a new scratch directory that is deleted on exit.

    Caching stores strings and nested values uncompressed, and every pass loads entire blocks. With
    Parquet, each task reads one split and only the columns it needs.
    """
    spark = frame.sparkSession
    with Folder.temporary(spark, new_scratch_dir(spark, "batch")) as folder:
        yield checkpoint_to_parquet(frame, folder.path)
