"""Run Arrow batch functions in Python workers, and distribute code and files to executors."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import dockwise
from dockwise.llm.frames import with_struct_fields
from dockwise.runtime import new_scratch_dir
from dockwise.schemas import Schema, to_ddl
from dockwise.session import apply_default_settings
from dockwise.warehouse.files import Folder

Columns = Sequence[pa.Array | np.ndarray]

# A worker needs tens of times its batch size in memory, and Spark's default limit is 64 MB.
_SETTINGS: Mapping[str, str] = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)
}

_prepared_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to current and future executors."""
    apply_default_settings(spark, _SETTINGS)
    package_dir = Path(dockwise.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(_write_shared_file(spark, "zip", buffer.getvalue()))
    _prepared_contexts.add(spark.sparkContext)


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute one copy of a file to each executor and return its name for `SparkFiles.get`."""
    uri = _write_shared_file(spark, suffix, content)
    spark.sparkContext.addFile(uri)
    return uri.rpartition("/")[2]


def _write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    folder = Folder(spark, new_scratch_dir(spark, "files"))
    name = f"{uuid.uuid4().hex}.{suffix}"
    folder.create(name, content)
    return folder.uri(name)


def with_batch_results(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Columns],
    schema: Schema,
) -> DataFrame:
    """Apply `batch_fn` to each batch of `input_col` and add or overwrite the output columns.

    Only `input_col` leaves the JVM. `batch_fn` is broadcast along with any model it references,
    which must be bounded in size.
    """
    prepare_workers(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(batch_fn)
    output_cols = list(schema)

    @arrow_udf(to_ddl(schema))
    def process_batch(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(broadcast_fn.value(values), output_cols)

    return with_struct_fields(df, process_batch(input_col), output_cols)


def sum_batches_by_key(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    key_schema: Schema,
    *sum_cols: str,
) -> DataFrame:
    """Sum per-batch aggregates by key. `batch_fn` returns the key columns, then `sum_cols`."""
    prepare_workers(df.sparkSession)
    schema = {**key_schema, **dict.fromkeys(sum_cols, "bigint")}
    partial_sums = df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(batch_fn(batch)), list(schema)) for batch in batches
        ),
        to_ddl(schema),
    )
    return partial_sums.groupBy(*key_schema).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
