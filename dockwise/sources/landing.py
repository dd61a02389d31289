"""Read and write landing folders: JSON Lines files with one document envelope per line."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.streaming import DataStreamReader

from dockwise.errors import EmptyInputError
from dockwise.functions.variants import JSON_TIME_FORMAT
from dockwise.schemas import Schema, to_ddl

_CORRUPT_RECORD_COLUMN = "_damaged_line"

# A payload is one JSON string, which the reader would otherwise limit to 20 million characters.
_UNLIMITED_LENGTH = 2**31 - 1

# Gzip files are not splittable (one task reads each), so cap their size regardless of batch size.
_DOCUMENTS_PER_FILE = 5000


def read_landing(spark: SparkSession, folder: str, envelope: Schema) -> DataFrame:
    """Read all landed documents. A corrupt line is kept in `payload`, with other columns null."""
    return _load(spark.read, folder, envelope)


def read_landing_stream(
    spark: SparkSession, folder: str, envelope: Schema, max_files: int | None = None
) -> DataFrame:
    """Stream documents from new files, reading at most `max_files` files per micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _load(reader, folder, envelope)


def write_landing(documents: DataFrame, folder: str) -> None:
    """Append documents to a landing folder as gzipped JSON Lines, e.g. for a backfill."""
    writer = documents.write.option("maxRecordsPerFile", _DOCUMENTS_PER_FILE)
    writer.json(
        folder, mode="append", compression="gzip", timestampFormat=JSON_TIME_FORMAT
    )


def _load(
    reader: DataFrameReader | DataStreamReader, folder: str, envelope: Schema
) -> DataFrame:
    reader = reader.schema(
        to_ddl({**envelope, _CORRUPT_RECORD_COLUMN: "string"})
    ).options(
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        maxStringLen=_UNLIMITED_LENGTH,
        recursiveFileLookup=True,
        timeZone="UTC",
    )
    try:
        records = reader.json(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise EmptyInputError(f"documents for {folder}") from error
    is_valid = isnull(_CORRUPT_RECORD_COLUMN)
    envelope_columns = {name: when(is_valid, col(name)) for name in envelope}
    envelope_columns["payload"] = coalesce(_CORRUPT_RECORD_COLUMN, "payload")
    return records.withColumns(envelope_columns).drop(_CORRUPT_RECORD_COLUMN)
