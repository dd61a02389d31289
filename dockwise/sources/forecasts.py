"""Parse forecast documents: four parallel arrays under `hourly`, with one element per hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    greatest,
    least,
    lit,
    when,
)

from dockwise.functions import variants
from dockwise.functions.columns import alias_columns, any_null
from dockwise.schemas import RAW_RECORD_COLUMN
from dockwise.sources.documents import explode_items, when_unparsed, with_parsed_body

# Array names in the feed. Values are degrees Celsius, millimetres and weather codes, by local time.
MEASURE_ARRAYS = ("temperature_2m", "precipitation", "weather_code")
_ARRAYS = ("time", *MEASURE_ARRAYS)


def filter_by_cities(documents: DataFrame, cities: DataFrame) -> DataFrame:
    """Drop documents for unlisted cities. Null cities are kept so validation can reject them."""
    listed_cities = cities.select("city", lit(True).alias("_listed"))
    joined = documents.join(listed_cities, "city", "left")
    return joined.where("_listed OR city IS NULL").select(*documents.columns)


def parse_forecasts(documents: DataFrame) -> DataFrame:
    """Add each document's schema validation `verdict`, number of `entries` and raw `hours`.

    `hours` is null unless `verdict` is 'ok', as arrays of unequal length cannot be zipped safely.
    """
    arrays = [col(f"body.hourly.{name}") for name in _ARRAYS]
    sizes = [array_size(array) for array in arrays]
    has_missing_array = any_null(arrays)
    validation_status = (
        when_unparsed()
        .when(has_missing_array, "missing_key")
        .when(least(*sizes) != greatest(*sizes), "uneven")
        .when(sizes[0] == 0, "empty")
        .otherwise("ok")
    )
    fields = ", ".join(f"{name}: array<variant>" for name in _ARRAYS)
    return (
        with_parsed_body(documents, f"hourly: struct<{fields}>")
        .withColumns(
            {
                "verdict": validation_status,
                "entries": when(~has_missing_array, sizes[0]),
            }
        )
        .withColumn("hours", when(col("verdict") == "ok", arrays_zip(*arrays)))
        .drop("body")
    )


def flatten_hour(entry: Column) -> dict[str, Column]:
    """Flatten one raw hourly entry. The time stays a string; values of the wrong type are null."""
    time, temperature, precipitation, code = (entry[name] for name in _ARRAYS)
    return {
        "observed_at": variants.text(time),
        "temperature_c": variants.number(temperature),
        "precipitation_mm": variants.number(precipitation),
        "weather_code": variants.as_int(code),
    }


def forecast_records(documents: DataFrame) -> DataFrame:
    """Explode each document into one flat record per array position.

    A malformed document produces a single row with `reason` and `RAW_RECORD_COLUMN` set.
    """
    hours = explode_items(parse_forecasts(documents), "hours")
    return hours.select(
        "landing_id",
        "position",
        "city",
        *alias_columns(flatten_hour(col("item"))),
        "extracted_at",
        "reason",
        RAW_RECORD_COLUMN,
    )
