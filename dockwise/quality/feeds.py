"""Diagnostics on landed and archived documents, for debugging upstream feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    isnull,
    lit,
    map_entries,
    min_by,
    sha2,
    split,
    transform,
    when,
)

from dockwise.functions import clock, parsing, variants
from dockwise.functions.columns import clip_lower
from dockwise.operators.narrowing import prefilter_by_keys
from dockwise.operators.sequences import with_preceding_aggregates
from dockwise.quality.acceptance import validate_forecasts
from dockwise.sources.documents import deduplicate_landings, with_parsed_body
from dockwise.sources.forecasts import filter_by_cities, parse_forecasts
from dockwise.sources.polls import flatten_station, parse_polls
from dockwise.transforms.stations import READING_KEY

# Landing ids are unique, so this also caps the number of documents per block.
_LANDINGS_PER_BLOCK = 1_000_000

_RECONCILED_COUNTS = ("available_bikes", "available_ebikes", "available_docks")


def validate_payload_structure(forecasts: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the structural validation result for every forecast and poll document."""
    columns = ("landing_id", "verdict", "entries")
    weather = parse_forecasts(forecasts).select(lit("weather").alias("feed"), *columns)
    stations = parse_polls(polls).select(lit("station").alias("feed"), *columns)
    return weather.union(stations).distinct()


def forecast_coverage(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return landed and rejected forecast counts and the time range covered per listed city."""
    accepted_times = when(isnull("reason"), col("hours.observed_at"))
    bounds = (
        array_min(accepted_times).alias("first"),
        array_max(accepted_times).alias("last"),
    )
    city_stats = (
        validate_forecasts(filter_by_cities(forecasts, cities))
        .select("landing_id", "city", "reason", *bounds)
        .distinct()
        .groupBy("city")
        .agg(
            count("*").alias("documents"),
            count("reason").alias("rejected"),
            F.min("first").alias("first_hour"),
            F.max("last").alias("last_hour"),
        )
    )
    return cities.select("city").join(city_stats, "city", "left").fillna(0)


def detect_schema_drift(polls: DataFrame) -> DataFrame:
    """Return each source's entry fields and JSON types, with when each was first and last seen."""
    entry = col("entry")
    extra = entry["extra"].try_cast("map<string, variant>")
    typed_keys = array_union(_typed_keys(entry, ""), _typed_keys(extra, "extra."))
    envelope_columns = ("source", "landing_id", "extracted_at")
    per_document = (
        with_parsed_body(
            deduplicate_landings(polls),
            "network: struct<stations: array<map<string, variant>>>",
        )
        .select(*envelope_columns, explode("body.network.stations").alias("entry"))
        .select(*envelope_columns, explode(typed_keys).alias("typed_key"))
        .groupBy(*envelope_columns, "typed_key")
        .count()
    )
    parts = split("typed_key", " ", 2)
    return per_document.groupBy(
        "source", parts[1].alias("field"), parts[0].alias("json_type")
    ).agg(
        F.sum("count").alias("entries"),
        count("*").alias("documents"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )


def _typed_keys(json_object: Column, prefix: str) -> Column:
    """Encode an object's keys as "<type> <prefix><key>", as string arrays are fastest to union."""

    def format_key(item: Column) -> Column:
        return concat(variants.json_type(item["value"]), lit(f" {prefix}"), item["key"])

    return coalesce(transform(map_entries(json_object), format_key), array())


def landing_delays(documents: DataFrame, feed: str, origin_col: str) -> DataFrame:
    """Count redelivered, changed and late-arriving documents per origin.

    Payloads are compared by SHA-256 digest, so their text is never shuffled.
    """
    digest = sha2("payload", 256).alias("digest")
    digests = documents.select(
        "landing_id", "extracted_at", col(origin_col).alias("origin"), digest
    )
    landings = with_preceding_aggregates(
        digests.distinct(),
        ["origin"],
        order=["landing_id"],
        block=floor(col("landing_id") / _LANDINGS_PER_BLOCK),
        maxima={"newest_before": "extracted_at"},
    )
    lag = clock.minutes_between("extracted_at", "newest_before")
    per_digest = landings.groupBy("origin", "extracted_at", "digest").agg(
        count("*").alias("copies"),
        F.min("landing_id").alias("first_id"),
        count_if(lag > 0).alias("late"),
        F.max(lag).alias("lag"),
    )
    per_fetch = per_digest.groupBy("origin", "extracted_at").agg(
        F.sum("copies").alias("documents"),
        (F.sum("copies") - min_by("copies", "first_id")).alias("changed"),
        F.sum("late").alias("late"),
        F.max("lag").alias("lag"),
    )
    return per_fetch.groupBy(lit(feed).alias("feed"), "origin").agg(
        F.sum("documents").alias("documents"),
        (F.sum("documents") - count("*")).alias("redelivered"),
        F.sum("changed").alias("changed"),
        F.sum("late").alias("late"),
        clip_lower(F.max("lag"), 0).alias("max_lag_minutes"),
    )


def reconcile_archive(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Count each archived poll's entries that are missing or mismatched in the stored history."""
    record = flatten_station(col("entry"))
    archived_counts = array(
        *(parsing.count(record[name]) for name in _RECONCILED_COUNTS)
    )
    entries = (
        parse_polls(archive)
        .withColumn("entry", explode_outer("stations"))
        .select(
            "source",
            record["station_id"].alias("station_id"),
            col("extracted_at").alias("snapshot_at"),
            archived_counts.alias("archived"),
        )
    )
    archived_polls = archive.select(col("extracted_at").alias("snapshot_at"))
    candidates = prefilter_by_keys(readings, archived_polls)
    stored = candidates.select(*READING_KEY, array(*_RECONCILED_COUNTS).alias("stored"))

    entry_count = count("station_id")
    matched_count = count("stored")
    diff_count = count_if(col("stored") != col("archived"))
    status = (
        when(entry_count == 0, "unreadable")
        .when(matched_count == 0, "not_loaded")
        .when(matched_count < entry_count, "partial")
        .when(diff_count > 0, "differs")
        .otherwise("ok")
    )
    return (
        entries.join(stored, list(READING_KEY), "left")
        .groupBy("source", col("snapshot_at").alias("extracted_at"))
        .agg(
            entry_count.alias("entries"),
            (entry_count - matched_count).alias("missing_rows"),
            diff_count.alias("differing_rows"),
            status.alias("status"),
        )
    )
