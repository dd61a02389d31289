"""Explicit schemas for all job inputs. Schema inference is never used."""

Schema = dict[str, str]

# Preserves the raw record during parsing, in case the row is rejected.
RAW_RECORD_COLUMN = "as_received"

# Fetch configuration: the cities to get forecasts for and the station feeds to poll.
CITIES = {"city": "string", "latitude": "double", "longitude": "double"}
FEED_LIST = {"source": "string", "network": "string", "city": "string", "url": "string"}

# Landed documents: a response body plus envelope columns recording where and when it was fetched.
# `landing_id` is the arrival order.
WEATHER_FEEDS = {
    "landing_id": "bigint",
    "city": "string",
    "extracted_at": "timestamp",
    "payload": "string",
}
STATION_FEEDS = {
    "landing_id": "bigint",
    "source": "string",
    "network": "string",
    "city": "string",
    "extracted_at": "timestamp",
    "payload": "string",
}

# Flat records before type coercion. `ingest_seq` is the position in the input.
WEATHER_RECORDS = {
    "ingest_seq": "bigint",
    "city": "string",
    "observed_at": "string",
    "temperature_c": "double",
    "precipitation_mm": "double",
    "weather_code": "int",
    "extracted_at": "string",
}
STATION_RECORDS = {
    "ingest_seq": "bigint",
    "network": "string",
    "city": "string",
    "station_id": "string",
    "station_name": "string",
    "latitude": "double",
    "longitude": "double",
    "capacity": "string",
    "available_bikes": "string",
    "available_ebikes": "string",
    "available_docks": "string",
    "is_renting": "boolean",
    "is_returning": "boolean",
    "source_updated_at": "string",
    "snapshot_at": "string",
}

# Base columns of the stored tables. The warehouse adds derived columns.
STATIONS = {
    "station_id": "string",
    "network": "string",
    "city": "string",
    "station_name": "string",
    "latitude": "double",
    "longitude": "double",
    "capacity": "int",
    "updated_at": "timestamp",
}
STATION_STATUS = {
    "station_id": "string",
    "network": "string",
    "snapshot_at": "timestamp",
    "source_updated_at": "timestamp",
    "capacity": "int",
    "available_bikes": "int",
    "available_ebikes": "int",
    "available_docks": "int",
    "is_renting": "boolean",
    "is_returning": "boolean",
}
WEATHER_HOURS = {
    "city": "string",
    "observed_at": "timestamp_ntz",
    "temperature_c": "double",
    "precipitation_mm": "double",
    "weather_code": "int",
    "extracted_at": "timestamp",
}
PAYLOAD_ARCHIVE = {
    "source": "string",
    "extracted_at": "timestamp",
    "network": "string",
    "city": "string",
    "payload": "string",
}

BY_NAME: dict[str, Schema] = {
    "cities": CITIES,
    "weather_feeds": WEATHER_FEEDS,
    "station_feeds": STATION_FEEDS,
    "weather_records": WEATHER_RECORDS,
    "station_records": STATION_RECORDS,
    "stations": STATIONS,
    "station_status": STATION_STATUS,
    "weather_hours": WEATHER_HOURS,
    "payload_archive": PAYLOAD_ARCHIVE,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
