"""Fetch documents over HTTP. Requests run on the executors to scale with the number of feeds.

No validation happens here. A request that keeps failing is landed with a null payload, and the
load then quarantines and audits it like any other invalid document.
"""

import logging
import time
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException, InvalidURL
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit

from dockwise.config import LOCAL_ZONE
from dockwise.operators.ranking import with_global_row_number
from dockwise.runtime import pickle_module_by_value
from dockwise.schemas import Schema, to_ddl
from dockwise.sources.forecasts import MEASURE_ARRAYS

pickle_module_by_value(__name__)

# Other schemes are opt-in: with `file`, a feed list could ingest an executor's local files.
WEB_SCHEMES = ("http", "https")

# Transient statuses below 500: Request Timeout, Too Early and Too Many Requests.
_RETRYABLE_STATUSES = (408, 425, 429)

_MAX_CONCURRENT_REQUESTS = 16


def build_forecast_requests(
    cities: DataFrame, service_url: str, days: int = 3, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each `city` with the `url` of its hourly forecast in local time."""
    query_params = {
        "hourly": ",".join(MEASURE_ARRAYS),
        "forecast_days": days,
        "timezone": zone,
    }
    base_url = (
        service_url + ("&" if "?" in service_url else "?") + urlencode(query_params)
    )
    location_params = format_string(
        "&latitude=%.6f&longitude=%.6f", "latitude", "longitude"
    )
    return cities.select("city", concat(lit(base_url), location_params).alias("url"))


def fetch(
    requests: DataFrame,
    envelope: Schema,
    timeout_s: float = 20,
    retries: int = 3,
    pause_s: float = 10,
    schemes: Collection[str] = WEB_SCHEMES,
) -> DataFrame:
    """Fetch one document per request. Each request has a `url` and the envelope's metadata columns.

    Every action on the result repeats the requests, so write it to a landing folder and read it
    back. Landing ids start from the current epoch microsecond, so they increase across runs without
    a shared counter. A URL whose scheme is not in `schemes` gets a null payload.
    """
    base_id = time.time_ns() // 1000
    numbered = with_global_row_number(requests, *requests.columns)
    download = partial(_download, timeout_s=timeout_s, retries=retries, pause_s=pause_s)

    def fetch_document(request: dict) -> dict:
        is_allowed = (request["url"] or "").partition(":")[0].lower() in schemes
        payload = download(request["url"]) if is_allowed else None
        return request | {"payload": payload, "extracted_at": datetime.now(UTC)}

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = (request for batch in batches for request in batch.to_dict("records"))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for chunk in batched(pending, _MAX_CONCURRENT_REQUESTS):
                yield pd.DataFrame(
                    list(pool.map(fetch_document, chunk)), columns=list(envelope)
                )

    return (
        numbered.withColumn("landing_id", col("position") + base_id)
        .repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "landing_id"
        )
        .mapInPandas(fetch_partition, to_ddl(envelope))
    )


def _download(url: str, timeout_s: float, retries: int, pause_s: float) -> str | None:
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(pause_s)
        try:
            with urlopen(url, timeout=timeout_s) as response:
                return response.read().decode(errors="replace")
        except (OSError, HTTPException, ValueError) as error:
            logging.getLogger(__name__).warning(
                "Attempt %d failed: %s", attempt + 1, error
            )
            if _is_permanent_error(error):
                break
    return None


def _is_permanent_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code < 500 and error.code not in _RETRYABLE_STATUSES
    return isinstance(error, (InvalidURL, ValueError))
