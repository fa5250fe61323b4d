"""Read HTTP feeds as a DataFrame of responses: ``url``, ``http_status`` and ``body``."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.sources.json_files import json_source
from tripmill.sources.source import STRICT_TRIP_OPTIONS, ReadOptions, Source
from tripmill.sources.tables import SCHEMAS

TIMEOUT_SECONDS = 30
CALLS_PER_TASK = 16

HttpResponse = tuple[int | None, str | None]
HttpGetter = Callable[[str], HttpResponse]


def http_get(url: str) -> HttpResponse:
    """Return the status and body of a GET request, or ``(None, None)`` if there is no response.

    URLs come from input data, so non-HTTP(S) schemes are skipped: they could read executor files.
    """
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


def fetch_responses(urls: DataFrame, http_getter: HttpGetter = http_get) -> DataFrame:
    """Fetch each distinct ``url`` on the executors.

    Every action on the result repeats the requests, so write or checkpoint it once.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for batch in batches:
                for start in range(0, len(batch), CALLS_PER_TASK):
                    url_chunk = batch["url"].slice(start, CALLS_PER_TASK)
                    statuses, bodies = zip(
                        *pool.map(http_getter, url_chunk.to_pylist()), strict=True
                    )
                    yield pa.record_batch(
                        {
                            "url": url_chunk,
                            "http_status": pa.array(statuses, pa.int32()),
                            "body": pa.array(bodies, pa.string()),
                        }
                    )

    # URLs are small but slow to fetch, so partition by row count rather than data size.
    n_partitions = urls.sparkSession.sparkContext.defaultParallelism
    partitioned_urls = urls.select("url").distinct().repartition(n_partitions)
    return partitioned_urls.mapInArrow(fetch_partition, SCHEMAS["api_responses"])


def feed_source(
    replies: DataFrame,
    wanted: DataFrame | None = None,
    reading: ReadOptions = STRICT_TRIP_OPTIONS,
) -> Source:
    """Parse HTTP 200 responses as JSON files and mark all others as ``http_error``."""
    bodies = replies.selectExpr(
        "url AS file_path",
        "body",
        "if(http_status = 200, NULL, 'http_error') AS failure",
    )
    return json_source(bodies, wanted, reading, "api")
