"""HTTP requests to remote feeds, sent from the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from articleflow.operators.polling import timeout_ms

# Takes a request row with at least ``url`` and ``timeout_ms``; returns the status and the body.
Transport = Callable[[dict], tuple[int, str | None]]

_RESPONSE_SCHEMA = "http_status INT, elapsed_ms INT, body STRING, error STRING"


def http_host(url: str | None) -> str:
    """Return the hostname of an HTTP or HTTPS URL. Raise ``ValueError`` for anything else."""
    parsed_url = urlsplit(url or "")
    if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
        raise ValueError(f"Not an HTTP address: {url}")
    return parsed_url.hostname


@dataclass(frozen=True)
class HttpGet:
    """The default transport. ``headers`` are keyed by host, sent only to that host and never forwarded on redirects."""

    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)

    def __call__(self, request: dict) -> tuple[int, str]:
        headers = self.headers.get(http_host(request["url"]), {})
        http_request = urllib.request.Request(request["url"])
        for name, value in headers.items():
            http_request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(
                http_request, timeout=request["timeout_ms"] / 1000
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )


def _send_request(transport: Transport, request: dict) -> dict:
    start_time = time.monotonic()
    try:
        status, body = transport(request)
    except Exception as exc:
        return {"error": f"{type(exc).__name__}: {exc}"}
    return {
        "http_status": status,
        "elapsed_ms": round((time.monotonic() - start_time) * 1000),
        "body": body,
    }


def fetch_feeds(
    requests: DataFrame, transport: Transport | None = None, max_connections: int = 8
) -> DataFrame:
    """Send one request per row of ``(feed_kind, url, ...)``, up to ``max_connections`` concurrently per task.

    Adds ``http_status``, ``elapsed_ms`` and ``body``, or ``error`` if no response was received. Re-evaluating
    the result resends the requests, so materialize it before use.
    """
    transport = transport or HttpGet()

    @arrow_udf(_RESPONSE_SCHEMA)
    def send_requests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        response_type = pa.struct(
            [
                ("http_status", pa.int32()),
                ("elapsed_ms", pa.int32()),
                ("body", pa.string()),
                ("error", pa.string()),
            ]
        )
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                yield pa.array(
                    list(
                        pool.map(
                            lambda request: _send_request(transport, request),
                            batch.to_pylist(),
                        )
                    ),
                    response_type,
                )

    request = struct("*", timeout_ms(col("feed_kind")).alias("timeout_ms"))
    responses = requests.select(
        "*", send_requests.asNondeterministic()(request).alias("response")
    )
    return responses.select(*requests.columns, "response.*")
