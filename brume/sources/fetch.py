"""Fetch one response document per request, spread over executors.

Requests are a DataFrame (see ``brume.schemas.REQUEST``); the fetch runs in
``mapInPandas``, and the number of partitions caps how many requests hit the
service at once.  A request is asked again while the service is busy, silent or
sends a document that breaks off.  Every request yields one row: the response
text with its status, or the error.  One bad city never aborts a run; the caller
decides what to do with failures.

A ``transport`` sends one request: a picklable callable that takes the URL and
the request's row, with any further columns, and returns status and text.

Workers must be able to import this package: install it there, or pass it as a
zip file with ``--py-files``.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.schemas import FEEDS

RESPONSE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)

Transport = Callable[[str, dict], tuple[int, str]]


class HttpTransport:
    """GET over connections that stay open, one per host in each task; redirects are not followed."""

    def __init__(self, timeout: float = 15.0):
        self.timeout = timeout
        self.connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, url: str, request: dict) -> tuple[int, str]:
        parts = urllib.parse.urlsplit(url)
        kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        host = parts.scheme, parts.netloc
        # A connection that fails is not put back, so the next request opens a new one.
        connection = self.connections.pop(host, None) or kind(parts.netloc, timeout=self.timeout)
        connection.request("GET", f"{parts.path}?{parts.query}")
        response = connection.getresponse()
        text = response.read().decode("utf-8")
        self.connections[host] = connection
        return response.status, text


def _is_document(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def ask(
    transport: Transport, url: str, request: dict, retries: int, backoff: float, repeat_incomplete: bool = True
) -> tuple[int | None, str | None, str | None]:
    """Status, document and error of one request, asked up to ``retries`` more times.

    A refusal (any status but 200, 429 and 5xx) is final, and without ``repeat_incomplete``
    so is a document that breaks off.  The wait before each further attempt grows by
    ``backoff`` seconds.
    """
    status, error = None, None
    for attempt in range(retries + 1):
        time.sleep(backoff * attempt)
        try:
            status, text = transport(url, request)
        except (OSError, http.client.HTTPException, UnicodeError) as e:
            status, error = None, f"{type(e).__name__}: {e}"
            continue
        if status == 200 and _is_document(text):
            return status, text, None
        error = "incomplete document" if status == 200 else f"HTTP {status}"
        if status not in (200, 429) and status < 500 or status == 200 and not repeat_incomplete:
            break
    return status, None, error


def request_url(endpoint: str, row) -> str:
    """The GET URL of one request row."""
    params = {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "start_date": row["start_date"].isoformat(),
        "end_date": row["end_date"].isoformat(),
        "daily": row["daily"],
        "timezone": row["timezone"],
    }
    return f"{endpoint}?{urllib.parse.urlencode(params)}"


def fetch(
    requests: DataFrame,
    *,
    transport: Transport | None = None,
    endpoints: dict[str, str] | None = None,
    parallelism: int | None = None,
    retries: int = 3,
    backoff: float = 1.0,
    repeat_incomplete: bool = True,
) -> DataFrame:
    """One response row per request row (see ``RESPONSE``).

    ``attempts`` counts how often the request was made, with those of earlier sessions if the
    requests have them in a column ``made``.

    ``endpoints`` gives the service's address per feed (default: the public ones).
    ``parallelism`` (default: the session's default parallelism) is the
    number of partitions, i.e. the most requests in flight at once.
    """
    urls = {f.name: f.endpoint for f in FEEDS} | (endpoints or {})
    send = transport or HttpTransport()
    names = [f.name for f in RESPONSE.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                made = [row.get("made", 0)]

                def counted(url: str, request: dict) -> tuple[int, str]:
                    made[0] += 1
                    return send(url, request)

                status, text, error = ask(counted, request_url(urls[row["source"]], row), row, retries, backoff, repeat_incomplete)
                now = dt.datetime.now(dt.timezone.utc)
                out.append((row["source"], row["run_date"], row["city"], now, status, text, error, made[0]))
            answers = pd.DataFrame(out, columns=names)
            yield answers.astype({"status": "Int32", "attempts": "Int32"})

    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(n).mapInPandas(run, RESPONSE)


def landed_lines(responses: DataFrame) -> DataFrame:
    """Successful responses as raw landing lines."""
    return responses.where(F.col("error").isNull() & F.col("payload").isNotNull()).select(
        "source", "run_date", "city", "fetched_at", "payload"
    )


def failures(responses: DataFrame) -> DataFrame:
    """Requests that produced no document, with the reason."""
    return responses.where(F.col("error").isNotNull()).select("source", "run_date", "city", "status", "error")
