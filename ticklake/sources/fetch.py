"""Fetching a manifest of URLs on the executors through a pluggable transport.

Spark partitions the manifest, each task fetches its URLs with the transport it
is given, and the payloads land together with one status row per URL in a
Parquet table. Later stages read the landed table, so recomputing them never
downloads again. Pacing and retries stay with the transport and with the retry
manifest built from the status rows.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.fetch import classify

FETCHED_SCHEMA = "url string, requested_at timestamp, http_status int, n_bytes bigint, error string, body binary"


@dataclass(frozen=True)
class Response:
    status: int | None
    body: bytes | None = None
    error: str | None = None


class HttpTransport:
    """Plain HTTP(S) GET; a transport error gives no status and its message."""

    def __init__(self, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def __call__(self, url: str) -> Response:
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return Response(answer.status, answer.read())
        except urllib.error.HTTPError as exc:
            return Response(exc.code, exc.read() if exc.fp else None, str(exc.reason))
        except (urllib.error.URLError, OSError) as exc:
            return Response(None, None, str(exc))


def fetch_urls(manifest: DataFrame, transport, n_tasks: int) -> DataFrame:
    """One row per manifest URL: when it was asked, status, size, error and payload.

    ``transport`` is a picklable callable ``url -> Response`` shipped to every
    task; ``n_tasks`` caps how many fetch at once, which is how request quotas
    are respected.
    """
    import pandas as pd
    from pyspark import cloudpickle

    # Ship the transport's code with the task so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[type(transport).__module__])
    if type(transport).__module__ != __name__:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fetch(batches):
        for pdf in batches:
            for url in pdf["url"]:
                asked = dt.datetime.now(dt.timezone.utc)
                answer = transport(url)
                body = answer.body
                row = (url, asked, answer.status, None if body is None else len(body), answer.error, body)
                # One payload at a time: a batch of them could fill a task's memory.
                yield pd.DataFrame([row], columns=["url", "requested_at", "http_status", "n_bytes", "error", "body"])

    return manifest.select("url").distinct().repartition(n_tasks, "url").mapInPandas(fetch, FETCHED_SCHEMA)


def land_fetches(manifest: DataFrame, transport, landing: str, n_tasks: int) -> DataFrame:
    """Fetch a manifest once, land payloads and status rows, and return the classified status rows."""
    fetch_urls(manifest, transport, n_tasks).write.mode("append").parquet(landing)
    landed = manifest.sparkSession.read.schema(FETCHED_SCHEMA).parquet(landing)
    status = landed.select(
        F.monotonically_increasing_id().alias("attempt_id"), "url", "requested_at", "http_status", "n_bytes", "error")
    return classify(status).select("url", "data_type", "requested_at", "http_status", "outcome", "n_bytes", "error")
