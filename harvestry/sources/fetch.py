"""Bulk fetching of pages and attachments, rate-limited per host.

URLs are grouped by host (optionally split into a few slots per host), each
group is fetched by one task one URL after another, with a minimum interval
between requests, failed connections included, so the host's overall request
rate stays bounded; different hosts and slots are fetched in parallel. The
transport is pluggable: the default speaks HTTP(S) with certificate checks and
timeouts; tests use an in-process one. Results are rows, failures included,
never exceptions. A task holds one body at a time; a body is one binary cell,
so it may have up to 2 GiB. ``sinks.download_files`` takes bodies of any size.

Fetching has side effects, so callers should write the result once (e.g. to the
fetch log) and read it back rather than recompute it; a retried task may
repeat requests, which is harmless for GET.
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit, urlunsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("declared_bytes", T.LongType()),
    T.StructField("received_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def sendable(url: str) -> str:
    """``url`` as HTTP sends it: spaces and letters beyond ASCII percent-encoded, escapes and
    delimiters kept as written, a host name with such letters in its ASCII form."""
    parts = urlsplit(url.strip())
    host = parts.netloc if parts.netloc.isascii() else parts.netloc.encode("idna").decode()
    path, query = (quote(part, safe="%/:=&?+!$,;'()*@[]~|") for part in (parts.path, parts.query))
    return urlunsplit((parts.scheme, host, path, query, ""))


@dataclass
class Response:
    status_code: int | None = None
    final_url: str | None = None
    declared_bytes: int | None = None
    body: bytes | None = None
    error: str | None = None
    reached_host: bool = True
    received_bytes: int | None = None


class HttpTransport:
    """GET over HTTP(S) with certificate checks and a timeout. A body shorter than
    its declared length is an error; only an unknown host counts as not reached. ``opener``
    stands in for ``urllib.request.urlopen``."""

    def __init__(self, timeout_s: float = 30.0, chunk: int = 1 << 16, opener: Callable = urllib.request.urlopen):
        self.timeout_s = timeout_s
        self.chunk = chunk
        self.opener = opener

    def __call__(self, url: str) -> Response:
        *blocks, response = self.stream(url)
        if response.status_code is not None:
            response.body = b"".join(blocks)
        return response

    def stream(self, url: str) -> Iterator[bytes | Response]:
        """The blocks of the body as they arrive, then the response without a body."""
        try:
            with self.opener(sendable(url), timeout=self.timeout_s) as resp:
                declared = resp.headers.get("Content-Length")
                declared = int(declared) if declared and declared.isdigit() else None
                size, error = 0, None
                try:
                    while block := resp.read(self.chunk):
                        size += len(block)
                        yield block
                except OSError as exc:
                    error = f"incomplete body: {exc}"
                if error is None and declared is not None and size < declared:
                    error = "incomplete body"
                yield Response(resp.status, resp.geturl(), declared, error=error, received_bytes=size)
        except urllib.error.HTTPError as exc:
            yield Response(exc.code, exc.geturl(), received_bytes=0)
        except urllib.error.URLError as exc:
            yield Response(error=str(exc.reason), reached_host=not isinstance(exc.reason, socket.gaierror))
        except OSError as exc:
            yield Response(error=str(exc))


def _fetch_partition(answer: Callable, min_interval_s: float):
    def run(batches):
        last_request = {}
        for pdf in batches:
            for url, host, *more in pdf.itertuples(index=False):
                wait = last_request.get(host, 0.0) + min_interval_s - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                started = pd.Timestamp.now()
                try:
                    resp = answer(url, *more)
                except Exception as exc:  # a transport bug must not stop the other URLs
                    resp = Response(error=f"{type(exc).__name__}: {exc}")
                if resp.reached_host:
                    last_request[host] = time.monotonic()
                body = resp.body
                received = resp.received_bytes if body is None else len(body)
                row = (url, resp.final_url, started, resp.status_code, resp.declared_bytes, received, body, resp.error)
                yield pd.DataFrame([row], columns=FETCH_SCHEMA.names)

    return run


def fetch_each(urls: DataFrame, answer: Callable, min_interval_s: float, slots_per_host: int) -> DataFrame:
    """One row of ``FETCH_SCHEMA`` per row of ``urls``, from what ``answer`` returns for its url
    and its further columns. Hosts are spread and spaced as in ``fetch_urls``."""
    from harvestry.session import ship_package

    ship_package(urls.sparkSession)
    slots = max(1, int(slots_per_host))
    host = F.lower(F.split(F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), "/").getItem(0))
    slot = F.concat(host, F.lit("#"), F.pmod(F.xxhash64("url"), F.lit(slots)).cast("string"))
    parts = max(1, int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = (
        urls.withColumn("_slot", slot)
        .repartition(parts, "_slot")
        .sortWithinPartitions("_slot", "url")
        .select("url", "_slot", *(c for c in urls.columns if c != "url"))
    )
    return spread.mapInPandas(_fetch_partition(answer, min_interval_s * slots), FETCH_SCHEMA)


def fetch_urls(urls: DataFrame, transport=None, min_interval_s: float = 1.0, slots_per_host: int = 1) -> DataFrame:
    """Fetch every distinct URL of ``urls`` (column ``url``) once.

    Each host's URLs are split by a hash of the URL into ``slots_per_host``
    slots; a slot is fetched by one task, with ``min_interval_s *
    slots_per_host`` between its requests, so a host still gets at most one
    request per ``min_interval_s`` on average while a large host's URLs are
    spread over several tasks.
    """
    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    return fetch_each(distinct, transport or HttpTransport(), min_interval_s, slots_per_host)


def complete_bodies(fetched: DataFrame) -> DataFrame:
    """Fetches whose whole body arrived: 200, no error, and as long as declared."""
    received = F.col("received_bytes")
    return fetched.filter(
        (F.col("status_code") == 200)
        & F.col("error").isNull()
        & F.col("content").isNotNull()
        & (F.col("declared_bytes").isNull() | (received == F.col("declared_bytes")))
    )
