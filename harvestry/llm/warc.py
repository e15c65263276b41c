"""Write captured pages as WARC archives and read archives back as captures.

Each page becomes one transaction: the response (or a revisit record, if an earlier page
has the same payload), the request, and a metadata record. Request and metadata name the
response in their WARC-Concurrent-To header. Reading splits archives into records by their
declared lengths and joins the three by these identifiers into one nested row per capture.

Archives are written by Spark's text writer, whose separator is the blank lines that end a
WARC record: so they go to any file system Spark can reach, and a failed task leaves nothing
behind. They are read by Spark's binary reader, or as a stream if they are large, plain or
compressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.tables import maybe_broadcast, written
from harvestry.sinks import file_system

#: Bytes of pages in one archive file; only a single page may be larger.
FILE_BYTES = 128 << 20
#: Pages up to each of these sizes share files, so that their number bounds a file's bytes.
PAGE_SIZES = (64 << 10, 1 << 20, 16 << 20)
#: Larger archives are read as a stream instead of whole.
WHOLE_BYTES = 256 << 20
#: Bytes of payloads that a worker passes on at once.
PASSED_BYTES = 16 << 20
BREAK = "\r\n"
RECORD = "record_id string, kind string, concurrent_to array<string>, refers_to string, target string, digest string, payload_bytes long, payload string"


def base32_sha1(payload: str | Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, name: Column, content_type: str, block: Column, *more: Column) -> Column:
    """A record; headers that are null are left out."""
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)),
        F.concat(F.lit("WARC-Record-ID: "), name),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        *more,
    ]
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), block)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one transaction per page (page_id, url, html) into archives below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest
    page_id is stored and the others revisit it. A null html is an empty payload. Page ids
    must be unique; other columns are ignored. Pages of similar size share archive files, none
    of which has more than ``FILE_BYTES`` of several pages.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    weight = F.octet_length("payload") + 2 * F.coalesce(F.octet_length("url"), F.lit(0))
    size = F.coalesce(*(F.when(weight <= most, i) for i, most in enumerate(PAGE_SIZES)), F.lit(len(PAGE_SIZES)))
    digests = written(
        pages.select("page_id", base32_sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"), size.alias("size")), "digests"
    )
    first = digests.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = digests.join(first.filter("n > 1"), "digest").filter(F.col("page_id") != F.col("first"))
    revisits = written(shared.select("page_id", "first"), "revisits")

    def name(page: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(f":{kind}>"))

    # Characters that would end a header line are escaped.
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BREAK * 2),
    )
    seen = F.col("first").isNotNull()
    about = [
        _header("WARC-Target-URI", target),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1("payload"))),
        _header("WARC-Refers-To", name("first", "response")),
        F.when(seen, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
    ]
    response = _record(
        F.when(seen, "revisit").otherwise("response"),
        name("page_id", "response"),
        "application/http; msgtype=response",
        F.concat(http, F.when(seen, "").otherwise(F.col("payload"))),
        *about,
    )
    with_it = _header("WARC-Concurrent-To", name("page_id", "response"))
    asked = F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{BREAK * 2}"))
    request = _record("request", name("page_id", "request"), "application/http; msgtype=request", asked, with_it)
    fields = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(BREAK))
    metadata = _record("metadata", name("page_id", "metadata"), "application/warc-fields", fields, with_it)
    revisits = maybe_broadcast(revisits)
    # Without pages there is still an archive, an empty one.
    for i in sorted({0} | {r.size for r in digests.select("size").distinct().collect()}):
        rows = pages.filter(size == i).join(revisits, "page_id", "left")
        rows = rows.select(F.concat_ws(BREAK * 2, response, request, metadata).alias("value"))
        most = FILE_BYTES // PAGE_SIZES[i] if i < len(PAGE_SIZES) else 1
        rows.write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", most).text(f"{path}/pages-{i}")


def split_records(archive: IO[bytes]) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (values by name in lower case) and block of each record, by its declared length.
    A record that the archive's end cuts off is left out."""
    try:
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers: dict[str, list[str]] = {}
            while line := archive.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers.setdefault(name.strip().lower(), []).append(value.strip())
            length = int(headers.get("content-length", ["0"])[0])
            block = archive.read(length)
            if len(block) == length:
                yield headers, block
    except EOFError:  # a compressed archive without its end
        return


def _row(headers: dict[str, list[str]], block: bytes, with_payload: bool) -> tuple:
    def header(name: str) -> str | None:
        return headers.get(name, [None])[0]

    kind = header("warc-type")
    size, digest, payload = None, (header("warc-payload-digest") or "").removeprefix("sha1:") or None, block
    if "application/http" in (header("content-type") or ""):
        head, _, payload = block.partition(b"\r\n\r\n")
        # A revisit keeps the HTTP headers of the payload that it leaves out.
        declared = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(declared[0]) if kind == "revisit" and declared else len(payload)
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    text = payload.decode("utf-8", "replace") if with_payload or kind == "metadata" else None
    return (
        header("warc-record-id"), kind, headers.get("warc-concurrent-to", []), header("warc-refers-to"),
        header("warc-target-uri"), digest, size, text,
    )


def _parsed(with_payload: bool):
    names = [x.split()[0] for x in RECORD.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    def opened(path: str | None, content: bytes | None) -> IO[bytes]:
        if content is None:
            files, place = file_system(path)
            stream = io.BufferedReader(files.open_input_stream(place, compression=None), 1 << 20)
        else:
            stream = io.BufferedReader(io.BytesIO(content))
        return gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in frames:
            for path, content in zip(files["path"], files["content"]):
                rows, held = [], 0
                with opened(path, content) as archive:
                    for headers, block in split_records(archive):
                        rows.append(_row(headers, block, with_payload))
                        held += len(rows[-1][-1] or "") + 1_000
                        if held > PASSED_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = True, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """All records of the archives below ``path``, compressed with gzip or not; digests of
    responses are computed anew. Archives of more than ``whole_bytes`` are never held whole."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    whole = files.filter(F.col("length") <= whole_bytes).select(F.lit(None).cast("string").alias("path"), "content")
    large = files.filter(F.col("length") > whole_bytes).select("path", F.lit(None).cast("binary").alias("content"))
    return whole.unionByName(large).mapInPandas(_parsed(with_payload), RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row (record_id, response, request, metadata) per response or revisit record, each
    part a struct of the record's fields; a missing request or metadata record is null.

    Either record of a pair may name the other in its WARC-Concurrent-To headers. Of several
    candidates for a part, that with the smallest record id counts. ``records`` are read
    several times, so those of many archives are best written to a table first.
    """
    fields = [c for c in records.columns if c != "concurrent_to"]
    answers = records.filter(F.col("kind").isin("response", "revisit"))
    named = answers.select(F.col("record_id").alias("owner"), F.explode("concurrent_to").alias("record_id")).distinct()

    def part(kind: str) -> DataFrame:
        own = records.filter(F.col("kind") == kind)
        links = own.select(F.explode("concurrent_to").alias("owner"), F.struct(*fields).alias("part"))
        links = links.unionByName(own.join(named, "record_id").select("owner", F.struct(*fields).alias("part")))
        return links.groupBy(F.col("owner").alias("record_id")).agg(F.min("part").alias(kind))

    main = answers.select("record_id", F.struct(*fields).alias("response"))
    return main.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every page in
    archives that ``write_archives`` wrote."""
    captures = assemble_captures(written(read_records(spark, path, with_payload=False), "records"))
    return captures.select(
        F.regexp_extract("metadata.payload", r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.regexp_extract("response.refers_to", r"page:(-?\d+):", 1).try_cast("long").alias("refers_to"),
    )
