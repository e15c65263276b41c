"""Outputs of a harvest: the catalog table, the wide sheet, per-item metadata
files and the attachment store.

Tables are written with Spark writers. Per-item files, whose names come from
the data, are written by the executors that hold their rows, each to a
temporary name first and then renamed, so a reader never sees a half-written
file and a retried task simply rewrites it. Their folder may be a URI of an
object store or distributed file system, or a path that all executors share.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyarrow.fs import FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.session import ship_package
from harvestry.sources.fetch import HttpTransport, Response, complete_bodies, fetch_each
from harvestry.sources.sheet import to_wide

#: Longest file name of common file systems.
MAX_NAME_BYTES = 255
#: Item indexes whose records share a file for reference managers.
RECORDS_PER_FILE = 10_000


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_catalog(new_rows: DataFrame, path: str) -> DataFrame:
    """Insert-only merge of nested catalog rows into the Parquet table at ``path``.

    Rows whose item URL or title the table already holds are skipped, so
    applying the same batch twice adds nothing; existing files are never
    rewritten. Returns the rows that were appended.
    """
    spark = new_rows.sparkSession
    existing = existing_table(spark, path)
    fresh = new_rows
    if existing is not None:
        fresh = fresh.join(existing.select("item_url"), "item_url", "left_anti").join(
            existing.select("title"), "title", "left_anti"
        )
    # Materialise before appending: the anti-joins read the table being written.
    staged = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    fresh.select(*new_rows.columns).write.parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(path)
    return appended


def write_wide_csv(catalog: DataFrame, path: str) -> None:
    """The 131-column sheet as CSV, ordered by index across part files.

    Cells are never trimmed, empty strings stay empty, quotes are doubled and
    lines end with CRLF, as spreadsheet tools expect.
    """
    (
        to_wide(catalog)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_search_index(index: DataFrame, path: str) -> DataFrame:
    """The word index as a Parquet table sorted by term, so that looking a term up reads
    only the row groups whose range has it; a frequent term may fill several files."""
    index.repartitionByRange("term", "item_index").sortWithinPartitions("term", "item_index").write.parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def file_system(root: str) -> tuple[FileSystem, str]:
    """The file system of a URI or path, and the path there."""
    return FileSystem.from_uri(root if "://" in root else os.path.abspath(root.removeprefix("file:")))


def _publish(files: FileSystem, path: str, parts: Iterable[bytes]) -> None:
    folder, name = posixpath.split(path)
    files.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with files.open_output_stream(tmp) as stream:
        for part in parts:
            stream.write(part)
    files.move(tmp, path)


def write_text_files(lines: DataFrame, root: str) -> None:
    """One UTF-8 file ``root/{name}`` per ``name``, its ``line`` values in the order of ``place``.
    Rows of one file meet in one partition, sorted, and go to it one after another."""
    ship_package(lines.sparkSession)

    def write_part(rows):
        files, base = file_system(root)
        for name, own in groupby(rows, key=lambda r: r.name):
            _publish(files, f"{base}/{name}", (r.line.encode() for r in own))

    parts = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lines.select("name", "place", "line").repartition(parts, "name").sortWithinPartitions("name", "place").foreachPartition(write_part)


def write_files(files: DataFrame, root: str) -> None:
    """Each row's ``content`` as the file ``root/{path}``. Files whose name would be longer than
    file systems allow are appended to the table ``long_names`` instead."""
    ship_package(files.sparkSession)
    fits = F.octet_length(F.substring_index("path", "/", -1)) <= MAX_NAME_BYTES
    unnamed = files.filter(~fits)
    if not unnamed.isEmpty():
        unnamed.write.mode("append").parquet(f"{root}/long_names")

    def write_part(rows):
        target, base = file_system(root)
        for r in rows:
            _publish(target, f"{base}/{r.path}", [bytes(r.content)])

    files.filter(fits).select("path", "content").foreachPartition(write_part)


def write_bibliography(records: DataFrame, root: str) -> None:
    """RIS records as ``bibliography/{block}.ris``, in item order within and across files; a
    block has the items of ``RECORDS_PER_FILE`` indexes."""
    block = F.format_string("bibliography/%010d.ris", F.floor(F.col("item_index") / RECORDS_PER_FILE))
    write_text_files(records.select(block.alias("name"), F.col("item_index").alias("place"), F.col("record").alias("line")), root)


def write_metadata_files(export_rows: DataFrame, root: str) -> None:
    """One ``metadato/{storage_key}.csv`` per item, UTF-8, lines in page order.

    ``export_rows`` has storage_key, line_no and line (ending in CRLF); items without rows get
    no file. Lines whose file name would be longer than file systems allow are appended to the
    table ``metadato_long_keys`` instead.
    """
    fits = F.octet_length("storage_key") + len(".csv") <= MAX_NAME_BYTES
    unnamed = export_rows.filter(~fits)
    if not unnamed.isEmpty():
        unnamed.write.mode("append").parquet(f"{root}/metadato_long_keys")
    name = F.concat(F.lit("metadato/"), "storage_key", F.lit(".csv"))
    write_text_files(export_rows.filter(fits).select(name.alias("name"), F.col("line_no").alias("place"), "line"), root)


def store_attachments(fetched: DataFrame, wanted: DataFrame, store: str, as_files_under: str | None = None) -> DataFrame:
    """Put complete downloaded bodies into the attachment store.

    ``wanted`` has url and path (``doc/{storage_key}_doc_{ordinal}``, no
    extension) of attachments not stored yet; one body may serve several paths.
    Only complete bodies are stored. The store is a Parquet table of
    (path, size_bytes, content, stored_at); with ``as_files_under`` each body is
    also published as a loose file. Returns the stored rows.
    """
    spark = fetched.sparkSession
    ok = complete_bodies(fetched).select("url", "content").dropDuplicates(["url"])
    todo = wanted.select("url", "path").dropDuplicates(["path"])
    try:
        # A re-run after a failure skips what an earlier run already stored.
        todo = todo.join(spark.read.parquet(store).select("path"), "path", "left_anti")
    except AnalysisException:
        pass
    staged = f"{store.rstrip('/')}_staging/{uuid.uuid4().hex}"
    todo.join(ok, "url").select(
        "path",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        "content",
        F.localtimestamp().alias("stored_at"),
    ).write.parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(store)
    stored = spark.read.parquet(store).join(wanted.select("path"), "path", "left_semi")
    if as_files_under is not None:
        write_files(stored, as_files_under)
    return stored


def _saver(transport, root: str):
    """Answers a URL by saving its body under each of its paths, if it arrives whole."""

    def save(url: str, paths: Iterable[str]) -> Response:
        files, base = file_system(root)
        files.create_dir(base, recursive=True)
        arriving = f"{base}/.{uuid.uuid4().hex}.tmp"
        try:
            with files.open_output_stream(arriving) as out:
                for piece in transport.stream(url):
                    if isinstance(piece, Response):
                        response = piece
                    else:
                        out.write(piece)
            whole = response.declared_bytes in (None, response.received_bytes)
            if response.status_code == 200 and response.error is None and whole:
                first, *others = paths
                for path in others:
                    with files.open_input_stream(arriving, compression=None) as body:
                        _publish(files, f"{base}/{path}", iter(lambda: body.read(1 << 20), b""))
                files.create_dir(posixpath.dirname(f"{base}/{first}"), recursive=True)
                files.move(arriving, f"{base}/{first}")
        finally:
            if files.get_file_info(arriving).type != FileType.NotFound:
                files.delete_file(arriving)
        return response

    return save


def download_files(
    wanted: DataFrame, root: str, transport: HttpTransport | None = None, min_interval_s: float = 1.0, slots_per_host: int = 1
) -> DataFrame:
    """Download attachments of any size straight into files ``root/{path}``.

    ``wanted`` has url and path; one body may serve several paths. Bodies pass through the
    workers block by block, and a file appears once its body is complete. Returns the attempts
    as rows of the fetcher, without content; write them once, since reading them downloads.
    """
    urls = wanted.filter("url IS NOT NULL").groupBy("url").agg(F.collect_set("path").alias("paths"))
    return fetch_each(urls, _saver(transport or HttpTransport(), root), min_interval_s, slots_per_host)
