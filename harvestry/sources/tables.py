"""Readers for the harvest's input tables, each with a declared schema.

Declaring the schema keeps a scan from sampling files and makes a drifting
upstream file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from harvestry.profiles import WIDE_SLOTS

SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("declared_bytes", T.LongType()),
    T.StructField("received_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

STORED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("stored_at", T.TimestampNTZType()),
])


RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("declared_bytes", T.LongType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def slot_names(block: str, slots: int = WIDE_SLOTS) -> list:
    """Column names of one 30-slot block of the wide sheet: ``x``, ``x_2`` … ``x_30``."""
    return [block] + [f"{block}_{i}" for i in range(2, slots + 1)]


SHEET_BLOCKS = ("href_doc", "ext_doc", "doc_urls", "stat_doc")
SHEET_FIELDS = (
    "dc_identifier", "titulo", "autores", "abstract", "coleccion", "dc_date_issued",
    "url_base", "url_repo", "doi", "metadato",
)

PRIOR_SHEET_SCHEMA = T.StructType(
    [T.StructField("indice", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in SHEET_FIELDS]
    + [T.StructField(name, T.StringType()) for block in SHEET_BLOCKS for name in slot_names(block)]
)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _read(spark: SparkSession, root: str, name: str, schema, fmt: str) -> DataFrame:
    """``{root}/{name}.{fmt}`` (a file or a folder of files) with ``schema``;
    ``fmt`` is any Spark file format, such as parquet or json."""
    return spark.read.schema(schema).format(fmt).load(table_path(root, name, fmt))


def read_snapshots(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, root, "snapshots", SNAPSHOTS_SCHEMA, fmt)


def read_fetch_log(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, root, "fetch_log", FETCH_LOG_SCHEMA, fmt)


def read_stored_files(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, root, "stored_files", STORED_FILES_SCHEMA, fmt)


def read_responses(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, root, "responses", RESPONSES_SCHEMA, fmt)


def read_prior_sheet(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, root, "prior_sheet", PRIOR_SHEET_SCHEMA, fmt)
