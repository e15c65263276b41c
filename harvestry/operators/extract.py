"""The extraction pass: every captured page parsed once, all fields at once.

Pages are parsed in a single ``mapInArrow`` pass right after the scan, so raw
HTML never crosses a shuffle; everything downstream works on the small typed
columns this pass returns. The page's type decides which fields are read.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from harvestry.profiles import DEFAULT_PROFILE, SiteProfile

STR_LIST = T.ArrayType(T.StringType())

METADATA_ROW = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("in_export_table", T.BooleanType()),
    T.StructField("cells", STR_LIST),
    T.StructField("label", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("value_own_text", T.StringType()),
])

# Fields the pass adds to each page row, by page type.
PAGE_FIELDS = T.StructType([
    T.StructField("parse_error", T.StringType()),
    # listing pages
    T.StructField("item_links", STR_LIST),
    T.StructField("next_links", STR_LIST),
    # item pages
    T.StructField("has_title", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("abstract_body", T.StringType()),
    T.StructField("persistent_url", T.StringType()),
    T.StructField("collections", STR_LIST),
    T.StructField("authors_raw", STR_LIST),
    T.StructField("full_record_url", T.StringType()),
    T.StructField("fallback_links", STR_LIST),
    # full-record pages
    T.StructField("has_export_table", T.BooleanType()),
    T.StructField("metadata", T.ArrayType(METADATA_ROW)),
    T.StructField("primary_links", STR_LIST),
])

PASS_THROUGH = ("capture_id", "url", "final_url", "fetched_at", "ingested_at", "page_type")


def _arrow_type(dtype, large: bool):
    if isinstance(dtype, T.StringType):
        return pa.large_string() if large else pa.string()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.ArrayType):
        inner = _arrow_type(dtype.elementType, large)
        return pa.large_list(inner) if large else pa.list_(inner)
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType, large)) for f in dtype.fields])
    raise TypeError(f"unsupported type {dtype}")


def _make_parser(profile: SiteProfile):
    def run(batches):
        from harvestry.functions.page_fields import page_fields

        names = [f.name for f in PAGE_FIELDS.fields]
        seen = set()
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("capture_id")).to_pylist()
            batch = batch.filter(pa.array([not (n in seen or seen.add(n)) for n in ids], pa.bool_()))
            large = pa.types.is_large_string(batch.schema.field("url").type)
            types = [_arrow_type(f.dataType, large) for f in PAGE_FIELDS.fields]
            cols = batch.to_pydict()
            values = {name: [] for name in names}
            for ptype, base, html in zip(cols["page_type"], cols["final_url"], cols["html"]):
                try:
                    fields = page_fields(ptype, base, html, profile)
                    fields["parse_error"] = None
                except Exception as exc:  # a broken page must not stop the others
                    fields = {"parse_error": f"{type(exc).__name__}: {exc}"}
                for name in names:
                    values[name].append(fields.get(name))
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in PASS_THROUGH]
            arrays += [pa.array(values[n], type=t) for n, t in zip(names, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=list(PASS_THROUGH) + names)

    return run


def parse_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, min_partitions: int | None = None) -> DataFrame:
    """Parse every row of ``pages`` (capture columns, ``page_type`` and ``html``).

    Returns the capture columns and ``PAGE_FIELDS``; ``html`` is dropped. Of copies of a
    capture that lie in one partition, only the first is parsed.
    Parsing costs far more CPU per byte than scanning, so when the scan yields
    fewer partitions than ``min_partitions`` (default: the cluster's
    parallelism), pages are first spread by ``capture_id``. Large inputs already
    arrive in many file splits and are parsed where they are read.
    """
    from harvestry.session import ship_package

    spark = pages.sparkSession
    ship_package(spark)
    inputs = pages.select(*PASS_THROUGH, "html")
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if inputs.rdd.getNumPartitions() < wanted:
        inputs = inputs.repartition(wanted, "capture_id")
    in_schema = {f.name: f for f in inputs.schema.fields}
    out_schema = T.StructType([in_schema[n] for n in PASS_THROUGH] + PAGE_FIELDS.fields)
    return inputs.mapInArrow(_make_parser(profile), out_schema)
