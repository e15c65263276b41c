"""The 131-column catalog sheet: reading it back into nested rows, checking it,
and writing nested rows out in its layout.

The sheet joins lists into text and writes missing values as fixed texts; each
attachment block is a list joined with ', ' and split on ',' over 30 slots, so a
comma inside a URL spreads it over two slots. Reading undoes all of that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.profiles import (
    FAILED_PATH,
    FAILED_STATUS,
    LOOKUP_ERROR_PATH,
    MISSING_TEXT,
    NO_METADATA_PATH,
    WIDE_SLOTS,
)
from harvestry.sources.tables import SHEET_BLOCKS, slot_names

# Sheet header labels of the eleven leading columns, in sheet order.
SHEET_HEADERS = (
    "Indice", "dc.identifier", "Titulo", "Autores", "Abstract", "Coleccion", "dc.date.issued",
    "URL_Base", "Url_Repo", "DOI", "Metadato",
)
# Header label of each attachment block and the nested field it holds.
BLOCK_HEADERS = (("Href_doc", "path"), ("ext_doc", "ext"), ("doc_urls", "url"), ("stat_doc", "status"))


def _slots(block: str) -> Column:
    return F.array(*[F.coalesce(F.col(c), F.lit("")) for c in slot_names(block)])


def _used_slots(slots: Column) -> Column:
    """Slots up to the last non-empty one."""
    from_end = F.array_position(F.reverse(F.transform(slots, lambda s: s != "")), True)
    return F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(slots, 1, F.size(slots) - from_end + 1)
    )


def _entries(used: Column) -> Column:
    """A block's list: used slots joined with ',' and split on ', '."""
    return F.when(F.size(used) == 0, F.array().cast("array<string>")).otherwise(
        F.split(F.array_join(used, ","), ", ")
    )


def _list_field(col: str, sep: str) -> Column:
    value = F.col(col)
    return (
        F.when(value == MISSING_TEXT, F.lit(None).cast("array<string>"))
        .when(value == "", F.array().cast("array<string>"))
        .otherwise(F.split(value, sep))
    )


def _nullable(col: str, sentinel: str) -> Column:
    return F.when(F.col(col) == sentinel, F.lit(None).cast("string")).otherwise(F.col(col))


def load_prior_sheet(prior_sheet: DataFrame) -> DataFrame:
    """Nested catalog rows from the wide sheet, one per distinct sheet row."""
    rows = prior_sheet.distinct()
    blocks = {block: _entries(_used_slots(_slots(block))) for block in SHEET_BLOCKS}
    with_blocks = rows.select("*", *[blocks[b].alias(f"_{b}") for b in SHEET_BLOCKS])
    n = F.size(F.col("_href_doc"))

    def entry(block, i):
        return F.coalesce(F.get(F.col(f"_{block}"), i - 1), F.lit(""))

    attachments = F.when(n == 0, F.array().cast("array<struct<ordinal:int,path:string,ext:string,url:string,status:string>>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.struct(
                i.cast("int").alias("ordinal"),
                entry("href_doc", i).alias("path"),
                entry("ext_doc", i).alias("ext"),
                entry("doc_urls", i).alias("url"),
                entry("stat_doc", i).alias("status"),
            ),
        )
    )
    return with_blocks.select(
        F.col("indice").alias("item_index"),
        F.col("dc_identifier").alias("identifier"),
        F.col("titulo").alias("title"),
        _list_field("autores", "- ").alias("authors"),
        _nullable("abstract", MISSING_TEXT).alias("abstract"),
        _list_field("coleccion", ", ").alias("collections"),
        _nullable("dc_date_issued", MISSING_TEXT).alias("date_issued"),
        F.col("url_base").alias("listing_url"),
        F.col("url_repo").alias("item_url"),
        _nullable("doi", MISSING_TEXT).alias("persistent_url"),
        _nullable("metadato", NO_METADATA_PATH).alias("metadata_path"),
        attachments.alias("attachments"),
    )


def prior_as_catalog(prior_sheet: DataFrame) -> DataFrame:
    """The sheet's rows as catalog rows for merging: index, title, URLs; one
    per distinct sheet row (exact copies once)."""
    return prior_sheet.distinct().select(
        F.col("indice").alias("item_index"),
        F.col("titulo").alias("title"),
        F.col("url_repo").alias("item_url"),
        F.col("url_base").alias("listing_url"),
    )


def validate_prior_sheet(prior_sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows with at least one issue, issue codes sorted."""
    copies = prior_sheet.groupBy(*prior_sheet.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_index = copies.groupBy("indice").agg(F.count(F.lit(1)).alias("_variants"))
    checked = copies.join(per_index, "indice")
    shifted = F.lit(False)
    for block in SHEET_BLOCKS:
        used = _used_slots(_slots(block))
        shifted = shifted | (F.size(used) != F.size(_entries(used)))
    last_href = slot_names("href_doc")[-1]
    candidates = [
        F.when(F.col("_copies") > 1, F.lit("repeated_row")),
        F.when(shifted, F.lit("shifted_slots")),
        F.when(F.coalesce(F.col(last_href), F.lit("")) != "", F.lit("full_slots")),
        F.when(F.col("dc_date_issued") == "Error", F.lit("bad_date")),
        F.when(F.col("titulo") == "", F.lit("no_title")),
        F.when(F.col("_variants") > 1, F.lit("repeated_index")),
    ]
    issues = F.array_sort(F.filter(F.array(*candidates), lambda x: x.isNotNull()))
    return (
        checked.select(F.col("indice").alias("item_index"), F.col("url_repo").alias("item_url"), issues.alias("issues"))
        .filter(F.size("issues") > 0)
    )


def split_prior_sheet(prior_sheet: DataFrame):
    """(clean, flagged): sheet rows without issues, and the flagged ones apart."""
    flagged_rows = validate_prior_sheet(prior_sheet)
    keys = flagged_rows.select(F.col("item_index").alias("indice"), F.col("item_url").alias("url_repo")).distinct()
    clean = prior_sheet.join(keys, ["indice", "url_repo"], "left_anti").distinct()
    flagged = prior_sheet.join(keys, ["indice", "url_repo"], "left_semi")
    return clean.select(*prior_sheet.columns), flagged.select(*prior_sheet.columns)


# ------------------------------------------------------------------ export

def _wide_slot(outcome: Column, field: str, value: Column) -> Column:
    """Value the sheet shows in one slot of an attachment, by outcome."""
    if field == "path":
        return (
            F.when(outcome == "failed", F.lit(FAILED_PATH))
            .when(outcome == "lookup_error", F.lit(LOOKUP_ERROR_PATH))
            .when(outcome == "pending", F.lit(""))
            .otherwise(value)
        )
    if field in ("ext", "url"):
        return F.when(outcome.isin("failed", "lookup_error"), F.lit("")).otherwise(value)
    return F.when(outcome == "failed", F.lit(FAILED_STATUS)).when(outcome == "pending", F.lit("")).otherwise(value)


def _sheet_rows(catalog: DataFrame, slots: int) -> DataFrame:
    """``catalog`` with one row per ``slots`` attachments: ``_part`` from 0 and ``_atts``."""
    last = F.greatest(F.ceil(F.size("attachments") / F.lit(slots)) - 1, F.lit(0)).cast("int")
    parts = catalog.withColumn("_part", F.explode(F.sequence(F.lit(0), last)))
    return parts.withColumn("_atts", F.slice("attachments", F.col("_part") * slots + 1, F.lit(slots)))


def to_wide(catalog: DataFrame, slots: int = WIDE_SLOTS) -> DataFrame:
    """The 131-column sheet layout of nested catalog rows: slot i is attachment i.

    An item with more than ``slots`` attachments goes on in further rows, which
    repeat its other cells. Rows are sorted by index within each partition, an
    item's rows together and in order.
    """
    base = _sheet_rows(catalog, slots).repartitionByRange("item_index").sortWithinPartitions("item_index", "_part")
    lead = [
        F.col("item_index").alias("Indice"),
        F.col("identifier").alias("dc.identifier"),
        F.col("title").alias("Titulo"),
        F.coalesce(F.array_join("authors", "- "), F.lit(MISSING_TEXT)).alias("Autores"),
        F.coalesce(F.col("abstract"), F.lit(MISSING_TEXT)).alias("Abstract"),
        F.coalesce(F.array_join("collections", ", "), F.lit(MISSING_TEXT)).alias("Coleccion"),
        F.coalesce(F.col("date_issued"), F.lit(MISSING_TEXT)).alias("dc.date.issued"),
        F.col("listing_url").alias("URL_Base"),
        F.col("item_url").alias("Url_Repo"),
        F.coalesce(F.col("persistent_url"), F.lit(MISSING_TEXT)).alias("DOI"),
        F.coalesce(F.col("metadata_path"), F.lit(NO_METADATA_PATH)).alias("Metadato"),
    ]
    cols = list(lead)
    for header, field in BLOCK_HEADERS:
        for i, name in enumerate(slot_names(header, slots)):
            a = F.get(F.col("_atts"), i)
            value = F.when(a.isNull(), F.lit("")).otherwise(
                F.coalesce(_wide_slot(a["outcome"], field, a[field]), F.lit(""))
            )
            cols.append(value.alias(name))
    return base.select(*cols)


# ------------------------------------------------------------------ reading

CATALOG_DDL = (
    "item_index bigint, identifier string, title string, authors array<string>, authors_raw array<string>, "
    "abstract string, collections array<string>, date_issued string, listing_url string, item_url string, "
    "persistent_url string, storage_key string, metadata_path string, "
    "attachments array<struct<ordinal:int,url:string,ext:string,path:string,outcome:string,status:string>>"
)


def read_catalog(spark, path: str, layout: str = "nested") -> DataFrame:
    """The catalog at ``path``, or an empty one with the catalog schema.

    ``layout='nested'`` reads the Parquet catalog table; ``layout='wide'`` reads
    a sheet written by ``write_wide_csv`` (slot i is attachment i) back into
    nested rows, trimming cells and turning the missing-value texts into nulls.
    Rows that continue an item's attachments are joined again. Outcomes are not
    in the sheet and come back null.
    """
    from pyspark.errors import AnalysisException

    blocks = BLOCK_HEADERS
    empty = spark.createDataFrame([], CATALOG_DDL)
    try:
        if layout == "nested":
            return spark.read.schema(CATALOG_DDL).parquet(path)
        wide = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    except AnalysisException:
        return empty
    if layout != "wide":
        raise ValueError("layout must be 'nested' or 'wide'")

    def cell(name):
        return F.regexp_replace(F.coalesce(F.col(f"`{name}`"), F.lit("")), r"^\s+|\s+$", "")

    atts = F.filter(
        F.array(*[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                cell(slot_names(blocks[2][0])[i]).alias("url"),
                cell(slot_names(blocks[1][0])[i]).alias("ext"),
                cell(slot_names(blocks[0][0])[i]).alias("path"),
                F.lit(None).cast("string").alias("outcome"),
                cell(slot_names(blocks[3][0])[i]).alias("status"),
            )
            for i in range(WIDE_SLOTS)
        ]),
        lambda a: (a["path"] != "") | (a["url"] != "") | (a["status"] != ""),
    )
    # Rows of one item stand together in one file, so row ids keep their order.
    row = F.struct(F.monotonically_increasing_id().alias("row"), atts.alias("atts"))
    wide = wide.select(*[F.col(f"`{name}`") for name in SHEET_HEADERS], row.alias("_row"))
    wide = wide.groupBy(*[F.col(f"`{name}`") for name in SHEET_HEADERS]).agg(
        F.array_sort(F.collect_list("_row")).alias("_rows")
    )
    atts = F.flatten(
        F.transform(
            "_rows",
            lambda r, k: F.transform(r["atts"], lambda a: a.withField("ordinal", a["ordinal"] + k * WIDE_SLOTS)),
        )
    )
    text = {name: cell(name) for name in SHEET_HEADERS}
    return wide.select(
        text["Indice"].try_cast("bigint").alias("item_index"),
        F.col("`dc.identifier`").alias("identifier"),
        F.col("Titulo").alias("title"),
        F.when(text["Autores"] == MISSING_TEXT, F.lit(None)).when(text["Autores"] == "", F.array().cast("array<string>"))
        .otherwise(F.split(text["Autores"], "- ")).alias("authors"),
        F.lit(None).cast("array<string>").alias("authors_raw"),
        F.when(text["Abstract"] != MISSING_TEXT, F.col("Abstract")).alias("abstract"),
        F.when(text["Coleccion"] == MISSING_TEXT, F.lit(None)).when(text["Coleccion"] == "", F.array().cast("array<string>"))
        .otherwise(F.split(text["Coleccion"], ", ")).alias("collections"),
        F.when(text["dc.date.issued"] != MISSING_TEXT, F.col("`dc.date.issued`")).alias("date_issued"),
        F.col("URL_Base").alias("listing_url"),
        F.col("Url_Repo").alias("item_url"),
        F.when(text["DOI"] != MISSING_TEXT, F.col("DOI")).alias("persistent_url"),
        F.lit(None).cast("string").alias("storage_key"),
        F.when(text["Metadato"] != NO_METADATA_PATH, F.col("Metadato")).alias("metadata_path"),
        atts.alias("attachments"),
    )
