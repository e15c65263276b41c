"""The batch harvest of one input folder, as a graph of DataFrames.

``Harvest`` composes the operators: listing links → candidates → new catalog
rows → identifiers, dates, storage keys → attachments → catalog. The new rows
are written once to the shared scratch folder, so every table derived from them
reads the same numbering and the lineage stays short.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import csv_line
from harvestry.operators import attachments as att
from harvestry.operators import harvest as hv
from harvestry.operators import pages as pg
from harvestry.operators import publish
from harvestry.operators import records as rec
from harvestry.plans.pages import PageStore, of_captures, written
from harvestry.profiles import MISSING_TEXT, NO_METADATA_PATH

ITEM_FIELDS = (
    "abstract", "abstract_body", "persistent_url", "collections", "authors_raw", "fallback_links",
)
CATALOG_COLUMNS = ["item_index", "listing_offset", "link_pos", "listing_url", "item_url", "title"]


class Harvest:
    """All tables of one batch harvest over a ``PageStore``."""

    _cache: dict = {}

    def __init__(self, store: PageStore, catalog: DataFrame | None = None):
        """``catalog`` holds the rows of earlier harvests into the same output: they are
        known items, and their indexes and storage keys are taken."""
        self.store = store
        self.earlier = catalog
        self.spark = store.spark
        self._written: dict = {}

    def _written_once(self, name: str, build) -> DataFrame:
        """A table many outputs read, written once to the shared scratch folder."""
        if name not in self._written:
            self._written[name] = written(build(), name)
        return self._written[name]

    @classmethod
    def open(cls, spark, root: str) -> "Harvest":
        store = PageStore.open(spark, root)
        # One harvest per store: a changed input has a new store.
        if store not in cls._cache:
            cls._cache[store] = cls(store)
        return cls._cache[store]

    # ------------------------------------------------------------ inputs
    @property
    def prior(self) -> DataFrame:
        return self.store.prior_sheet

    @property
    def known(self) -> DataFrame:
        """Sheet columns of all catalogued items: the earlier sheet's and the catalog's."""
        columns = ["indice", "titulo", "url_repo", "dc_identifier", "url_base"]
        sheet = self.prior.select(*columns)
        if self.earlier is None:
            return sheet
        own = ["item_index", "title", "item_url", "identifier", "listing_url"]
        return sheet.unionByName(self.earlier.select(*(F.col(a).alias(b) for a, b in zip(own, columns, strict=True))))

    @property
    def resume(self) -> DataFrame:
        """The next free index counts every catalogued item. The crawl goes on from the
        sheet's offset, so that pages which arrive late at early offsets still count."""
        offset = hv.resume_point(self.prior).select("resume_offset")
        return hv.resume_point(self.known).select("next_index").crossJoin(offset)

    @property
    def listing_pages(self) -> DataFrame:
        return self.store.pages("listing")

    @property
    def item_pages(self) -> DataFrame:
        return self.store.pages("item")

    @property
    def full_pages(self) -> DataFrame:
        return self.store.pages("full_record")

    @property
    def latest_pages(self) -> DataFrame:
        return self.store.parsed.filter(F.col("is_latest"))

    # ------------------------------------------------------------- crawl
    @property
    def crawled_listings(self) -> DataFrame:
        offset = pg.listing_offset(F.col("url"))
        return self.listing_pages.filter(offset >= self.resume.select("resume_offset").scalar())

    @property
    def links(self) -> DataFrame:
        return hv.crawl_links(self.listing_pages, self.resume.select("resume_offset").scalar())

    @property
    def candidates(self) -> DataFrame:
        return self._written_once("candidates", lambda: hv.resolve_candidates(self.links, self.latest_pages))

    @property
    def failures(self) -> DataFrame:
        return hv.crawl_failures(self.crawled_listings, self.candidates)

    @cached_property
    def items(self) -> DataFrame:
        """New catalog rows with their item-page fields, materialised once."""
        rows = hv.new_catalog_rows(self.candidates, self.known, self.resume.select("next_index").scalar())
        own = of_captures(self.item_pages, rows.select(F.col("item_capture_id").alias("capture_id")))
        fields = own.select(F.col("url").alias("page_url"), *ITEM_FIELDS)
        return written(rows.join(fields, "page_url", "left"), "catalog-rows")

    @property
    def catalog_rows(self) -> DataFrame:
        return self.items.select(*CATALOG_COLUMNS)

    # ----------------------------------------------------------- records
    @cached_property
    def own_item_pages(self) -> DataFrame:
        """The new items' pages, and others only if there are very many new items."""
        return of_captures(self.item_pages, self.items.select(F.col("item_capture_id").alias("capture_id")))

    @cached_property
    def own_full_pages(self) -> DataFrame:
        """The same for their full records."""
        return of_captures(self.full_pages, self.items.select(F.col("full_record_capture_id").alias("capture_id")))

    @property
    def metadata_rows(self) -> DataFrame:
        return pg.metadata_rows(self.own_full_pages)

    @property
    def identifiers(self) -> DataFrame:
        return self._written_once("identifiers", lambda: rec.resolve_identifiers(self.items, self.metadata_rows))

    @property
    def issued_dates(self) -> DataFrame:
        return rec.resolve_issued_dates(self.items, self.metadata_rows)

    @property
    def storage_keys(self) -> DataFrame:
        def build():
            idents = self.identifiers.join(self.items.select("item_index", "title"), "item_index")
            return rec.storage_keys(idents, self.known)

        return self._written_once("storage-keys", build)

    @property
    def authors(self) -> DataFrame:
        """Normalised author entries of the new items: item_index, author_pos, author_raw, author."""
        pages = self.items.select(F.col("page_url").alias("url"), "item_index", "authors_raw")
        norm = rec.normalize_author_names(pages.select("url", "authors_raw"))
        return norm.join(pages.select("url", "item_index"), "url").select("item_index", "author_pos", "author_raw", "author")

    # ------------------------------------------------------- attachments
    @property
    def attachment_links(self) -> DataFrame:
        """Attachment links of the new items, with item_index."""
        links = pg.attachment_links(self.own_item_pages, self.own_full_pages)
        own = self.items.select(F.col("page_url").alias("item_page_url"), "item_index")
        return links.join(own, "item_page_url")

    @property
    def fetch_state(self) -> DataFrame:
        return att.fetch_state(att.distinct_attempts(self.store.fetch_log))

    @property
    def reconciled(self) -> DataFrame:
        def build():
            keyed = self.attachment_links.join(self.storage_keys.select("item_index", "storage_key"), "item_index")
            return att.reconcile_attachments(keyed, self.store.stored_files, self.fetch_state)

        return self._written_once("attachments", build)

    @property
    def nested_attachments(self) -> DataFrame:
        return att.nest_attachments(self.items, self.reconciled)

    @property
    def fetch_plan(self) -> DataFrame:
        """Send times of the pending attachment URLs, counted from the log's last attempt."""
        as_of = self.store.fetch_log.select(F.max("fetched_at")).scalar()
        return att.fetch_plan(self.reconciled, self.fetch_state, as_of)

    # ------------------------------------------------------------ output
    @property
    def bibliography(self) -> DataFrame:
        return publish.bibliography(self.items, self.issued_dates, self.own_full_pages)

    @property
    def export_rows(self) -> DataFrame:
        """Lines of each new item's metadata CSV: storage_key, line_no, line."""
        return self.metadata_lines.drop("item_index")

    @property
    def metadata_lines(self) -> DataFrame:
        """The same lines with the item_index of each."""
        export = self.own_full_pages.filter(F.col("has_export_table")).select(
            F.col("url").alias("full_record_url"),
            F.filter("metadata", lambda m: m["in_export_table"]).alias("rows"),
        )
        items = self.items.select("item_index", "full_record_url").join(export, "full_record_url")
        keyed = items.join(self.storage_keys.select("item_index", "storage_key"), "item_index")
        return keyed.select("item_index", "storage_key", F.posexplode("rows").alias("line_no", "r")).select(
            "item_index", "storage_key", F.col("line_no").cast("int"), csv_line(F.col("r.cells")).alias("line")
        )

    @property
    def metadata_files(self) -> DataFrame:
        """item_index and whether the item gets a metadata CSV."""
        has_rows = F.exists("metadata", lambda m: m["in_export_table"])
        export = self.own_full_pages.filter(F.col("has_export_table") & has_rows).select(
            F.col("url").alias("full_record_url"), F.lit(True).alias("has_file")
        )
        return self.items.select("item_index", "full_record_url").join(export, "full_record_url", "left").select(
            "item_index", F.coalesce(F.col("has_file"), F.lit(False)).alias("has_file")
        )

    @property
    def rendered(self) -> DataFrame:
        """The sheet's text form of list and missing fields."""
        names = self.authors.groupBy("item_index").agg(
            F.array_sort(F.collect_list(F.struct("author_pos", "author"))).alias("a")
        )
        base = (
            self.items.select("item_index", "authors_raw", "collections", "abstract", "persistent_url")
            .join(names, "item_index", "left")
            .join(self.issued_dates, "item_index", "left")
            .join(self.metadata_files, "item_index", "left")
            .join(self.storage_keys.select("item_index", "storage_key"), "item_index", "left")
        )
        authors = F.coalesce(F.array_join(F.transform("a", lambda s: s["author"]), "- "), F.lit(""))
        return base.select(
            "item_index",
            F.when(F.col("authors_raw").isNull(), F.lit(MISSING_TEXT)).otherwise(authors).alias("authors_text"),
            F.coalesce(F.array_join("collections", ", "), F.lit(MISSING_TEXT)).alias("collections_text"),
            F.coalesce(F.col("abstract"), F.lit(MISSING_TEXT)).alias("abstract_text"),
            F.coalesce(F.col("date_issued"), F.lit(MISSING_TEXT)).alias("date_issued_text"),
            F.coalesce(F.col("persistent_url"), F.lit(MISSING_TEXT)).alias("persistent_url_text"),
            F.when(F.col("has_file"), F.concat(F.lit("metadato/"), F.col("storage_key"), F.lit(".csv")))
            .otherwise(F.lit(NO_METADATA_PATH))
            .alias("metadata_path_text"),
        )

    @property
    def catalog(self) -> DataFrame:
        """The nested catalog rows of the new items, all fields."""
        names = self.authors.groupBy("item_index").agg(
            F.array_sort(F.collect_list(F.struct("author_pos", "author"))).alias("a")
        )
        # An item with an authors block but no names has authors_raw = [] and no entries.
        authors = F.coalesce(F.transform("a", lambda s: s["author"]), F.col("authors_raw"))
        return (
            self.items.join(self.identifiers, "item_index", "left")
            .join(self.issued_dates, "item_index", "left")
            .join(names, "item_index", "left")
            .join(self.storage_keys.select("item_index", "storage_key"), "item_index", "left")
            .join(self.metadata_files, "item_index", "left")
            .join(self.nested_attachments, "item_index", "left")
            .select(
                "item_index", "identifier", "title", authors.alias("authors"), "authors_raw", "abstract",
                "collections", "date_issued", "listing_url", "item_url", "persistent_url", "storage_key",
                F.when(F.col("has_file"), F.concat(F.lit("metadato/"), F.col("storage_key"), F.lit(".csv"))).alias(
                    "metadata_path"
                ),
                "attachments",
            )
        )
