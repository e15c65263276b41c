"""Ready-to-run jobs over one input folder: each takes ``(spark, root)``, where
``root`` holds ``snapshots``, ``fetch_log``, ``stored_files`` and ``prior_sheet``
as Parquet, and returns a DataFrame.

Jobs that need page fields share one parsed-page table and one set of new
catalog rows per folder and Spark application (see ``PageStore`` and
``Harvest``), so running many of them parses each page once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators import attachments as att
from harvestry.operators import captures as cap
from harvestry.operators import fetchlog as fl
from harvestry.operators import harvest as hv
from harvestry.operators import pages as pg
from harvestry.operators import records as rec
from harvestry.operators import reports as rp
from harvestry.operators.snapshots import latest_snapshots as latest_snapshots_of
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import PageStore
from harvestry.releases import Releases
from harvestry.session import new_scratch_path, ship_package
from harvestry.sources import sheet
from harvestry.sources.tables import read_fetch_log, read_prior_sheet, read_snapshots, read_stored_files


def _harvest(spark: SparkSession, root: str) -> Harvest:
    ship_package(spark)
    return Harvest.open(spark, root)


def _store(spark: SparkSession, root: str) -> PageStore:
    ship_package(spark)
    return PageStore.open(spark, root)


# ------------------------------------------------------------ captures

def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable capture of every requested URL, with its page type."""
    return latest_snapshots_of(_store(spark, root).capture_list).select(
        "url", "capture_id", "final_url", "fetched_at", "page_type"
    )


def outage_captures_by_day(spark, root):
    return cap.outage_captures_by_day(read_snapshots(spark, root))


def late_arrivals(spark, root):
    return cap.late_arrivals(read_snapshots(spark, root))


def capture_lag_by_page_type(spark, root):
    return cap.capture_lag_by_page_type(read_snapshots(spark, root))


def redirected_requests(spark, root):
    return cap.redirected_requests(latest_snapshots(spark, root))


def withdrawn_items(spark, root):
    return cap.withdrawn_items(read_snapshots(spark, root))


def listing_coverage_gaps(spark, root):
    latest = latest_snapshots(spark, root)
    return cap.listing_coverage_gaps(latest.filter(F.col("page_type") == "listing"))


def approx_distinct_captured_urls_per_day(spark, root):
    return cap.approx_distinct_captured_urls_per_day(_store(spark, root).capture_list)


def listing_offsets(spark, root):
    """Listing offset of every listing URL in the captures and the earlier sheet."""
    snaps = read_snapshots(spark, root).select("url").filter(F.col("url").contains("/browse?"))
    sheet_urls = read_prior_sheet(spark, root).select(F.col("url_base").alias("url"))
    urls = snaps.unionByName(sheet_urls).filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", pg.listing_offset(F.col("url")).alias("listing_offset"))


# ------------------------------------------------------- page extraction

def item_links(spark, root):
    return pg.item_links(_store(spark, root).pages("listing"))


def item_titles(spark, root):
    return pg.item_titles(_store(spark, root).pages("item"))


def item_abstracts(spark, root):
    return pg.item_abstracts(_store(spark, root).pages("item"))


def item_persistent_urls(spark, root):
    return pg.item_persistent_urls(_store(spark, root).pages("item"))


def item_collections(spark, root):
    return pg.item_collections(_store(spark, root).pages("item"))


def item_authors(spark, root):
    return pg.item_authors(_store(spark, root).pages("item"))


def full_record_links(spark, root):
    store = _store(spark, root)
    return pg.full_record_links(store.pages("item"), store.latest)


def metadata_rows(spark, root):
    return pg.metadata_rows(_store(spark, root).pages("full_record"))


def attachment_links(spark, root):
    store = _store(spark, root)
    return pg.attachment_links(store.pages("item"), store.pages("full_record"))


def link_item_pages(spark, root):
    store = _store(spark, root)
    links = pg.item_links(store.pages("listing"))
    return pg.link_item_pages(links, store.parsed.filter(F.col("is_latest")))


def normalize_author_names(spark, root):
    return rec.normalize_author_names(_store(spark, root).pages("item").filter(F.col("authors_raw").isNotNull()))


def author_name_variants(spark, root):
    return rp.author_name_variants(normalize_author_names(spark, root))


def attachment_extensions(spark, root):
    from harvestry.functions.text import extension

    urls = attachment_links(spark, root).filter(F.col("url").isNotNull()).select("url").distinct()
    return urls.select("url", extension(F.col("url")).alias("ext"))


def video_attachments(spark, root):
    from harvestry.functions.text import is_video

    urls = attachment_links(spark, root).filter(F.col("url").isNotNull()).select("url").distinct()
    return urls.select("url", is_video(F.col("url")).alias("is_video"))


def duplicate_title_groups(spark, root):
    return rp.duplicate_title_groups(item_titles(spark, root))


def near_duplicate_titles(spark, root):
    return rp.near_duplicate_titles(item_titles(spark, root))


def changed_recaptures(spark, root):
    pages = _store(spark, root).pages("item", latest_only=False)
    return cap.changed_recaptures(pages)


def prior_item_drift(spark, root):
    return rp.prior_item_drift(read_prior_sheet(spark, root), item_titles(spark, root))


def metadata_label_inventory(spark, root):
    return rp.metadata_label_inventory(metadata_rows(spark, root))


def reachable_pages(spark, root):
    from harvestry.operators.crawl import reachable_pages as reach

    return reach(_store(spark, root).parsed.filter(F.col("is_latest")))


# ---------------------------------------------------------------- harvest

def resume_point(spark, root):
    return hv.resume_point(read_prior_sheet(spark, root))


def harvest_catalog(spark, root):
    """New catalog rows: known items skipped, deduplicated, numbered in crawl order."""
    return _harvest(spark, root).catalog_rows


def catalog_items(spark, root):
    """New catalog rows with every field, attachments nested in order."""
    return _harvest(spark, root).catalog


def wide_sheet_rows(spark, root):
    """New catalog rows in the 131-column sheet layout; items with more than 30
    attachments go on in further rows (``items_over_slot_limit`` lists them)."""
    return sheet.to_wide(_harvest(spark, root).catalog)


def quarantine_failures(spark, root):
    return _harvest(spark, root).failures


def pending_page_urls(spark, root):
    from harvestry.operators.crawl import pending_page_urls as pending

    h = _harvest(spark, root)
    return pending(h.candidates, h.latest_pages)


def append_items(spark, root):
    from harvestry.operators.catalog import append_items as append

    return append(sheet.prior_as_catalog(read_prior_sheet(spark, root)), _harvest(spark, root).catalog_rows)


def resolve_identifiers(spark, root):
    return _harvest(spark, root).identifiers


def resolve_issued_dates(spark, root):
    return _harvest(spark, root).issued_dates


def storage_keys(spark, root):
    return _harvest(spark, root).storage_keys.select("item_index", "base_key", "storage_key")


def storage_key_collisions(spark, root):
    return rec.storage_key_collisions(_harvest(spark, root).storage_keys)


def shared_identifiers(spark, root):
    return rp.shared_identifiers(_harvest(spark, root).identifiers)


def identifier_source_mix(spark, root):
    return rp.identifier_source_mix(_harvest(spark, root).identifiers)


def reconcile_attachments(spark, root):
    return _harvest(spark, root).reconciled


def nest_attachments(spark, root):
    return _harvest(spark, root).nested_attachments


def pending_attachment_urls(spark, root):
    return att.pending_attachment_urls(_harvest(spark, root).reconciled)


def attachment_fetch_plan(spark, root):
    """Per host, the order of the pending attachment URLs and when each may be sent."""
    return _harvest(spark, root).fetch_plan


def render_catalog_fields(spark, root):
    return _harvest(spark, root).rendered


def export_metadata_csv(spark, root):
    return _harvest(spark, root).export_rows


def items_per_collection(spark, root):
    return rp.items_per_collection(_harvest(spark, root).items)


def collection_author_counts(spark, root):
    h = _harvest(spark, root)
    return rp.collection_author_counts(h.items, h.authors)


def approx_distinct_authors_per_collection(spark, root):
    h = _harvest(spark, root)
    return rp.approx_distinct_authors_per_collection(h.items, h.authors)


def author_item_counts(spark, root):
    return rp.author_item_counts(_harvest(spark, root).authors)


def items_per_issued_year(spark, root):
    return rp.items_per_issued_year(_harvest(spark, root).issued_dates)


def subject_counts(spark, root):
    h = _harvest(spark, root)
    return rp.subject_counts(h.items, h.metadata_rows)


def attachment_type_mix(spark, root):
    return rp.attachment_type_mix(_harvest(spark, root).reconciled)


def items_over_slot_limit(spark, root):
    h = _harvest(spark, root)
    return rp.items_over_slot_limit(rp.attachment_counts(h.items, h.attachment_links))


def attachments_per_item(spark, root):
    h = _harvest(spark, root)
    return rp.attachments_per_item(rp.attachment_counts(h.items, h.attachment_links))


def catalog_field_completeness(spark, root):
    h = _harvest(spark, root)
    flags = (
        h.items.select(
            "item_index",
            F.col("authors_raw").isNull().alias("missing_authors"),
            F.col("abstract").isNull().alias("missing_abstract"),
            F.col("collections").isNull().alias("missing_collections"),
            F.col("persistent_url").isNull().alias("missing_persistent_url"),
        )
        .join(h.identifiers.select("item_index", F.col("identifier").isNull().alias("missing_identifier")), "item_index")
        .join(h.issued_dates.select("item_index", F.col("date_issued").isNull().alias("missing_date_issued")), "item_index")
        .join(h.nested_attachments.select("item_index", (F.size("attachments") == 0).alias("missing_attachments")), "item_index")
        .join(h.metadata_files.select("item_index", (~F.col("has_file")).alias("missing_metadata_file")), "item_index")
    )
    return rp.catalog_field_completeness(flags)


def search_items_by_keyword(spark, root, term: str = "cion"):
    return rp.search_items_by_keyword(_harvest(spark, root).items, term)


def build_search_index(spark, root):
    """The word index of titles and abstracts, written sorted by term."""
    from harvestry.operators.publish import search_index
    from harvestry.sinks import write_search_index

    return write_search_index(search_index(_harvest(spark, root).items), new_scratch_path(spark, "search-index"))


def export_bibliography(spark, root):
    """New catalog items as RIS records for reference managers."""
    return _harvest(spark, root).bibliography


def summarize_abstracts(spark, root):
    return rp.summarize_abstracts(_harvest(spark, root).items)


# ------------------------------------------------------------- fetch log

def retry_candidates(spark, root):
    return fl.retry_candidates(read_fetch_log(spark, root))


def transfer_status_text(spark, root):
    return fl.transfer_status_text(read_fetch_log(spark, root))


def incomplete_downloads(spark, root):
    return fl.incomplete_downloads(read_fetch_log(spark, root))


def download_volume_by_day(spark, root):
    return fl.download_volume_by_day(read_fetch_log(spark, root))


def fetch_outcomes_by_day(spark, root):
    return fl.fetch_outcomes_by_day(read_fetch_log(spark, root))


def most_retried_urls(spark, root):
    return fl.most_retried_urls(read_fetch_log(spark, root))


def approx_attachment_size_quantiles(spark, root):
    ship_package(spark)
    return fl.approx_attachment_size_quantiles(read_fetch_log(spark, root))


def partial_stored_files(spark, root):
    return fl.partial_stored_files(read_stored_files(spark, root))


def orphan_stored_files(spark, root):
    from harvestry.operators.catalog import orphan_stored_files as orphans

    h = _harvest(spark, root)
    prior = sheet.load_prior_sheet(read_prior_sheet(spark, root))
    return orphans(read_stored_files(spark, root), h.reconciled, prior)


# ------------------------------------------------------------ prior sheet

def load_prior_sheet(spark, root):
    return sheet.load_prior_sheet(read_prior_sheet(spark, root))


def validate_prior_sheet(spark, root, releases: Releases | None = None):
    """Issues of the earlier sheet's rows. Its ``clean`` rows and, apart from them, the
    ``flagged`` ones are published in ``releases``, by default in a fresh folder."""
    prior = read_prior_sheet(spark, root)
    draft = (releases or Releases(spark, new_scratch_path(spark, "checked-sheet"))).draft()
    for name, rows in zip(("clean", "flagged"), sheet.split_prior_sheet(prior), strict=True):
        draft.write(name, rows)
    issues = draft.write("issues", sheet.validate_prior_sheet(prior))
    draft.commit()
    return issues


# -------------------------------------------------------------- streaming


# ------------------------------------------------------------ fetch, store

def fetch_pending(spark, root):
    """Fetch what the harvest still needs (pages, then attachments) over HTTP;
    every attempt is a row, failures included."""
    from harvestry.plans.jobs import fetch_pending as run

    return run(spark, root, new_scratch_path(spark, "fetches"), min_interval_s=1.0)


def store_attachments(spark, root):
    """Fetch attachments not stored yet and store complete bodies; returns the
    stored paths and sizes."""
    from harvestry.plans.jobs import fetch_and_store

    return fetch_and_store(spark, root, new_scratch_path(spark, "store"), min_interval_s=1.0).select(
        "path", "size_bytes", "stored_at"
    )
