"""Keep a harvest up to date: take in what was fetched, and mend earlier failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators import attachments as att
from harvestry.operators import repair
from harvestry.operators import responses as rs
from harvestry.operators.crawl import pending_page_urls
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import GrownStore, PageStore, written
from harvestry.plans.publish import publish
from harvestry.releases import Releases
from harvestry.session import new_scratch_path, ship_package
from harvestry.sources.sheet import load_prior_sheet
from harvestry.sources.tables import read_responses


def _grown(releases: Releases, table: str, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """All rows of a published table together with the new ones of ``rows``, and these alone."""
    earlier = releases.read(table)
    if earlier is None:
        return rows, rows
    new = rows.join(earlier.select(key), key, "left_anti").select(*rows.columns)
    return earlier.unionByName(new), new


def take_in(spark: SparkSession, root: str, releases: Releases, responses: DataFrame) -> None:
    """Take a fetch run's ``responses`` into the harvest of ``root`` that ``releases`` holds.

    Good pages join the captures and may complete items that waited for them, which get the
    next free indexes. Every attachment response joins the download log, and good bodies are
    stored under the paths that have no file yet. Of earlier items only the attachments'
    outcomes change. One release shows all of it; the same responses again change nothing.
    """
    responses = written(responses.dropDuplicates(["response_id"]), "responses")
    captures, new_captures = _grown(releases, "captures", rs.as_captures(responses), "capture_id")
    attempts, new_attempts = _grown(releases, "fetch_log", rs.as_attempts(responses), "attempt_id")
    base = PageStore.open(spark, root)
    # Files stored by this very harvest count as downloaded, however often it is repeated.
    store = GrownStore(base, captures, attempts, base.stored_files.limit(0))
    catalog = releases.read("catalog")
    harvest = Harvest(store, catalog)

    keys = catalog.select("item_index", "storage_key")
    links = releases.read("attachments").select("item_index", "ordinal", "url").join(keys, "item_index")
    refreshed = att.reconcile_attachments(links, store.stored_files, harvest.fetch_state)

    draft = releases.draft()
    draft.write("captures", new_captures, add=True)
    draft.write("fetch_log", new_attempts, add=True)
    attachments = draft.write("attachments", refreshed.unionByName(harvest.reconciled))
    earlier = catalog.drop("attachments").join(att.nest_attachments(catalog, attachments), "item_index")
    draft.write("catalog", earlier.unionByName(harvest.catalog))
    draft.write("metadata", harvest.metadata_lines, add=True)
    draft.write("bibliography", harvest.bibliography, add=True)
    draft.write("failures", harvest.failures)
    known = releases.read("stored_files")
    stored = base.stored_files.select("path") if known is None else base.stored_files.select("path").unionByName(known.select("path"))
    draft.write("stored_files", rs.files_to_store(attachments, responses, stored), add=True)
    draft.write("pending_pages", pending_page_urls(harvest.candidates, harvest.latest_pages))
    draft.write("pending_attachments", att.pending_attachment_urls(attachments))
    draft.commit()


def continue_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Harvest ``root``, take in its ``responses``, and return all items with their
    attachments' outcomes and sizes; ``is_new`` marks items that the responses completed."""
    ship_package(spark)
    releases = Releases(spark, new_scratch_path(spark, "continued"))
    publish(Harvest(PageStore.open(spark, root)), releases)
    first = releases.read("catalog").select("item_index", F.lit(False).alias("is_new"))
    responses = read_responses(spark, root)
    take_in(spark, root, releases, responses)

    files = PageStore.open(spark, root).stored_files.select("path", F.octet_length("content").cast("long").alias("file_bytes"))
    sized = releases.read("attachments").join(files, "path", "left").join(rs.latest_bodies(responses), "url", "left")
    entry = F.struct("ordinal", "url", "path", "outcome", F.coalesce("file_bytes", "body_bytes").alias("stored_bytes"))
    lists = sized.groupBy("item_index").agg(F.array_sort(F.collect_list(entry)).alias("attachments"))
    none = F.array().cast(lists.schema["attachments"].dataType)
    items = releases.read("catalog").select("item_index", "item_url", "title", "storage_key")
    return items.join(first, "item_index", "left").join(lists, "item_index", "left").select(
        "item_index", "item_url", "title", "storage_key",
        F.coalesce("is_new", F.lit(True)).alias("is_new"), F.coalesce("attachments", none).alias("attachments"),
    )


def repair_catalog(spark: SparkSession, root: str, releases: Releases) -> None:
    """Publish the earlier sheet's rows with their failed attachments mended: ``repairs`` (each
    one's outcome today), ``catalog``, and the pages and attachments still to fetch."""
    pages = PageStore.open(spark, root)
    draft = releases.draft()
    rows = load_prior_sheet(pages.prior_sheet).withColumn("row_id", F.monotonically_increasing_id())
    # Written first: the numbers must stay the same for all that follows.
    numbered = draft.write("numbered_rows", rows)
    state = att.fetch_state(att.distinct_attempts(pages.fetch_log))
    found = repair.present_outcomes(
        repair.failed_attachments(numbered), pages.pages("item"), pages.pages("full_record"), pages.stored_files, state
    )
    found = draft.write("repairs", found)
    draft.write("catalog", repair.mended_catalog(numbered, found).drop("row_id"))
    draft.write("pending_pages", found.filter("outcome = 'no_page'").select(F.col("item_url").alias("url")).distinct())
    draft.write("pending_attachments", att.pending_attachment_urls(found))
    draft.commit()


def repair_earlier_attachments(spark: SparkSession, root: str) -> DataFrame:
    """The earlier catalog's failed attachments, each with its URL and outcome today."""
    ship_package(spark)
    releases = Releases(spark, new_scratch_path(spark, "repaired"))
    repair_catalog(spark, root, releases)
    return releases.read("repairs").select("item_index", "item_url", "ordinal", "url", "path", "outcome")
