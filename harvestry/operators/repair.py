"""Attachments that an earlier catalog records as failed: their URL and outcome today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import extension, storage_base
from harvestry.operators.attachments import reconcile_attachments
from harvestry.operators.pages import attachment_links
from harvestry.operators.snapshots import recency
from harvestry.profiles import FAILED_PATH, LOOKUP_ERROR_PATH


def failed_attachments(catalog: DataFrame) -> DataFrame:
    """One row per attachment whose path says that it failed, with what names its file.
    ``catalog`` has ``row_id`` beside the nested rows, since indexes may repeat."""
    entries = catalog.select("row_id", "item_index", "item_url", "identifier", "title", F.explode("attachments").alias("a"))
    path = F.regexp_replace("a.path", r"(?U)^\s+|\s+$", "")
    return entries.filter(path.isin(FAILED_PATH, LOOKUP_ERROR_PATH)).select(
        "row_id", "item_index", "item_url", F.col("a.ordinal").alias("ordinal"),
        storage_base(F.coalesce("identifier", "title")).alias("storage_key"),
    )


def present_outcomes(failed: DataFrame, item_pages: DataFrame, full_pages: DataFrame, stored_files: DataFrame, state: DataFrame) -> DataFrame:
    """``failed`` with each attachment's url, ext, path, outcome and status today. The URL is
    the link with the same ordinal on the newest page that ends at the item's URL; without
    such a page the outcome is 'no_page'."""
    newest = item_pages.groupBy(F.col("final_url").alias("item_url")).agg(F.max_by("url", recency()).alias("item_page_url"))
    links = attachment_links(item_pages, full_pages).select("item_page_url", "ordinal", "url")
    found = failed.join(newest, "item_url", "left").join(links, ["item_page_url", "ordinal"], "left")
    # Rows of one index are told apart by their own number.
    keyed = found.select(F.col("row_id").alias("item_index"), "ordinal", "url", "storage_key")
    outcomes = reconcile_attachments(keyed, stored_files, state).withColumnRenamed("item_index", "row_id")
    told = found.drop("url", "storage_key").join(outcomes, ["row_id", "ordinal"])
    return told.select(
        "row_id", "item_index", "item_url", "ordinal", "url", "ext", "path",
        F.when(F.col("item_page_url").isNull(), "no_page").otherwise(F.col("outcome")).alias("outcome"), "status",
    )


def mended_catalog(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``catalog`` with new entries for attachments that are stored or downloaded by now, and
    the URL of those still to fetch. All other entries and fields stay."""
    there = F.col("outcome").isin("existing", "downloaded")
    change = F.struct(
        "ordinal", F.when(there, F.col("path")).alias("path"), F.when(there, F.col("status")).alias("status"),
        "url", extension(F.col("url")).alias("ext"),
    )
    changes = outcomes.filter(F.col("url").isNotNull()).groupBy("row_id").agg(F.collect_list(change).alias("changes"))

    def merged(a):
        new = F.get(F.filter("changes", lambda c: c["ordinal"] == a["ordinal"]), F.lit(0))
        fields = [F.coalesce(new[f], a[f]).alias(f) for f in ("path", "ext", "url", "status")]
        return F.struct(a["ordinal"].alias("ordinal"), *fields)

    attachments = F.when(F.col("changes").isNull(), F.col("attachments")).otherwise(F.transform("attachments", merged))
    return catalog.join(changes, "row_id", "left").withColumn("attachments", attachments).drop("changes")
