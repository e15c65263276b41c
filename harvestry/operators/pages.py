"""Per-page tables read from the parsed pages: links, fields, metadata rows.

Each function takes the parsed-page rows of one page type (see
``harvestry.plans.pages.PageStore``) and returns a typed table; none touches HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def listing_offset(url: Column) -> Column:
    """Digits after the first ``offset=`` that is followed by a digit; 0 without one."""
    digits = F.regexp_extract(url, r"offset=(\d+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def item_links(listing_pages: DataFrame) -> DataFrame:
    """Every item link of every listing page, in page order from ``link_pos`` 0."""
    return listing_pages.select(
        listing_offset(F.col("url")).alias("listing_offset"),
        F.col("url").alias("listing_url"),
        F.posexplode("item_links").alias("link_pos", "link_url"),
    ).select("listing_offset", "listing_url", F.col("link_pos").cast("int"), F.col("link_url").alias("url"))


def item_titles(item_pages: DataFrame) -> DataFrame:
    return item_pages.filter(F.col("has_title")).select("url", "final_url", "title")


def item_abstracts(item_pages: DataFrame) -> DataFrame:
    return item_pages.select("url", "abstract")


def item_persistent_urls(item_pages: DataFrame) -> DataFrame:
    return item_pages.select("url", "persistent_url")


def item_collections(item_pages: DataFrame) -> DataFrame:
    return item_pages.select("url", "collections")


def item_authors(item_pages: DataFrame) -> DataFrame:
    return item_pages.select("url", "authors_raw")


def full_record_links(item_pages: DataFrame, latest: DataFrame) -> DataFrame:
    """Each item page's full-record link and whether that page was captured."""
    captured = latest.select(F.col("url").alias("full_record_url"), F.lit(True).alias("hit"))
    return (
        item_pages.select("url", "full_record_url")
        .join(captured, "full_record_url", "left")
        .select(
            "url",
            "full_record_url",
            F.when(F.col("full_record_url").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce(F.col("hit"), F.lit(False)))
            .alias("full_record_captured"),
        )
    )


def metadata_rows(full_pages: DataFrame) -> DataFrame:
    """One row per table row of every full-record page, in page order."""
    return full_pages.select("url", F.explode("metadata").alias("m")).select(
        "url",
        F.col("m.row_pos").alias("row_pos"),
        F.col("m.in_export_table").alias("in_export_table"),
        F.col("m.cells").alias("cells"),
        F.col("m.label").alias("label"),
        F.col("m.value_text").alias("value_text"),
        F.col("m.value_own_text").alias("value_own_text"),
    )


def attachment_links(item_pages: DataFrame, full_pages: DataFrame) -> DataFrame:
    """File links of each item: those of its full record, or the item page's own
    when the full record lists none or was not captured. Numbered from 1."""
    primary = full_pages.select(F.col("url").alias("full_record_url"), "primary_links")
    chosen = item_pages.select("url", "full_record_url", "fallback_links").join(
        primary, "full_record_url", "left"
    )
    use_primary = F.coalesce(F.size("primary_links") > 0, F.lit(False))
    return chosen.select(
        F.col("url").alias("item_page_url"),
        F.when(use_primary, F.lit("full_record")).otherwise(F.lit("item")).alias("source"),
        F.posexplode(F.when(use_primary, F.col("primary_links")).otherwise(F.col("fallback_links"))).alias(
            "pos", "link"
        ),
    ).select(
        "item_page_url",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("link").alias("url"),
        "source",
    )


def link_item_pages(links: DataFrame, latest_pages: DataFrame) -> DataFrame:
    """Attach each listing link to the latest capture of its target page and that
    page to the latest capture of its full record."""
    target = latest_pages.select(
        F.col("url"),
        F.col("capture_id").alias("item_capture_id"),
        F.col("final_url").alias("item_url"),
        F.col("full_record_url"),
    )
    full = latest_pages.select(
        F.col("url").alias("full_record_url"), F.col("capture_id").alias("full_record_capture_id")
    )
    return links.join(target, "url", "left").join(full, "full_record_url", "left").select(
        "listing_offset", "listing_url", "link_pos", "url", "item_capture_id", "item_url",
        "full_record_url", "full_record_capture_id",
    )
