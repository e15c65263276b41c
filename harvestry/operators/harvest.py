"""The harvest: from listing links to new, deduplicated, numbered catalog rows.

Crawl order is ``(listing_offset, link_pos)`` with the listing URL as a final
tie-break. It decides which duplicate survives and which index a row gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.operators.ordering import first_per_key, number_in_order
from harvestry.operators.pages import item_links, listing_offset

CRAWL_ORDER = ["listing_offset", "link_pos", "listing_url"]


def resume_point(prior_sheet: DataFrame) -> DataFrame:
    """One row: the next free index and the listing offset of the last row.

    ``(1, 0)`` for an empty sheet; exact copies of a row change nothing.
    """
    rows = prior_sheet.select("indice", listing_offset(F.col("url_base")).alias("offset"))
    last = F.max_by(F.col("offset"), F.struct(F.col("indice"), F.col("offset")))
    return rows.agg(
        (F.coalesce(F.max("indice"), F.lit(0)) + 1).cast("bigint").alias("next_index"),
        F.coalesce(last, F.lit(0)).cast("bigint").alias("resume_offset"),
    )


def crawl_links(listing_pages: DataFrame, resume_offset: Column) -> DataFrame:
    """Item links of the listing pages at or beyond the resume offset."""
    return item_links(listing_pages).filter(F.col("listing_offset") >= resume_offset)


def resolve_candidates(links: DataFrame, latest_pages: DataFrame) -> DataFrame:
    """Attach each link to its item page and the page's full record, with the
    first reason (if any) the candidate cannot be used."""
    target = latest_pages.select(
        F.col("url"),
        F.lit(True).alias("item_captured"),
        F.col("capture_id").alias("item_capture_id"),
        F.col("final_url").alias("item_url"),
        F.coalesce(F.col("has_title"), F.lit(False)).alias("has_title"),
        F.col("title"),
        F.col("full_record_url"),
        F.col("parse_error").alias("item_parse_error"),
    )
    full = latest_pages.select(
        F.col("url").alias("full_record_url"),
        F.lit(True).alias("full_captured"),
        F.col("capture_id").alias("full_record_capture_id"),
    )
    joined = links.join(target, "url", "left").join(full, "full_record_url", "left")
    reason = (
        F.when(F.col("item_captured").isNull(), F.lit("not_captured"))
        .when(F.col("item_parse_error").isNotNull(), F.lit("parse_error"))
        .when(~F.col("has_title"), F.lit("no_title"))
        .when(F.col("full_record_url").isNotNull() & F.col("full_captured").isNull(), F.lit("full_record_not_captured"))
    )
    return joined.withColumn("failure", reason)


def crawl_failures(listing_pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pages met by the crawl but not usable, one row per (url, page_type)."""
    no_links = listing_pages.filter(F.coalesce(F.size("item_links"), F.lit(0)) <= 0).select(
        "url",
        F.lit("listing").alias("page_type"),
        F.when(F.col("parse_error").isNotNull(), F.lit("parse_error")).otherwise(F.lit("no_links")).alias("error"),
    )
    items = candidates.filter(F.col("failure").isin("not_captured", "parse_error", "no_title")).select(
        "url", F.lit("item").alias("page_type"), F.col("failure").alias("error")
    )
    missing_full = (
        F.col("item_captured").isNotNull() & F.col("full_record_url").isNotNull() & F.col("full_captured").isNull()
    )
    full = candidates.filter(missing_full).select(
        F.col("full_record_url").alias("url"), F.lit("full_record").alias("page_type"), F.lit("not_captured").alias("error")
    )
    return no_links.unionByName(items).unionByName(full).dropDuplicates(["url", "page_type"])


def drop_known(candidates: DataFrame, prior_sheet: DataFrame) -> DataFrame:
    """Drop candidates whose title or item URL the earlier sheet already holds."""
    titles = prior_sheet.select(F.col("titulo").alias("title"))
    urls = prior_sheet.select(F.col("url_repo").alias("item_url"))
    return candidates.join(titles, "title", "left_anti").join(urls, "item_url", "left_anti")


def new_catalog_rows(candidates: DataFrame, prior_sheet: DataFrame, next_index) -> DataFrame:
    """Usable candidates not already known, first per item URL then per title,
    numbered in crawl order from ``next_index``."""
    usable = candidates.filter(F.col("failure").isNull()).select(
        *CRAWL_ORDER,
        F.col("url").alias("page_url"),
        "item_url",
        "title",
        "item_capture_id",
        "full_record_url",
        "full_record_capture_id",
    )
    fresh = drop_known(usable, prior_sheet)
    one_per_url = first_per_key(fresh, "item_url", CRAWL_ORDER)
    one_per_title = first_per_key(one_per_url, "title", CRAWL_ORDER)
    return number_in_order(one_per_title, CRAWL_ORDER, next_index)


# Reference SQL (DuckDB) for ``resume_point`` over the prior_sheet table.
RESUME_POINT_SQL = """
WITH r AS (
  SELECT DISTINCT indice,
    COALESCE(TRY_CAST(regexp_extract(url_base, 'offset=([0-9]+)', 1) AS BIGINT), 0) AS off
  FROM prior_sheet
)
SELECT CAST(COALESCE(MAX(indice), 0) + 1 AS BIGINT) AS next_index,
  CAST(COALESCE((SELECT MAX(off) FROM r WHERE indice = (SELECT MAX(indice) FROM r)), 0) AS BIGINT) AS resume_offset
FROM r
"""

# Reference SQL (DuckDB) for the listing offsets of captured and sheet URLs.
LISTING_OFFSETS_SQL = """
WITH urls AS (
  SELECT url FROM snapshots WHERE contains(url, '/browse?')
  UNION
  SELECT url_base AS url FROM prior_sheet WHERE url_base IS NOT NULL
)
SELECT url, COALESCE(TRY_CAST(regexp_extract(url, 'offset=([0-9]+)', 1) AS BIGINT), 0) AS listing_offset
FROM urls
"""
