"""Captures: page types, usable captures and the latest good copy per URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.profiles import DEFAULT_PROFILE, SiteProfile


def page_type(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """'listing', 'full_record' or 'item', from the requested URL alone."""
    return (
        F.when(url.contains(profile.listing_marker), F.lit("listing"))
        .when(url.endswith(profile.full_record_suffix), F.lit("full_record"))
        .otherwise(F.lit("item"))
    )


def is_outage(final_url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return final_url == F.lit(profile.maintenance_url)


def usable_captures(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Captures with real content: status 200, some HTML, not the maintenance page.
    A table without the pages tells by ``has_html`` which captures have one."""
    filled = F.col("has_html") if "has_html" in snapshots.columns else F.col("html").isNotNull()
    return snapshots.filter(
        (F.col("http_status") == 200)
        & filled
        & (F.col("final_url") != F.lit(profile.maintenance_url))
    )


def recency(prefix: str = "") -> Column:
    """Sort key of captures of one URL: fetched_at (null oldest), ingested_at, capture_id."""
    fetched = F.col(prefix + "fetched_at")
    return F.struct(
        fetched.isNotNull().alias("has_fetched"),
        fetched.alias("fetched_at"),
        F.col(prefix + "ingested_at").alias("ingested_at"),
        F.col(prefix + "capture_id").alias("capture_id"),
    )


def latest_per_url(captures: DataFrame, columns=("capture_id", "final_url", "fetched_at")) -> DataFrame:
    """The most recent capture of each URL, by ``recency``.

    A hash aggregate with partial aggregation: a URL captured very often is
    reduced on the map side instead of landing whole in one task.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), recency()).alias("best")
    return captures.groupBy("url").agg(best).select("url", *[F.col("best." + c).alias(c) for c in columns])


def latest_snapshots(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per requested URL: its latest usable capture and page type."""
    lean = usable_captures(snapshots, profile).select("capture_id", "url", "final_url", "fetched_at", "ingested_at")
    return latest_per_url(lean).withColumn("page_type", page_type(F.col("url"), profile))


def distinct_captures(snapshots: DataFrame, columns) -> DataFrame:
    """Captures counted once each, whatever copies were delivered."""
    return snapshots.select(*columns).dropDuplicates(["capture_id"])


def without_pages(snapshots: DataFrame) -> DataFrame:
    """Every capture once, with ``has_html`` in place of its page."""
    columns = ("capture_id", "url", "final_url", "http_status", "fetched_at", "ingested_at", "has_html")
    return distinct_captures(snapshots.withColumn("has_html", F.col("html").isNotNull()), columns)


# Reference SQL (DuckDB, tables as views under their names) for tests of the
# functions above.
LATEST_SNAPSHOTS_SQL = """
WITH usable AS (
  SELECT DISTINCT capture_id, url, final_url, fetched_at, ingested_at
  FROM snapshots
  WHERE http_status = 200 AND html IS NOT NULL
    AND final_url <> 'https://repositorio.example.edu/maintenance.html'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, ingested_at DESC, capture_id DESC) AS rn
  FROM usable
)
SELECT url, capture_id, final_url, fetched_at,
  CASE WHEN contains(url, '/browse?') THEN 'listing'
       WHEN suffix(url, '?show=full') THEN 'full_record' ELSE 'item' END AS page_type
FROM ranked WHERE rn = 1
"""
