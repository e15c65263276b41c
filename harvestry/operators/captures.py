"""Health of the capture table: outages, late rows, redirects, withdrawals,
gaps in the listing walk and pages that changed between captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.operators.snapshots import (
    distinct_captures,
    is_outage,
    page_type,
    recency,
    usable_captures,
)
from harvestry.profiles import DEFAULT_PROFILE, LISTING_STEP, SiteProfile

DAY_SECONDS = 86400
CAPTURE_COLUMNS = ("capture_id", "url", "final_url", "http_status", "fetched_at", "ingested_at")


def _lag_micros():
    return F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("ingested_at"))


def _whole_seconds(micros):
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def outage_captures_by_day(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    caps = distinct_captures(snapshots, CAPTURE_COLUMNS).filter(F.col("fetched_at").isNotNull())
    return (
        caps.groupBy(F.to_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("all_captures"),
            F.sum(F.when(is_outage(F.col("final_url"), profile), 1).otherwise(0)).cast("bigint").alias("outage_captures"),
        )
        .withColumn("outage_share", F.col("outage_captures") / F.col("all_captures"))
    )


def late_arrivals(snapshots: DataFrame) -> DataFrame:
    caps = distinct_captures(snapshots, CAPTURE_COLUMNS).filter(F.col("fetched_at").isNotNull())
    lag = _lag_micros()
    return caps.filter(lag > F.lit(DAY_SECONDS * 1_000_000)).select(
        "capture_id", "url", "fetched_at", "ingested_at", _whole_seconds(lag).alias("delay_seconds")
    )


def capture_lag_by_page_type(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    caps = distinct_captures(snapshots, CAPTURE_COLUMNS).filter(F.col("fetched_at").isNotNull())
    lag = _whole_seconds(_lag_micros())
    return (
        caps.select(page_type(F.col("url"), profile).alias("page_type"), lag.alias("lag"))
        .groupBy("page_type")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.max("lag").alias("max_lag_seconds"),
            F.sum(F.when(F.col("lag") > DAY_SECONDS, 1).otherwise(0)).cast("bigint").alias("late_captures"),
        )
    )


def redirected_requests(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("final_url") != F.col("url")).select("url", "final_url", "page_type")


def withdrawn_items(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Item pages whose latest real answer (not an outage or timeout) was 404."""
    caps = snapshots.select(*CAPTURE_COLUMNS).filter(
        F.col("http_status").isNotNull()
        & ~is_outage(F.col("final_url"), profile)
        & (page_type(F.col("url"), profile) == "item")
    )
    per_url = caps.groupBy("url").agg(
        F.max_by(F.struct("http_status", "fetched_at"), recency()).alias("last"),
        F.bool_or(F.col("http_status") == 200).alias("had_content"),
    )
    return per_url.filter(F.col("last.http_status") == 404).select(
        "url", F.col("last.fetched_at").alias("fetched_at"), "had_content"
    )


def listing_coverage_gaps(latest_listings: DataFrame, step: int = LISTING_STEP) -> DataFrame:
    """Offsets 0, step, … up to the greatest captured one with no usable capture.

    The range is generated distributed with ``spark.range``; only its upper
    bound, a single number, is read on the driver.
    """
    from harvestry.operators.pages import listing_offset

    spark = latest_listings.sparkSession
    offsets = latest_listings.select(listing_offset(F.col("url")).alias("missing_offset")).distinct()
    top = offsets.agg(F.max("missing_offset")).first()[0]
    if top is None:
        return spark.range(0).select(F.col("id").alias("missing_offset"))
    expected = spark.range(0, top + 1, step).select(F.col("id").alias("missing_offset"))
    return expected.join(offsets, "missing_offset", "left_anti")


def approx_distinct_captured_urls_per_day(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, precision: int = 17) -> DataFrame:
    """Distinct URLs usefully captured per day, by HyperLogLog sketches that
    merge across partitions, with 2 to the power ``precision`` registers each. Small days are
    counted almost exactly."""
    usable = usable_captures(snapshots, profile).filter(F.col("fetched_at").isNotNull())
    return usable.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", precision)).cast("double").alias("urls_est")
    )


def changed_recaptures(item_pages_all: DataFrame) -> DataFrame:
    """Item URLs whose usable captures show two or more (title, abstract) versions."""
    return (
        item_pages_all.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.countDistinct(F.struct("title", "abstract")).alias("versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(F.col("versions") >= 2)
    )


# Reference SQL (DuckDB) for the functions above; snapshots is a view.
_MAINTENANCE = "'https://repositorio.example.edu/maintenance.html'"
_CAPTURES = "(SELECT DISTINCT capture_id, url, final_url, http_status, fetched_at, ingested_at FROM snapshots)"
_LAG_US = "(epoch_us(ingested_at) - epoch_us(fetched_at))"
_PAGE_TYPE = (
    "CASE WHEN contains(url, '/browse?') THEN 'listing' "
    "WHEN suffix(url, '?show=full') THEN 'full_record' ELSE 'item' END"
)

OUTAGE_CAPTURES_BY_DAY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day, COUNT(*) AS all_captures,
  CAST(SUM(CASE WHEN final_url = {_MAINTENANCE} THEN 1 ELSE 0 END) AS BIGINT) AS outage_captures,
  SUM(CASE WHEN final_url = {_MAINTENANCE} THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS outage_share
FROM {_CAPTURES} WHERE fetched_at IS NOT NULL GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT capture_id, url, fetched_at, ingested_at, CAST(floor({_LAG_US} / 1000000.0) AS BIGINT) AS delay_seconds
FROM {_CAPTURES} WHERE fetched_at IS NOT NULL AND {_LAG_US} > 86400000000
"""

CAPTURE_LAG_BY_PAGE_TYPE_SQL = f"""
WITH c AS (
  SELECT {_PAGE_TYPE} AS page_type, CAST(floor({_LAG_US} / 1000000.0) AS BIGINT) AS lag
  FROM {_CAPTURES} WHERE fetched_at IS NOT NULL
)
SELECT page_type, COUNT(*) AS captures, MAX(lag) AS max_lag_seconds,
  CAST(SUM(CASE WHEN lag > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late_captures
FROM c GROUP BY page_type
"""

_LATEST = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, ingested_at DESC, capture_id DESC) AS rn
    FROM (SELECT DISTINCT capture_id, url, final_url, fetched_at, ingested_at FROM snapshots
          WHERE http_status = 200 AND html IS NOT NULL AND final_url <> {_MAINTENANCE})
  ) WHERE rn = 1
"""

REDIRECTED_REQUESTS_SQL = f"""
SELECT url, final_url, {_PAGE_TYPE} AS page_type FROM ({_LATEST}) WHERE final_url <> url
"""

WITHDRAWN_ITEMS_SQL = f"""
WITH c AS (
  SELECT * FROM {_CAPTURES}
  WHERE http_status IS NOT NULL AND final_url <> {_MAINTENANCE}
    AND NOT contains(url, '/browse?') AND NOT suffix(url, '?show=full')
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, ingested_at DESC, capture_id DESC) AS rn
  FROM c
)
SELECT url, fetched_at,
  EXISTS (SELECT 1 FROM c AS c2 WHERE c2.url = r.url AND c2.http_status = 200) AS had_content
FROM r WHERE rn = 1 AND http_status = 404
"""

LISTING_COVERAGE_GAPS_SQL = f"""
WITH o AS (
  SELECT DISTINCT COALESCE(TRY_CAST(regexp_extract(url, 'offset=([0-9]+)', 1) AS BIGINT), 0) AS off
  FROM ({_LATEST}) WHERE contains(url, '/browse?')
), s AS (
  SELECT unnest(generate_series(0, (SELECT MAX(off) FROM o), 20)) AS missing_offset
)
SELECT CAST(missing_offset AS BIGINT) AS missing_offset FROM s
WHERE missing_offset NOT IN (SELECT off FROM o)
"""
