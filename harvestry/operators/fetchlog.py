"""Analyses of the attachment download log and the attachment store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import extension, transfer_status
from harvestry.operators.attachments import distinct_attempts, is_success


def retry_candidates(fetch_log: DataFrame, as_of=None, max_attempts: int = 823, wait_s: int = 420) -> DataFrame:
    """URLs worth another try: never succeeded, attempts left, waited long enough.

    ``as_of`` defaults to the newest attempt in the log, as a scalar subquery.
    """
    attempts = distinct_attempts(fetch_log)
    cutoff = F.lit(as_of) if as_of is not None else attempts.select(F.max("fetched_at")).scalar()
    per_url = attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.bool_or(is_success()).alias("ever_ok"),
    )
    return per_url.filter(
        ~F.col("ever_ok")
        & (F.col("attempts") < max_attempts)
        & (F.col("last_attempt_at") <= cutoff - F.make_dt_interval(secs=F.lit(wait_s)))
    ).select("url", "attempts", "last_attempt_at")


def transfer_status_text(fetch_log: DataFrame) -> DataFrame:
    return distinct_attempts(fetch_log).select(
        "attempt_id", transfer_status(F.col("status_code"), F.col("received_bytes"), F.col("declared_bytes")).alias("status")
    )


def incomplete_downloads(fetch_log: DataFrame) -> DataFrame:
    """Attempts answered 200 that ended in a transport error or fell short."""
    short = F.col("received_bytes") < F.col("declared_bytes")
    return (
        distinct_attempts(fetch_log)
        .filter((F.col("status_code") == 200) & (F.col("error").isNotNull() | F.coalesce(short, F.lit(False))))
        .select(
            "attempt_id", "url", "declared_bytes", "received_bytes",
            (F.col("declared_bytes") - F.col("received_bytes")).alias("missing_bytes"),
        )
    )


def download_volume_by_day(fetch_log: DataFrame) -> DataFrame:
    return (
        distinct_attempts(fetch_log)
        .filter(is_success())
        .groupBy(F.to_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.coalesce(F.sum("received_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            F.countDistinct("url").alias("distinct_urls"),
        )
    )


def attempt_outcome():
    return (
        F.when(F.col("status_code").isNull(), F.lit("transport_error"))
        .when((F.col("status_code") == 200) & F.col("error").isNull(), F.lit("success"))
        .when(F.col("status_code") == 200, F.lit("incomplete"))
        .otherwise(F.lit("http_error"))
    )


def fetch_outcomes_by_day(fetch_log: DataFrame) -> DataFrame:
    return (
        distinct_attempts(fetch_log)
        .groupBy(F.to_date("fetched_at").alias("day"), attempt_outcome().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def most_retried_urls(fetch_log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` URLs with the most attempts (ties by URL), ranked from 1.

    The per-URL aggregate is distributed; only its ``top`` rows are ranked.
    """
    per_url = distinct_attempts(fetch_log).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(is_success(), 1).otherwise(0)).cast("bigint").alias("successes"),
    )
    leaders = per_url.orderBy(F.col("attempts").desc(), F.col("url").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("url").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "url", "attempts", "successes")


def approx_attachment_size_quantiles(fetch_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail sizes of downloaded attachments per extension.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy its rank error is at most 1/10000 of the group size.
    """
    ok = distinct_attempts(fetch_log).filter(is_success() & F.col("received_bytes").isNotNull())
    q = F.percentile_approx("received_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        ok.withColumn("ext", extension(F.col("url")))
        .groupBy("ext")
        .agg(F.count(F.lit(1)).alias("downloads"), q.alias("q"))
        .select(
            "ext", "downloads",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def partial_stored_files(stored_files: DataFrame) -> DataFrame:
    stored_bytes = F.octet_length("content").cast("bigint")
    return stored_files.filter(stored_bytes != F.col("size_bytes")).select(
        "path", "size_bytes", stored_bytes.alias("stored_bytes")
    )


# Reference SQL (DuckDB) for the functions above; fetch_log and stored_files
# are views under their names. Exact copies of a log row count once.
_ATTEMPTS = "(SELECT DISTINCT * FROM fetch_log)"
_OK = "(status_code = 200 AND error IS NULL)"

RETRY_CANDIDATES_SQL = f"""
WITH per_url AS (
  SELECT url, COUNT(*) AS attempts, MAX(fetched_at) AS last_attempt_at,
    COALESCE(BOOL_OR(COALESCE({_OK}, false)), false) AS ever_ok
  FROM {_ATTEMPTS} GROUP BY url
)
SELECT url, attempts, last_attempt_at FROM per_url
WHERE NOT ever_ok AND attempts < 823
  AND last_attempt_at <= (SELECT MAX(fetched_at) FROM fetch_log) - INTERVAL 420 SECOND
"""

TRANSFER_STATUS_TEXT_SQL = f"""
SELECT attempt_id,
  CASE WHEN status_code IS NULL THEN NULL
       WHEN status_code = 200 AND declared_bytes IS NULL
         THEN printf('%.2f MB descargados de tamaño desconocido', COALESCE(received_bytes, 0)::DOUBLE / 1048576)
       WHEN status_code = 200
         THEN printf('%.2f MB descargados de %.2f MB', COALESCE(received_bytes, 0)::DOUBLE / 1048576,
                     declared_bytes::DOUBLE / 1048576)
       ELSE 'Error al descargar el archivo: ' || status_code::VARCHAR END AS status
FROM {_ATTEMPTS}
"""

INCOMPLETE_DOWNLOADS_SQL = f"""
SELECT attempt_id, url, declared_bytes, received_bytes, declared_bytes - received_bytes AS missing_bytes
FROM {_ATTEMPTS}
WHERE status_code = 200 AND (error IS NOT NULL OR COALESCE(received_bytes < declared_bytes, false))
"""

DOWNLOAD_VOLUME_BY_DAY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day, COUNT(*) AS downloads,
  CAST(COALESCE(SUM(received_bytes), 0) AS BIGINT) AS bytes, COUNT(DISTINCT url) AS distinct_urls
FROM {_ATTEMPTS} WHERE {_OK} GROUP BY 1
"""

FETCH_OUTCOMES_BY_DAY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day,
  CASE WHEN status_code IS NULL THEN 'transport_error'
       WHEN status_code = 200 AND error IS NULL THEN 'success'
       WHEN status_code = 200 THEN 'incomplete' ELSE 'http_error' END AS outcome,
  COUNT(*) AS attempts
FROM {_ATTEMPTS} GROUP BY 1, 2
"""

MOST_RETRIED_URLS_SQL = f"""
WITH per_url AS (
  SELECT url, COUNT(*) AS attempts, CAST(SUM(CASE WHEN {_OK} THEN 1 ELSE 0 END) AS BIGINT) AS successes
  FROM {_ATTEMPTS} GROUP BY url
)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, url) AS INTEGER) AS rank, url, attempts, successes
FROM per_url ORDER BY attempts DESC, url LIMIT 20
"""

PARTIAL_STORED_FILES_SQL = """
SELECT path, size_bytes, CAST(octet_length(content) AS BIGINT) AS stored_bytes
FROM stored_files WHERE octet_length(content) <> size_bytes
"""
