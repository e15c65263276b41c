"""Raw responses of a fetch run, as rows of the tables that a harvest reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.operators.snapshots import is_outage

#: What counts as an outage when an attachment request ends there.
OUTAGE_ERROR = "maintenance page"


def _complete() -> Column:
    """The body arrived and is not shorter than the server declared."""
    return F.col("body").isNotNull() & (F.octet_length("body") >= F.coalesce("declared_bytes", F.lit(0)))


def is_good() -> Column:
    """Answered with status 200 and a whole body that is not the maintenance page."""
    answered = (F.col("http_status") == 200) & F.col("error").isNull() & ~is_outage(F.col("final_url"))
    return F.coalesce(answered & _complete(), F.lit(False))


def as_captures(responses: DataFrame) -> DataFrame:
    """Good page responses as captures."""
    return responses.filter((F.col("kind") == "page") & is_good()).select(
        F.col("response_id").alias("capture_id"),
        "url",
        "final_url",
        "http_status",
        F.decode("body", "UTF-8").alias("html"),
        F.col("requested_at").alias("fetched_at"),
        F.col("received_at").alias("ingested_at"),
    )


def as_attempts(responses: DataFrame) -> DataFrame:
    """Every attachment response as a row of the download log. One that looks successful but
    isn't good gets an error text, since the log counts status 200 without error as success."""
    why = F.when(is_good(), None).when(is_outage(F.col("final_url")), OUTAGE_ERROR).when(~_complete(), "incomplete body")
    return responses.filter("kind = 'attachment'").select(
        F.col("response_id").alias("attempt_id"),
        "url",
        F.col("requested_at").alias("fetched_at"),
        F.col("http_status").alias("status_code"),
        "declared_bytes",
        F.octet_length("body").cast("long").alias("received_bytes"),
        F.coalesce("error", why).alias("error"),
        F.col("received_at").alias("logged_at"),
    )


def latest_bodies(responses: DataFrame) -> DataFrame:
    """(url, body_bytes, response_id): the latest good response of each attachment URL."""
    order = F.struct("requested_at", "response_id")
    good = responses.filter((F.col("kind") == "attachment") & is_good())
    return good.groupBy("url").agg(F.max_by(F.struct(F.octet_length("body").cast("long").alias("bytes"), "response_id"), order).alias("last")).select(
        "url", F.col("last.bytes").alias("body_bytes"), F.col("last.response_id").alias("response_id")
    )


def files_to_store(attachments: DataFrame, responses: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Rows for the attachment store: the latest good body of each attachment URL under every
    path that has no file yet. ``attachments`` has url and path."""
    free = attachments.filter(F.col("url").isNotNull()).select("url", "path").dropDuplicates(["path"])
    free = free.join(stored_files.select("path"), "path", "left_anti")
    chosen = free.join(latest_bodies(responses), "url")
    bodies = responses.select("response_id", "body", "received_at").dropDuplicates(["response_id"])
    return chosen.join(bodies, "response_id").select(
        "path", F.col("body_bytes").alias("size_bytes"), F.col("body").alias("content"), F.col("received_at").alias("stored_at")
    )
