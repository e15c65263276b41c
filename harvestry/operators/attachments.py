"""Attachments: download attempts per URL, outcomes per link, nested lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import extension, transfer_status
from harvestry.operators.ordering import number_in_order
from harvestry.profiles import STATUS_EXISTING, STATUS_LOOKUP_ERROR


def distinct_attempts(fetch_log: DataFrame) -> DataFrame:
    """Download attempts counted once each, whatever copies reached the log."""
    return fetch_log.dropDuplicates(["attempt_id"])


def is_success():
    """An attempt answered 200 with no transport error (never null)."""
    return F.coalesce((F.col("status_code") == 200) & F.col("error").isNull(), F.lit(False))


def attempt_order():
    return F.struct(F.col("fetched_at"), F.col("attempt_id"))


def fetch_state(attempts: DataFrame) -> DataFrame:
    """One row per URL: attempt counts, last attempt, last success and their texts.

    Grouping by URL is a hash aggregate, so a URL retried very often (one can
    hold a large share of the log) is combined on the map side.
    """
    text = F.when(F.col("status_code").isNull(), F.col("error")).otherwise(
        transfer_status(F.col("status_code"), F.col("received_bytes"), F.col("declared_bytes"))
    )
    ok = is_success()
    return attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("successes"),
        F.min("fetched_at").alias("first_attempt_at"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.max_by(F.col("status_code"), attempt_order()).alias("last_status"),
        F.max_by(text, attempt_order()).alias("last_text"),
        F.max_by(F.when(ok, text), F.when(ok, attempt_order())).alias("success_text"),
    )


def reconcile_attachments(links: DataFrame, stored_files: DataFrame, state: DataFrame) -> DataFrame:
    """Outcome of each attachment link of the new items.

    ``links`` has item_index, ordinal, url and storage_key. Paths already stored
    are 'existing' and need no fetch.
    """
    stored = stored_files.select("path", F.lit(True).alias("stored")).dropDuplicates(["path"])
    path = F.concat(F.lit("doc/"), F.col("storage_key"), F.lit("_doc_"), F.col("ordinal").cast("string"))
    joined = (
        links.withColumn("path", path)
        .join(stored, "path", "left")
        .join(state.select("url", "attempts", "successes", "last_text", "success_text"), "url", "left")
    )
    outcome = (
        F.when(F.col("url").isNull(), F.lit("lookup_error"))
        .when(F.col("stored").isNotNull(), F.lit("existing"))
        .when(F.col("successes") > 0, F.lit("downloaded"))
        .when(F.col("attempts") > 0, F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    status = (
        F.when(F.col("outcome") == "existing", F.lit(STATUS_EXISTING))
        .when(F.col("outcome") == "downloaded", F.col("success_text"))
        .when(F.col("outcome") == "failed", F.col("last_text"))
        .when(F.col("outcome") == "lookup_error", F.lit(STATUS_LOOKUP_ERROR))
    )
    return joined.withColumn("outcome", outcome).select(
        "item_index",
        F.col("ordinal").cast("int"),
        "url",
        F.when(F.col("url").isNull(), F.lit(None).cast("string")).otherwise(extension(F.col("url"))).alias("ext"),
        "path",
        "outcome",
        status.alias("status"),
    )


ATTACHMENT_FIELDS = ("ordinal", "url", "ext", "path", "outcome", "status")


def nest_attachments(items: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Each item's attachments as one list ordered by ordinal; [] when none."""
    lists = reconciled.groupBy("item_index").agg(
        F.array_sort(F.collect_list(F.struct(*ATTACHMENT_FIELDS))).alias("attachments")
    )
    empty = F.array().cast(lists.schema["attachments"].dataType)
    return items.select("item_index").join(lists, "item_index", "left").select(
        "item_index", F.coalesce(F.col("attachments"), empty).alias("attachments")
    )


def pending_attachment_urls(reconciled: DataFrame) -> DataFrame:
    """URLs still to fetch: neither stored nor downloaded, each listed once."""
    return reconciled.filter(F.col("outcome").isin("pending", "failed") & F.col("url").isNotNull()).select("url").distinct()


def _seconds(value: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), value.cast("decimal(18,6)"))


def fetch_plan(
    reconciled: DataFrame, state: DataFrame, as_of: Column, min_interval_s: int = 5, wait_s: int = 420
) -> DataFrame:
    """When each pending URL may be sent: url, host, send_order, earliest_send_at.

    A URL is free at ``as_of``, or ``wait_s`` seconds after its last attempt if that is
    later. A host's URLs go out in the order they are free, then in catalog order, at
    least ``min_interval_s`` seconds apart.

    The n-th URL of a host can't be sent before any earlier one plus the intervals
    between them. Of the URLs that are free at the same time only the first can hold up
    others, so the running maximum needs one row per host and free time, and one host
    with most of the URLs is still numbered by many tasks.
    """
    open_ = F.col("outcome").isin("pending", "failed")
    first = reconciled.filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.min(F.struct("item_index", "ordinal")).alias("first"), F.max(open_).alias("open")
    )
    authority = F.regexp_extract("url", r"://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", ""))
    free = F.greatest(as_of, F.col("last_attempt_at") + _seconds(F.lit(wait_s)))
    urls = (
        first.filter("open")
        .join(state.select("url", "last_attempt_at"), "url", "left")
        .select("url", host.alias("host"), free.alias("free"), "first")
    )
    ranked = number_in_order(urls, ["host", "free", "first", "url"], 0, "rank")
    times = ranked.groupBy("host", "free").agg(F.min("rank").alias("rank_from"))
    per_host = Window.partitionBy("host")
    start = F.min("rank_from").over(per_host)
    held = F.max(F.col("free") - _seconds(F.col("before") * min_interval_s)).over(per_host.orderBy("free"))
    times = times.withColumn("start", start).withColumn("before", F.col("rank_from") - F.col("start"))
    times = times.select(F.col("host").alias("h"), F.col("free").alias("f"), "start", held.alias("held"))
    place = F.col("rank") - F.col("start")
    return ranked.join(times, (F.col("host") == F.col("h")) & F.col("free").eqNullSafe(F.col("f"))).select(
        "url",
        "host",
        (place + 1).alias("send_order"),
        (F.col("held") + _seconds(place * min_interval_s)).alias("earliest_send_at"),
    )
