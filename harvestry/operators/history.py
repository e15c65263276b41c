"""Versions of each item's record, and when each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from harvestry.operators.extract import parse_pages
from harvestry.operators.snapshots import is_outage, page_type, recency, usable_captures
from harvestry.profiles import DEFAULT_PROFILE, SiteProfile

#: What a version records of an item page.
RECORD = ("title", "authors_raw", "abstract", "collections", "persistent_url")


def item_states(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """What each capture of an item page shows, one row per capture_id: item_url, times,
    ``withdrawn`` for an answer 'not found', and the ``RECORD`` fields, null if withdrawn."""
    items = snapshots.withColumn("page_type", page_type(F.col("url"), profile)).filter(F.col("page_type") == "item")
    times = ["capture_id", F.col("final_url").alias("item_url"), "fetched_at", "ingested_at"]
    title = F.when(F.col("has_title"), F.col("title")).alias("title")
    shown = parse_pages(usable_captures(items, profile), profile).select(*times, F.lit(False).alias("withdrawn"), title, *RECORD[1:])
    gone = items.filter((F.col("http_status") == 404) & ~is_outage(F.col("final_url"), profile))
    nothing = [F.lit(None).cast(shown.schema[name].dataType).alias(name) for name in RECORD]
    return shown.unionByName(gone.select(*times, F.lit(True).alias("withdrawn"), *nothing)).dropDuplicates(["capture_id"])


def item_versions(states: DataFrame) -> DataFrame:
    """Each longest run of captures of an item that show the same, as one version:
    (item_url, version, valid_from, valid_to, withdrawn, ``RECORD``).

    Runs are found within each day first. What is left for an item's whole history is one
    capture a day and the changes, so an item captured all the time is spread over tasks.
    """
    shows = F.sha2(F.to_json(F.struct("withdrawn", *RECORD), {"ignoreNullFields": "false"}), 256)
    lean = states.select("item_url", "capture_id", "fetched_at", recency().alias("at"), shows.alias("shows"), F.to_date("fetched_at").alias("day"))

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("shows").over(W.partitionBy(*keys).orderBy("at"))
        return rows.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("shows")))

    by = W.partitionBy("item_url").orderBy("at")
    found = changes(changes(lean, "item_url", "day"), "item_url").select(
        "capture_id",
        F.row_number().over(by).cast("long").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by).alias("valid_to"),
    )
    return states.join(found, "capture_id").select("item_url", "version", "valid_from", "valid_to", "withdrawn", *RECORD)


def records_at(versions: DataFrame, when: Column) -> DataFrame:
    """The records that were valid at ``when``, without withdrawn items. A version of unknown
    start was valid from the beginning."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= when)
    # A later version of unknown start can only follow others of unknown start.
    over = (F.col("valid_to") <= when) | (F.col("valid_to").isNull() & F.col("followed"))
    followed = F.lead("version").over(W.partitionBy("item_url").orderBy("version")).isNotNull()
    return versions.withColumn("followed", followed).filter(begun & ~F.coalesce(over, F.lit(False)) & ~F.col("withdrawn")).drop("followed")
