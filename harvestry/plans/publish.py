"""Publish what a harvest found, all outputs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.attachments import pending_attachment_urls
from harvestry.operators.crawl import pending_page_urls
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import PageStore
from harvestry.releases import Releases
from harvestry.session import new_scratch_path, ship_package

#: Tables that grow with each harvest, by their property of ``Harvest``.
GROWING = {"catalog": "catalog", "metadata": "metadata_lines", "attachments": "reconciled", "bibliography": "bibliography"}


class Stopped(Exception):
    """A run that was told to break off."""


def publish(harvest: Harvest, releases: Releases, stop_after: str | None = None) -> None:
    """One release with the harvest's new ``catalog`` rows, the ``metadata`` lines,
    ``attachments`` and ``bibliography`` records of these items, all ``failures``, and the
    ``pending_pages`` and ``pending_attachments`` for the next fetch.

    Earlier rows stay as they are. A harvest that knows the published catalog adds nothing
    when it is repeated, and one that broke off adds all. ``stop_after`` names an output
    after which to break off, to try that out.
    """
    draft = releases.draft()
    for table, source in (*GROWING.items(), ("failures", "failures")):
        draft.write(table, getattr(harvest, source), add=table in GROWING)
        if table == stop_after:
            raise Stopped(table)
    draft.write("pending_pages", pending_page_urls(harvest.candidates, harvest.latest_pages))
    draft.write("pending_attachments", pending_attachment_urls(draft.read("attachments")))
    draft.commit()


def records_per_item(releases: Releases) -> DataFrame:
    """How many records each output has of each item: (output, item_index, records).
    Failures belong to no item."""
    found = None
    for table in (*GROWING, "failures"):
        rows = releases.read(table)
        item = F.lit(None).cast("long") if table == "failures" else F.col("item_index")
        counts = rows.select(F.lit(table).alias("output"), item.alias("item_index")).groupBy("output", "item_index").agg(F.count("*").alias("records"))
        found = counts if found is None else found.unionByName(counts)
    return found


def publish_harvest(spark: SparkSession, root: str, stop_after: str | None = None) -> DataFrame:
    """Harvest ``root`` into a fresh folder and count what readers find there. With
    ``stop_after`` a first run breaks off after that output and the harvest is repeated."""
    ship_package(spark)
    releases = Releases(spark, new_scratch_path(spark, "releases"))
    if stop_after is not None:
        try:
            publish(Harvest(PageStore.open(spark, root), releases.read("catalog")), releases, stop_after)
        except Stopped:
            pass
    publish(Harvest(PageStore.open(spark, root), releases.read("catalog")), releases)
    return records_per_item(releases)
