"""End-to-end jobs with side effects: the batch harvest run, fetching and storing.

``run_harvest`` is what a scheduled harvest executes: it reads one input folder,
writes every output of the harvest under ``out`` and returns the tables it
wrote. Fetching is kept outside it, so the harvest itself is a pure function of
its inputs and can be re-run safely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import sinks
from harvestry.operators.attachments import pending_attachment_urls
from harvestry.operators.crawl import pending_page_urls
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import PageStore
from harvestry.plans.publish import publish
from harvestry.releases import Releases
from harvestry.session import new_scratch_path
from harvestry.sources.fetch import HttpTransport, fetch_urls

#: Tasks that share one host's URLs and its request rate: a harvest covers few hosts.
SLOTS_PER_HOST = 4


def run_harvest(spark: SparkSession, root: str, out: str, wide: bool = False) -> dict:
    """Harvest ``root`` into ``out``, adding to what earlier runs put there.

    All results are published in one step under ``out/releases`` (see ``plans.publish``) and
    then written out for other tools: ``failures`` (pages that could not be used, with the
    reason), ``metadato/{key}.csv`` per item, ``bibliography`` (RIS files for reference
    managers), ``attachments`` (each link's outcome), ``pending_pages`` and
    ``pending_attachments`` (inputs of the next fetch), ``catalog`` (nested rows, insert-only)
    and, on request, ``sheet`` (the 131-column CSV). A run that broke off anywhere is completed
    by running it again.
    """
    base = out.rstrip("/")
    releases = Releases(spark, f"{base}/releases")
    publish(Harvest(PageStore.open(spark, root), releases.read("catalog")), releases)
    appended = write_out(releases, base)
    if wide:
        sinks.write_wide_csv(releases.read("catalog"), f"{base}/sheet")
    names = ("failures", "attachments", "pending_pages", "pending_attachments")
    return {"catalog": appended} | {name: releases.read(name) for name in names}


def write_out(releases: Releases, base: str) -> DataFrame:
    """Files and plain tables of the last release. The catalog comes last: items that it lacks
    get all their files, so a run that broke off before is made up for. Returns these items."""
    for name in ("failures", "attachments", "pending_pages", "pending_attachments"):
        releases.read(name).write.mode("overwrite").parquet(f"{base}/{name}")
    fresh = releases.read("catalog")
    earlier = sinks.existing_table(releases.spark, f"{base}/catalog")
    if earlier is not None:
        fresh = fresh.join(earlier.select("item_index"), "item_index", "left_anti")
    new = fresh.select("item_index")
    sinks.write_metadata_files(releases.read("metadata").join(new, "item_index", "left_semi"), base)
    block = F.floor(F.col("item_index") / sinks.RECORDS_PER_FILE)
    records = releases.read("bibliography").withColumn("block", block)
    sinks.write_bibliography(records.join(new.select(block.alias("block")), "block", "left_semi"), base)
    return sinks.append_catalog(fresh, f"{base}/catalog")


def fetch_pending(
    spark: SparkSession, root: str, out: str, transport=None, min_interval_s: float = 1.0, slots_per_host: int = SLOTS_PER_HOST
) -> DataFrame:
    """Fetch the pages and attachments a harvest of ``root`` still needs, and
    write the results once to ``out`` (read them back from there). Each host's
    URLs are spread over ``slots_per_host`` tasks that share its request rate."""
    h = Harvest.open(spark, root)
    urls = pending_page_urls(h.candidates, h.latest_pages).select("url").unionByName(
        pending_attachment_urls(h.reconciled)
    )
    fetch_urls(urls, transport or HttpTransport(timeout_s=30.0), min_interval_s, slots_per_host).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fetch_and_store(
    spark: SparkSession, root: str, store: str, transport=None, min_interval_s: float = 1.0, slots_per_host: int = SLOTS_PER_HOST
) -> DataFrame:
    """Fetch the attachments of new items that are not stored yet and store the
    complete bodies under their paths. Returns the rows stored. Hosts are spread
    over tasks as in ``fetch_pending``."""
    h = Harvest.open(spark, root)
    wanted = h.reconciled.filter(F.col("outcome").isin("pending", "failed") & F.col("url").isNotNull())
    fetched_path = os.path.join(store.rstrip("/") + "_fetches")
    fetch_urls(wanted.select("url"), transport or HttpTransport(timeout_s=30.0), min_interval_s, slots_per_host).write.mode(
        "overwrite"
    ).parquet(fetched_path)
    return sinks.store_attachments(spark.read.parquet(fetched_path), wanted, store)


def fetch_to_files(
    spark: SparkSession, root: str, out: str, transport=None, min_interval_s: float = 1.0, slots_per_host: int = SLOTS_PER_HOST
) -> DataFrame:
    """Download the attachments of new items that are not stored yet into files
    ``out/doc/...``, whatever their size. Returns the attempts, which are added to
    ``out/attempts``."""
    h = Harvest.open(spark, root)
    wanted = h.reconciled.filter(F.col("outcome").isin("pending", "failed")).select("url", "path")
    attempts = new_scratch_path(spark, "attempts")
    sinks.download_files(wanted, out, transport, min_interval_s, slots_per_host).drop("content").write.parquet(attempts)
    spark.read.parquet(attempts).write.mode("append").parquet(f"{out.rstrip('/')}/attempts")
    return spark.read.parquet(attempts)
