"""Harvest a repository from nothing: ask for pages until none is pending.

The crawl's memory is a set of published tables: every URL that was requested, the pages
and attachments that came back. Each round asks for some URLs that earlier answers named and
nobody has requested yet, and publishes their answers in one step. A crawl that was stopped
goes on with the next round and repeats no request of a finished one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.crawl import listing_pages
from harvestry.operators.extract import parse_pages
from harvestry.operators.ordering import number_in_order
from harvestry.operators.pages import item_links
from harvestry.operators.snapshots import page_type, usable_captures
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import PAGES_PER_BATCH, TableStore, written
from harvestry.plans.publish import publish
from harvestry.profiles import DEFAULT_PROFILE, SiteProfile
from harvestry.releases import Releases
from harvestry.session import arrow_batch_rows, ship_package
from harvestry.sources.fetch import complete_bodies, fetch_urls
from harvestry.sources.tables import FETCH_LOG_SCHEMA, STORED_FILES_SCHEMA

#: Takes requests (url, kind) and returns a row of ``sources.fetch.FETCH_SCHEMA`` for each.
Fetch = Callable[[DataFrame], DataFrame]


class Crawl:
    """A crawl into ``releases``. ``template`` is the listing's URL with ``{offset}``, asked
    for up to ``last_offset``. A round requests at most ``round_urls`` URLs: what a broken-off
    round costs. ``fetch`` speaks to the site, by default over HTTP with a bounded rate."""

    def __init__(
        self, releases: Releases, template: str, last_offset: int, fetch: Fetch = fetch_urls,
        round_urls: int = 100_000, profile: SiteProfile = DEFAULT_PROFILE,
    ):
        self.releases, self.spark, self.fetch = releases, releases.spark, fetch
        self.template, self.last_offset, self.round_urls, self.profile = template, last_offset, round_urls, profile

    def _table(self, name: str, schema) -> DataFrame:
        found = self.releases.read(name)
        return self.spark.createDataFrame([], schema) if found is None else found

    @property
    def requests(self) -> DataFrame:
        return self._table("requests", "url string, kind string, request_id long")

    def harvest(self, catalog: DataFrame | None = None) -> Harvest:
        """The harvest of all pages so far."""
        log = self._table("downloads", FETCH_LOG_SCHEMA).select(*FETCH_LOG_SCHEMA.names)
        return Harvest(TableStore(self.releases.read("pages"), log, self.spark.createDataFrame([], STORED_FILES_SCHEMA), self.profile), catalog)

    def _named(self) -> Iterator[tuple[str, Callable[[], DataFrame]]]:
        """What to request, kind by kind: each follows from the answers to those before it."""
        yield "listing", lambda: listing_pages(self.spark, self.template, self.last_offset).select(F.col("listing_url").alias("url"))
        yield "item", lambda: item_links(self._pages("listing")).select("url")
        yield "full_record", lambda: self._pages("item").select(F.col("full_record_url").alias("url"))
        yield "attachment", lambda: self.harvest().attachment_links.select("url")

    def _pages(self, kind: str) -> DataFrame:
        return self.releases.read("pages").filter(F.col("page_type") == kind)

    def _request_all(self, kind: str, urls: DataFrame) -> None:
        """Request those of ``urls`` that nobody has requested, in rounds. They are listed once,
        in order of URL, so that each round reads only its own part of the list."""
        asked = self.requests
        new = urls.filter(F.col("url").isNotNull()).distinct().join(asked.select("url"), "url", "left_anti")
        first = asked.count() + 1
        listed = written(number_in_order(new, ["url"], first, "request_id").select("url", F.lit(kind).alias("kind"), "request_id"), "to-request")
        for start in range(first, first + listed.count(), self.round_urls):
            self._round(kind, listed.filter(F.col("request_id").between(start, start + self.round_urls - 1)))

    def _round(self, kind: str, urls: DataFrame) -> None:
        """Request ``urls`` (url, kind, request_id) and publish the answers."""
        draft = self.releases.draft()
        requests = draft.write("requests", urls, add=True)
        # A round has a bounded number of URLs, so they may be broadcast.
        answers = self.fetch(requests.select("url", "kind")).join(F.broadcast(requests.select("url", "request_id")), "url")
        if kind == "attachment":
            draft.write("downloads", answers.withColumnsRenamed({"request_id": "attempt_id"}).withColumn("logged_at", F.col("fetched_at")), add=True)
        else:
            captures = draft.write("captures", answers.select(
                F.col("request_id").alias("capture_id"), "url", F.coalesce("final_url", "url").alias("final_url"),
                F.when(F.col("error").isNull(), F.col("status_code")).alias("http_status"),
                F.decode("content", "UTF-8").alias("html"), "fetched_at", F.col("fetched_at").alias("ingested_at"),
            ), add=True)
            usable = usable_captures(captures, self.profile).withColumn("page_type", page_type(F.col("url"), self.profile))
            with arrow_batch_rows(self.spark, PAGES_PER_BATCH):
                draft.write("pages", parse_pages(usable, self.profile), add=True)
        draft.commit()

    def run(self) -> None:
        """Crawl until nothing is pending, then store the attachments under their paths and
        publish the catalog with all that belongs to it."""
        ship_package(self.spark)
        for kind, urls in self._named():
            self._request_all(kind, urls())
        if self.releases.read("catalog") is None:
            publish(self.harvest(), self.releases)
        paths = self.releases.read("attachments").filter(F.col("url").isNotNull()).select("url", "path")
        stored = self._table("stored_files", STORED_FILES_SCHEMA)
        downloads = self.releases.read("downloads")
        if downloads is not None:
            bodies = complete_bodies(downloads).select("url", "content", "fetched_at")
            files = paths.join(stored.select("path"), "path", "left_anti").join(bodies, "url")
            draft = self.releases.draft()
            draft.write("stored_files", files.select("path", F.octet_length("content").cast("long").alias("size_bytes"), "content", F.col("fetched_at").alias("stored_at")), add=True)
            draft.commit()

    def report(self) -> DataFrame:
        """Every requested URL: (url, kind, answered, body_bytes)."""
        pages = self._table("captures", "capture_id long, http_status int")
        files = self._table("downloads", "attempt_id long, status_code int, content binary")
        answers = pages.select(F.col("capture_id").alias("request_id"), F.col("http_status").alias("status"), F.lit(None).cast("long").alias("body_bytes"))
        answers = answers.unionByName(files.select(
            F.col("attempt_id").alias("request_id"), F.col("status_code").alias("status"),
            F.when(F.col("status_code") == 200, F.octet_length("content")).cast("long").alias("body_bytes"),
        ))
        answered = F.coalesce(F.col("status") == 200, F.lit(False)).alias("answered")
        return self.requests.join(answers, "request_id", "left").select("url", "kind", answered, "body_bytes")
