"""The link graph of the captured site: pages still to fetch and pages a crawl
can reach from the first listing page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.pages import item_links, listing_offset
from harvestry.session import scratch_dir

#: Jumps between pages that a search may hold, for each of their links.
JUMPS_PER_EDGE = 4


def pending_page_urls(candidates: DataFrame, latest: DataFrame) -> DataFrame:
    """Item and full-record URLs the crawl met but has no usable capture of.

    ``candidates`` comes from ``resolve_candidates``; a URL met both as an item
    link and as a full-record link is an 'item'.
    """
    items = candidates.filter(F.col("item_captured").isNull()).select("url", F.lit("item").alias("page_type"))
    fulls = candidates.filter(
        F.col("item_captured").isNotNull() & F.col("full_record_url").isNotNull() & F.col("full_captured").isNull()
    ).select(F.col("full_record_url").alias("url"), F.lit("full_record").alias("page_type"))
    both = items.unionByName(fulls).filter(F.col("url").isNotNull())
    pending = both.groupBy("url").agg(F.max("page_type").alias("page_type"))
    return pending.join(latest.select("url"), "url", "left_anti")


def link_edges(latest_pages: DataFrame) -> DataFrame:
    """Edges between captured pages: listing → next pages and item links, item → full record."""
    listings = latest_pages.filter(F.col("page_type") == "listing")
    nexts = listings.select(F.col("url").alias("src"), F.explode("next_links").alias("dst"))
    items = item_links(listings).select(F.col("listing_url").alias("src"), F.col("url").alias("dst"))
    fulls = latest_pages.filter(F.col("page_type") == "item").select(
        F.col("url").alias("src"), F.col("full_record_url").alias("dst")
    )
    nodes = latest_pages.select(F.col("url").alias("dst"))
    edges = nexts.unionByName(items).unionByName(fulls).filter(F.col("dst").isNotNull()).distinct()
    return edges.join(nodes, "dst", "left_semi")


def chain_depths(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest hops from the pages of ``start`` (url, depth 0) along ``edges`` (src, dst).

    ``jumps`` leads 1, 2, 4, ... hops on, so the rounds grow with the logarithm of a
    chain's length. With one link onwards from each page, jumps are never more than pages.
    In a denser graph they would be, and the search stops early, with the depths that are
    surely right; ``relax`` finds the others from there.
    """
    jumps, hops = edges.select("src", "dst").distinct().checkpoint(eager=True), 1
    most, reached = JUMPS_PER_EDGE * jumps.count(), start.count()
    dist = start
    while True:
        offers = dist.join(jumps, F.col("url") == F.col("src")).select(F.col("dst").alias("url"), F.col("depth") + hops)
        dist = dist.union(offers).groupBy("url").agg(F.min("depth").alias("depth")).checkpoint(eager=True)
        before, reached = reached, dist.count()
        if reached == before:
            return dist
        onwards = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
        jumps = jumps.join(onwards, "dst").select("src", F.col("end").alias("dst")).filter("src <> dst").distinct()
        jumps, hops = jumps.checkpoint(eager=True), 2 * hops
        if jumps.count() > most:
            return dist


def relax(dist: DataFrame, frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Shortest distances from ``dist`` (url, depth: upper bounds) over weighted
    ``edges`` (src, dst, w), relaxing only from pages whose distance just
    improved, until nothing improves. Every round is checkpointed."""
    while not frontier.isEmpty():
        offers = (
            frontier.select(F.col("url").alias("src"), "depth")
            .join(edges, "src")
            .groupBy(F.col("dst").alias("url"))
            .agg(F.min(F.col("depth") + F.col("w")).alias("offer"))
        )
        improved = (
            offers.join(dist, "url", "left")
            .filter(F.col("depth").isNull() | (F.col("offer") < F.col("depth")))
            .select("url", F.col("offer").alias("depth"))
            .checkpoint(eager=True)
        )
        dist = dist.join(improved.select("url"), "url", "left_anti").unionByName(improved).checkpoint(eager=True)
        frontier = improved
    return dist


def reachable_pages(latest_pages: DataFrame) -> DataFrame:
    """Fewest link hops from the listing page with the smallest offset to every
    captured page it can reach.

    Long paths run through chains of listing pages, whose depths ``chain_depths`` finds in
    few rounds. A relaxation over all edges then reaches item and full-record pages and
    corrects anything that the first step could not see. The result is the exact
    breadth-first depth.
    """
    spark = latest_pages.sparkSession
    scratch_dir(spark)
    edges = link_edges(latest_pages).checkpoint(eager=True)
    kinds = latest_pages.select("url", "page_type")
    listings = kinds.filter(F.col("page_type") == "listing").select("url")
    between_listings = edges.join(listings.select(F.col("url").alias("src")), "src", "left_semi").join(
        listings.select(F.col("url").alias("dst")), "dst", "left_semi"
    )
    offsets = latest_pages.filter(F.col("page_type") == "listing").select(
        "url", listing_offset(F.col("url")).alias("off")
    )
    seed = offsets.agg(F.min_by("url", F.struct("off", "url")).alias("url")).filter(F.col("url").isNotNull())
    start = seed.select("url", F.lit(0).cast("bigint").alias("depth")).checkpoint(eager=True)
    near = chain_depths(start, between_listings)
    weighted = edges.select("src", "dst", F.lit(1).cast("bigint").alias("w"))
    dist = relax(near, near, weighted)
    return dist.join(kinds, "url").select("url", "page_type", "depth")


def listing_pages(spark: SparkSession, template: str, last_offset: int, start: int = 0, step: int = 20) -> DataFrame:
    """Listing URLs to walk: one per offset from ``start`` in steps of ``step``, up to
    ``last_offset``. ``template`` holds ``{offset}``."""
    head, _, tail = template.partition("{offset}")
    return spark.range(start, max(start, last_offset + 1), step).select(
        F.col("id").alias("listing_offset"),
        F.concat(F.lit(head), F.col("id").cast("string"), F.lit(tail)).alias("listing_url"),
    )
