"""The listing walk and the link graph."""

import pytest
from pyspark.sql import functions as F

from harvestry.operators.crawl import chain_depths, listing_pages, relax
from harvestry.session import scratch_dir

TEMPLATE = "https://repo.example.org/browse?type=title&rpp=20&offset={offset}"


def test_listing_walk_bounds(spark):
    first = listing_pages(spark, TEMPLATE, last_offset=100_000).collect()
    assert [r.listing_offset for r in first] == list(range(0, 100_001, 20))
    assert first[1].listing_url.endswith("offset=20")
    assert [r.listing_offset for r in listing_pages(spark, TEMPLATE, 3019, start=3000).collect()] == [3000]
    assert listing_pages(spark, TEMPLATE, 2000, start=3000).count() == 0


def test_snapshots_in_json(spark, tmp_path):
    from conftest import data_dir
    from harvestry.sources.tables import read_snapshots

    root = data_dir("sf0.001")
    read_snapshots(spark, root).drop("html").write.json(str(tmp_path / "snapshots.json"))
    back = read_snapshots(spark, str(tmp_path), fmt="json")
    assert back.count() == read_snapshots(spark, root).count()


@pytest.mark.parametrize("onwards", [1, 9])
def test_depths_along_chains_and_dense_listings(spark, onwards):
    """Page i links to the next pages and back to the one before it."""
    scratch_dir(spark)
    last = 70
    links = [(str(i), str(j)) for i in range(last) for j in (*range(i + 1, min(i + onwards, last) + 1), i - 1) if j >= 0]
    edges = spark.createDataFrame(links, "src string, dst string")
    start = spark.createDataFrame([("0", 0)], "url string, depth long")
    near = chain_depths(start, edges)
    found = relax(near, near, edges.withColumn("w", F.lit(1).cast("long")))
    assert {int(r.url): r.depth for r in found.collect()} == {i: -(-i // onwards) for i in range(last + 1)}
