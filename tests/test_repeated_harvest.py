"""Harvests that add to one output folder while captures keep arriving, on a made-up site."""

import os
import shutil
import tempfile

from test_harvest_scenarios import browse, capture, full, handle, item, listing, t, write_site

from harvestry.plans import pages
from harvestry.plans import queries as q
from harvestry.plans.jobs import run_harvest
from harvestry.sources.tables import FETCH_LOG_SCHEMA, STORED_FILES_SCHEMA


def exported(ident):
    # A made-up full record whose metadata table is exported.
    return full(ident).replace("ds-includeSet-table", "ds-includeSet-table detailtable")


def test_later_pages_get_free_indexes_and_keys(spark):
    rows = [
        capture(1, browse(0), listing(0, [9, 1, 2]), t(1)),
        capture(2, handle(1), item("B"), t(2)), capture(3, handle(1, True), exported("123"), t(2)),
        capture(4, handle(2), item("C"), t(2)), capture(5, handle(2, True), exported("456"), t(2)),
    ]
    late = [capture(6, handle(9), item("X"), t(3)), capture(7, handle(9, True), exported("123"), t(3))]
    root, out = write_site(rows), tempfile.mkdtemp(prefix="out-", dir="/tmp")
    for name, schema in (("fetch_log", FETCH_LOG_SCHEMA), ("stored_files", STORED_FILES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")

    run_harvest(spark, root, out, wide=True)
    folder = f"{out}/metadato"
    before = {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder)}
    # The same folder now holds more captures: a session must not answer from memory.
    shutil.copy(f"{write_site(rows + late)}/snapshots.parquet", f"{root}/snapshots.parquet")
    assert q.harvest_catalog(spark, root).count() == 3
    for _ in range(2):
        run_harvest(spark, root, out, wide=True)
    catalog = spark.read.parquet(f"{out}/catalog").orderBy("item_index").collect()
    assert [(r.item_index, r.title, r.storage_key) for r in catalog] == [(1, "B", "123"), (2, "C", "456"), (3, "X", "123~3")]
    after = {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder)}
    assert before.items() <= after.items()


def test_only_outages_give_no_rows(spark):
    root = write_site([capture(1, browse(0), "<p>down</p>", t(1), status=503)])
    assert q.harvest_catalog(spark, root).count() == 0


def test_only_added_capture_files_are_parsed(spark, monkeypatch):
    parsed, parse = [], pages.parse_pages

    def counting(captures, profile):
        parsed.append(captures.count())
        return parse(captures, profile)

    monkeypatch.setattr(pages, "parse_pages", counting)
    first = [capture(1, browse(0), listing(0, [1]), t(1)), capture(2, handle(1), item("A"), t(2))]
    root = write_site(first)
    os.rename(f"{root}/snapshots.parquet", f"{root}/first.parquet")
    os.mkdir(f"{root}/snapshots.parquet")
    shutil.copy(f"{root}/first.parquet", f"{root}/snapshots.parquet/a.parquet")
    assert [r.title for r in q.item_titles(spark, root).collect()] == ["A"]
    # The same page again with another title.
    later = f"{write_site([capture(3, handle(1), item('B'), t(3))])}/snapshots.parquet"
    shutil.copy(later, f"{root}/snapshots.parquet/b c.parquet")
    assert [r.title for r in q.item_titles(spark, root).collect()] == ["B"]
    assert parsed == [2, 1]
    shutil.copy(f"{write_site(first[:1])}/snapshots.parquet", f"{root}/snapshots.parquet/d.parquet")
    assert pages.PageStore.open(spark, root).parsed.count() == 3
    # A file that is replaced makes what was read from it worthless.
    shutil.copy(f"{write_site(first[:1])}/snapshots.parquet", f"{root}/snapshots.parquet/a.parquet")
    assert pages.PageStore.open(spark, root).parsed.count() == 2
    assert parsed == [2, 1, 1, 3]
