"""Item history, the compacted attachment store and delivered selections, against plain
versions of their rules and on small hand-written rows."""

import unicodedata
from collections import defaultdict
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from harvestry.functions.page_fields import page_fields
from harvestry.operators.history import RECORD, records_at
from harvestry.plans import selection
from harvestry.plans.harvest import Harvest
from harvestry.plans.history import extend_history, item_history
from harvestry.plans.selection import Request, deliver, deliver_selection
from harvestry.plans.storage import compact, compact_attachment_store, stored_files
from harvestry.profiles import DEFAULT_PROFILE
from harvestry.releases import Releases
from harvestry.session import arrow_batch_rows
from harvestry.sources.tables import STORED_FILES_SCHEMA, read_snapshots, read_stored_files

FOLDERS = ["sf0.001", "odd"]


def versions_one_by_one(root):
    captures = defaultdict(dict)
    for r in brute.table(root, "snapshots"):
        if brute.page_type(r["url"]) != "item" or r["final_url"] == brute.MAINT:
            continue
        if r["http_status"] == 404:
            shown = (True, *[None] * len(RECORD))
        elif r["http_status"] == 200 and r["html"] is not None:
            fields = page_fields("item", r["final_url"], r["html"], DEFAULT_PROFILE)
            shown = (False, *(fields.get(name) for name in RECORD))
        else:
            continue
        order = (r["fetched_at"] is not None, r["fetched_at"] or brute.OLDEST, r["ingested_at"], r["capture_id"])
        captures[r["final_url"]][order] = (r["fetched_at"], shown)
    found = {}
    for url, rows in captures.items():
        runs = [next(run) for _, run in groupby((rows[k] for k in sorted(rows)), key=lambda x: x[1])]
        for i, (begin, shown) in enumerate(runs):
            found[url, i + 1] = (begin, runs[i + 1][0] if i + 1 < len(runs) else None, *shown)
    return found


def by_version(versions):
    return {(r.item_url, r.version): tuple(r)[2:] for r in versions.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_history(spark, tmp_path, folder):
    root = data_dir(folder)
    want = versions_one_by_one(root)
    assert by_version(item_history(spark, root)) == want
    assert any(version > 1 for _, version in want)

    # Captures that arrive in another order, some twice, end in the same history.
    releases = Releases(spark, str(tmp_path))
    captures = read_snapshots(spark, root)
    for part in (F.col("capture_id") % 3 == 1, F.col("capture_id") % 3 != 0, F.lit(True)):
        got = extend_history(releases, captures.filter(part))
    assert by_version(got) == want
    states = releases.read("states")
    assert states.count() == states.select("capture_id").distinct().count()


def test_records_at_a_time(spark):
    day = [datetime(2026, 1, d) for d in range(1, 5)]
    rows = [
        ("a", 1, None, None, False, "first"), ("a", 2, None, day[1], False, "second"), ("a", 3, day[1], day[2], True, None),
        ("a", 4, day[2], None, False, "back"), ("b", 1, day[3], None, False, "new"),
    ]
    versions = spark.createDataFrame(rows, "item_url string, version long, valid_from timestamp, valid_to timestamp, withdrawn boolean, title string")
    got = [{r.title for r in records_at(versions, F.lit(d)).collect()} for d in day]
    assert got == [{"second"}, set(), {"back"}, {"back", "new"}]


def test_compacted_store_keeps_first_complete_copy(spark, tmp_path):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [
        ("d", 1, b"x", late), ("b", 1, b"x", early), ("a", 1, b"x", late), ("é", 1, b"x", early),
        ("cut", 5, b"x", datetime(2025, 1, 1)), ("e1", 0, b"", late), ("e0", 0, b"", late), ("alone", 2, b"yz", late),
    ]
    files = spark.createDataFrame(rows, STORED_FILES_SCHEMA)
    releases = Releases(spark, str(tmp_path))
    got = {r.path: (r.kept_path, r.freed_bytes) for r in compact(files, releases).collect()}
    assert got == {
        "d": ("b", 1), "b": ("b", 0), "a": ("b", 1), "é": ("b", 1), "cut": ("cut", 0),
        "e1": ("e0", 0), "e0": ("e0", 0), "alone": ("alone", 0),
    }
    assert compact(files.limit(0), Releases(spark, str(tmp_path / "none"))).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_compacted_store_reads_as_before(spark, tmp_path, folder):
    files = read_stored_files(spark, data_dir(folder))
    releases = Releases(spark, str(tmp_path / "once"))
    paths = compact(files, releases)
    assert sorted(map(tuple, stored_files(releases).collect())) == sorted(map(tuple, files.collect()))
    kept = {r.path for r in releases.read("contents").select("path").collect()}
    assert kept == {r.kept_path for r in paths.collect()}
    again = compact(releases.read("contents"), Releases(spark, str(tmp_path / "twice")))
    assert again.agg(F.sum("freed_bytes")).first()[0] == 0 and again.filter("kept_path != path").isEmpty()
    assert compact_attachment_store(spark, data_dir(folder)).count() == files.count()


def terms(text):
    """Runs of letters and numbers without case and accents, character by character."""
    bare = "".join(c for c in unicodedata.normalize("NFKD", text or "") if unicodedata.category(c) != "Mn").casefold()
    return "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in bare).split()


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivered_selection(spark, tmp_path, folder):
    root = data_dir(folder)
    harvest = Harvest.open(spark, root)
    items = {r.item_index: r for r in harvest.catalog.collect()}
    records = {r.item_index: r.record for r in harvest.bibliography.collect()}
    bodies = {r["path"]: r["content"] for r in brute.table(root, "stored_files") if len(r["content"]) == r["size_bytes"]}

    def year(item):
        head = (item.date_issued or "")[:4]
        return int(head) if len(head) == 4 and head.isascii() and head.isdigit() else None

    def want(test):
        found = {}
        for i, item in items.items():
            if test(item):
                names = [a.path + a.ext for a in item.attachments if a.outcome == "existing" and a.path in bodies]
                found[i] = (item.title, records[i], names, len(item.attachments) - len(names))
        return found

    def delivered(rows):
        return {r.item_index: tuple(r)[1:] for r in rows.collect()}

    default = want(lambda x: "de" in terms(x.title) + terms(x.abstract) and (year(x) or 0) >= 2000)
    assert default and delivered(deliver_selection(spark, root)) == default

    everything = want(lambda x: True)
    target = tmp_path / "all"
    assert delivered(deliver(harvest, Request(), str(target))) == everything
    text = b"".join(f.read_bytes() for f in sorted((target / "bibliography").iterdir()))
    assert text.decode() == "".join(records[i] for i in sorted(records))
    for _, _, names, _ in everything.values():
        for name in names:
            if len(name.rpartition("/")[2].encode()) <= 255:
                assert (target / name).read_bytes() in bodies.values()

    model = next(x for x in items.values() if x.authors_raw and x.collections)
    author, collection = model.authors_raw[0], model.collections[0]
    request = Request(author=" ".join(reversed(author.upper().split())), collection=collection.upper(), year_to=2100)
    some = want(
        lambda x: any(set(terms(author)) <= set(terms(n)) for n in x.authors_raw or [])
        and any(sorted(terms(collection)) == sorted(terms(n)) for n in x.collections or [])
        and year(x) is not None
    )
    assert delivered(deliver(harvest, request, str(tmp_path / "some"))) == some


def test_texts_of_a_selection_are_folded_in_small_batches(spark, monkeypatch):
    sizes, select = [], selection.selected_items

    def selected(items, dates, request):
        sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return select(items, dates, request)

    monkeypatch.setattr(selection, "selected_items", selected)
    with arrow_batch_rows(spark, 10_000):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
        deliver_selection(spark, data_dir("sf0.001"))
    assert sizes == [selection.ITEMS_PER_BATCH]
