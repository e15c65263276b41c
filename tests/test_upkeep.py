"""Taking in a fetch run and mending the earlier catalog, against the one-by-one rules."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from harvestry.functions.text import url_extension
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import PageStore
from harvestry.plans.publish import publish
from harvestry.plans.upkeep import continue_harvest, repair_catalog, repair_earlier_attachments, take_in
from harvestry.releases import Releases
from harvestry.session import ship_package
from harvestry.sources.tables import read_responses

FOLDERS = ["sf0.01", "odd"]


def good(r):
    whole = r["body"] is not None and len(r["body"]) >= (r["declared_bytes"] or 0)
    return r["http_status"] == 200 and r["error"] is None and whole and r["final_url"] != brute.MAINT


def with_responses(root, first, idents):
    """A copy of the tables in which the responses are captures and attempts, and the first
    harvest's items are known."""
    path = tempfile.mkdtemp(prefix="taken-in-", dir="/tmp")
    responses = list({r["response_id"]: r for r in brute.table(root, "responses")}.values())
    captures = [
        dict(capture_id=r["response_id"], url=r["url"], final_url=r["final_url"], http_status=200, html=r["body"].decode(),
             fetched_at=r["requested_at"], ingested_at=r["received_at"])
        for r in responses if r["kind"] == "page" and good(r)
    ]
    attempts = [
        dict(attempt_id=r["response_id"], url=r["url"], fetched_at=r["requested_at"], status_code=r["http_status"],
             declared_bytes=r["declared_bytes"], received_bytes=None if r["body"] is None else len(r["body"]),
             error=None if good(r) else r["error"] or "not good", logged_at=r["received_at"])
        for r in responses if r["kind"] == "attachment"
    ]
    prior = brute.table(root, "prior_sheet")
    _, offset = brute.resume(prior)
    known = [
        dict(indice=c["item_index"], titulo=c["title"], url_repo=c["item_url"], dc_identifier=idents[c["item_index"]][0], url_base=f"offset={offset}")
        for c in first
    ]
    for name, rows in (("snapshots", captures), ("fetch_log", attempts), ("prior_sheet", known), ("stored_files", [])):
        old = pq.read_table(f"{root}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(old.to_pylist() + rows, old.schema), f"{path}/{name}.parquet")
    return path, responses


@pytest.mark.parametrize("folder", FOLDERS)
def test_continued_harvest(spark, folder):
    root = data_dir(folder)
    first, _, pages = brute.harvest(root)
    idents = brute.identifiers(first, pages)
    keys = brute.storage_keys(first, idents, brute.table(root, "prior_sheet"))
    grown, responses = with_responses(root, first, idents)
    second, _, later_pages = brute.harvest(grown)
    later_keys = brute.storage_keys(second, brute.identifiers(second, later_pages), brute.table(grown, "prior_sheet"))

    stored = {r["path"]: len(r["content"]) for r in brute.table(root, "stored_files")}
    bodies = {}
    for r in sorted(responses, key=lambda r: (r["requested_at"], r["response_id"])):
        if r["kind"] == "attachment" and good(r):
            bodies[r["url"]] = len(r["body"])
    want = {}
    for rows, own_pages, own_keys, new in ((first, pages, keys, False), (second, later_pages, later_keys, True)):
        files = {}
        for index, ordinal, url, _, path, outcome, _ in brute.reconcile(grown, rows, own_pages, own_keys):
            files.setdefault(index, []).append((ordinal, url, path, outcome, stored.get(path, bodies.get(url))))
        for c in rows:
            i = c["item_index"]
            want[i] = (c["item_url"], c["title"], own_keys[i][1], new, files.get(i, []))
    got = {r.item_index: (*tuple(r)[1:-1], [tuple(a) for a in r.attachments]) for r in continue_harvest(spark, root).collect()}
    assert got == want
    assert any(new for _, _, _, new, _ in want.values())


def test_the_same_responses_again_change_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    ship_package(spark)
    releases = Releases(spark, str(tmp_path / "out"))
    publish(Harvest(PageStore.open(spark, root)), releases)
    before = {r.item_index: r for r in releases.read("catalog").collect()}
    seen = []
    for _ in range(2):
        take_in(spark, root, releases, read_responses(spark, root))
        names = ("catalog", "metadata", "attachments", "bibliography", "failures", "captures", "fetch_log", "stored_files", "pending_pages")
        seen.append({name: sorted(map(repr, releases.read(name).collect())) for name in names})
    assert seen[0] == seen[1]
    after = {r.item_index: r for r in releases.read("catalog").collect()}
    assert len(after) > len(before)
    for index, row in before.items():
        same = [c for c in row.__fields__ if c != "attachments"]
        assert [row[c] for c in same] == [after[index][c] for c in same]
    files = releases.read("stored_files").collect()
    assert files and all(len(f.content) == f.size_bytes for f in files)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_attachments(spark, folder, tmp_path):
    root = data_dir(folder)
    pages = brute.latest_pages(root)
    newest = {}
    for url, p in pages.items():
        if p["page_type"] == "item":
            key = (p["fetched_at"] is not None, p["fetched_at"] or brute.OLDEST, p["ingested_at"], p["capture_id"])
            newest[p["final_url"]] = max(newest.get(p["final_url"], ((), None)), (key, url), key=lambda x: x[0])
    sheet = brute.sheet_rows(brute.table(root, "prior_sheet"))
    want = []
    for index, ident, title, *_, item_url, _, _, files in sheet:
        for ordinal, path, *_ in files:
            if path.strip() not in ("no se pudo descargar el archivo", "no se pudo procesar el documento"):
                continue
            base = brute.base_key(title if ident is None else ident)
            if item_url not in newest:
                want.append((index, item_url, ordinal, None, f"doc/{base}_doc_{ordinal}", "no_page"))
                continue
            page = pages[newest[item_url][1]]
            row = dict(item_index=index, page_url=page["url"], full_record_url=page["full_record_url"])
            all_links = {a[1]: a for a in brute.reconcile(root, [row], pages, {index: (base, base)})}
            found = all_links.get(ordinal)
            want.append((index, item_url, ordinal, found and found[2], f"doc/{base}_doc_{ordinal}", found[5] if found else "lookup_error"))
    got = [tuple(r) for r in repair_earlier_attachments(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    releases = Releases(spark, str(tmp_path / "mended"))
    repair_catalog(spark, root, releases)
    outcome = {(r[0], r[1], r[2]): r for r in want}
    mended = sorted((tuple(r) for r in releases.read("catalog").collect()), key=lambda r: repr(r[:11]))
    earlier = sorted(sheet, key=lambda r: repr(r[:11]))
    assert len(mended) == len(earlier)
    for new, old in zip(mended, earlier, strict=True):
        assert new[:11] == old[:11] and len(new[11]) == len(old[11])
        for entry, before in zip(new[11], old[11], strict=True):
            found = outcome.get((old[0], old[8], before[0]))
            if found is None or found[3] is None or "no se pudo" not in before[1]:
                assert tuple(entry) == before
            else:
                assert (entry.url, entry.ext) == (found[3], url_extension(found[3]))
                assert (entry.path == found[4]) == (found[5] in ("existing", "downloaded"))
