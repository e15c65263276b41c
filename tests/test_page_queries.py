"""The jobs that read single page fields, and those over their results, on whole folders
against the rules applied row by row."""

import math
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from harvestry.functions.text import url_extension
from harvestry.plans import queries as q


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request):
    root = data_dir(request.param)
    return root, brute.latest_pages(root)


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def rows(df):
    return Counter(map(plain, df.collect()))


def test_item_page_fields(spark, folder):
    root, pages = folder
    items = {url: p for url, p in pages.items() if p["page_type"] == "item"}
    assert rows(q.item_titles(spark, root)) == Counter((u, p["final_url"], p["title"]) for u, p in items.items() if p["has_title"])
    for job, field in (
        (q.item_abstracts, "abstract"), (q.item_collections, "collections"), (q.item_authors, "authors_raw"), (q.item_persistent_urls, "persistent_url"),
    ):
        assert rows(job(spark, root)) == Counter((u, plain(p[field])) for u, p in items.items()), field
    names = ((u, i, name, brute.ascii_name(name)) for u, p in items.items() for i, name in enumerate(p["authors_raw"] or []))
    assert rows(q.normalize_author_names(spark, root)) == Counter(names)


def test_metadata_and_attachment_links(spark, folder):
    root, pages = folder
    fields = ("row_pos", "in_export_table", "cells", "label", "value_text", "value_own_text")
    meta = Counter((u, *(plain(m[f]) for f in fields)) for u, p in pages.items() if p["page_type"] == "full_record" for m in p["metadata"])
    assert rows(q.metadata_rows(spark, root)) == meta

    links = []
    for url, page in pages.items():
        if page["page_type"] == "item":
            full = pages.get(page["full_record_url"]) or {}
            found = full.get("primary_links") or page["fallback_links"]
            source = "full_record" if full.get("primary_links") else "item"
            links += [(url, i + 1, link, source) for i, link in enumerate(found)]
    assert rows(q.attachment_links(spark, root)) == Counter(links)
    urls = {link for _, _, link, _ in links if link is not None}
    assert rows(q.attachment_extensions(spark, root)) == Counter((u, url_extension(u)) for u in urls)
    videos = (".mp4", ".avi", ".mov", ".wmv", ".flv")
    assert rows(q.video_attachments(spark, root)) == Counter((u, u.endswith(videos)) for u in urls)


def test_sheet_titles_that_changed(spark, folder):
    root, pages = folder
    sheet = {(r["indice"], r["url_repo"], r["titulo"]) for r in brute.table(root, "prior_sheet")}
    titles = {u: p["title"] for u, p in pages.items() if p["page_type"] == "item" and p["has_title"]}
    assert rows(q.prior_item_drift(spark, root)) == Counter((i, u, t, titles[u]) for i, u, t in sheet if u in titles and titles[u] != t)


def test_estimates_stay_within_their_error(spark, folder):
    root, _ = folder
    sizes = defaultdict(list)
    for a in {a["attempt_id"]: a for a in brute.table(root, "fetch_log")}.values():
        if a["status_code"] == 200 and a["error"] is None and a["received_bytes"] is not None:
            sizes[url_extension(a["url"])].append(a["received_bytes"])
    got = {r.ext: r for r in q.approx_attachment_size_quantiles(spark, root).collect()}
    assert {ext: r.downloads for ext, r in got.items()} == {ext: len(s) for ext, s in sizes.items()}
    for ext, values in sizes.items():
        values.sort()
        slack = max(1, math.ceil(len(values) / 100))
        for share, value in ((0.5, got[ext].p50), (0.9, got[ext].p90), (0.99, got[ext].p99)):
            rank = math.ceil(share * len(values))
            assert value in values[max(0, rank - 1 - slack) : rank + slack]

    days = defaultdict(set)
    for r in brute.table(root, "snapshots"):
        if r["http_status"] == 200 and r["html"] is not None and r["final_url"] != brute.MAINT and r["fetched_at"]:
            days[r["fetched_at"].date()].add(r["url"])
    got = {r.day: r.urls_est for r in q.approx_distinct_captured_urls_per_day(spark, root).collect()}
    assert got.keys() == days.keys()
    assert all(abs(got[day] - len(urls)) <= 0.02 * len(urls) for day, urls in days.items())


def test_catalog_outputs_agree_with_the_rules(spark, folder):
    root, _ = folder
    items, _, pages = brute.harvest(root)
    keys = brute.storage_keys(items, brute.identifiers(items, pages), brute.table(root, "prior_sheet"))
    rendered = brute.rendered(items, pages, keys)
    dates = {r.item_index: r.date_issued for r in q.resolve_issued_dates(spark, root).collect()}
    assert {i: "No disponible" if d is None else d for i, d in dates.items()} == {i: texts[3] for i, texts in rendered.items()}
    catalog = {r.item_index: r for r in q.catalog_items(spark, root).collect()}
    attachments = Counter(i for i, *_ in brute.reconcile(root, items, pages, keys))
    for c in items:
        row = catalog.pop(c["item_index"])
        assert (row.title, row.item_url, row.storage_key) == (c["title"], c["item_url"], keys[c["item_index"]][1])
        assert (row.date_issued, len(row.attachments)) == (dates[c["item_index"]], attachments[c["item_index"]])
    assert not catalog
    sheet = Counter(r.indice for r in q.wide_sheet_rows(spark, root).select("indice").collect())
    assert sheet == Counter({c["item_index"]: max(1, math.ceil(attachments[c["item_index"]] / 30)) for c in items})
