"""Reports and link tables against plain-Python versions of their rules."""

import pytest

import brute
from conftest import data_dir
from harvestry.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    rows, failures, pages = brute.harvest(root)
    return root, rows, pages


def test_reachable_pages(spark, case):
    root, _, pages = case
    assert {tuple(r) for r in q.reachable_pages(spark, root).collect()} == brute.reachable(pages)


def test_changed_recaptures(spark, case):
    root, _, _ = case
    assert {tuple(r) for r in q.changed_recaptures(spark, root).collect()} == brute.changed_recaptures(root)


def test_title_groups(spark, case):
    root, _, pages = case
    dup, near = brute.title_groups(pages)
    assert {(r.title, r.n_urls, tuple(r.urls)) for r in q.duplicate_title_groups(spark, root).collect()} == dup
    assert {(r.fold_key, tuple(r.titles), r.n_urls) for r in q.near_duplicate_titles(spark, root).collect()} == near


def test_keyword_search(spark, case):
    root, rows, pages = case
    assert {tuple(r) for r in q.search_items_by_keyword(spark, root).collect()} == brute.keyword_matches(rows, pages)


def test_link_tables(spark, case):
    root, _, pages = case
    want = set()
    for u, p in pages.items():
        if p["page_type"] != "listing":
            continue
        for pos, link in enumerate(p["item_links"]):
            target = pages.get(link) if link is not None else None
            fr = target.get("full_record_url") if target else None
            frp = pages.get(fr) if fr else None
            want.add((brute.offset_of(u), u, pos, link, target["capture_id"] if target else None,
                      target["final_url"] if target else None, fr, frp["capture_id"] if frp else None))
    assert {tuple(r) for r in q.link_item_pages(spark, root).collect()} == want
    frl = {(u, p["full_record_url"], None if p["full_record_url"] is None else p["full_record_url"] in pages)
           for u, p in pages.items() if p["page_type"] == "item"}
    assert {tuple(r) for r in q.full_record_links(spark, root).collect()} == frl


def test_issue_years_and_completeness(spark, case):
    root, rows, pages = case
    years = {}
    missing = dict.fromkeys(["authors", "abstract", "collections", "persistent_url", "identifier", "date_issued", "attachments", "metadata_file"], 0)
    idents = brute.identifiers(rows, pages)
    for c in rows:
        page = pages[c["page_url"]]
        fr = pages.get(c["full_record_url"]) if c["full_record_url"] else None
        dates = [m for m in (fr["metadata"] if fr else []) if m["label"] == "dc.date.issued" and m["value_text"] is not None]
        date = dates[0]["value_own_text"] if dates else None
        year = int(date[:4]) if date and len(date) >= 4 and date[:4].isascii() and date[:4].isdigit() else None
        years[year] = years.get(year, 0) + 1
        primary = fr["primary_links"] if fr else []
        links = primary if primary else page["fallback_links"]
        for field, gone in [("authors", page["authors_raw"] is None), ("abstract", page["abstract"] is None),
                            ("collections", page["collections"] is None), ("persistent_url", page["persistent_url"] is None),
                            ("identifier", idents[c["item_index"]][0] is None), ("date_issued", date is None),
                            ("attachments", not links), ("metadata_file", not (fr and fr["has_export_table"]))]:
            missing[field] += int(gone)
    assert {tuple(r) for r in q.items_per_issued_year(spark, root).collect()} == set(years.items())
    got = {r.field: (r.missing, r.total) for r in q.catalog_field_completeness(spark, root).collect()}
    assert got == {k: (v, len(rows)) for k, v in missing.items()}
