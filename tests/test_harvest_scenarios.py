"""Harvest rules on small made-up sites: duplicates, known items, redirects,
late pages and outages. Batch and streaming results are checked against the
plain-Python rules."""

import datetime
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from harvestry.plans import queries as q
from harvestry.sources.tables import PRIOR_SHEET_SCHEMA

SITE = "https://repo.example.org"
MAINT = "https://repositorio.example.edu/maintenance.html"


def listing(offset, handles):
    # Made-up listing page in the repository's markup.
    links = "".join(f"<h4 class='artifact-title'><a href='/handle/1/{h}'>x</a></h4>" for h in handles)
    return f"<div class='col-xs-12 col-sm-12 col-md-9 main-content'>{links}</div>"


def item(title, full=True):
    # Made-up item page.
    fr = "<div class='simple-item-view-show-full item-page-field-wrapper table'><a href='?show=full'>f</a></div>"
    return f"<h2 class='page-header first-page-header'>{title}</h2>" + (fr if full else "")


def full(ident):
    # Made-up full-record page.
    return (
        "<table class='ds-includeSet-table'><tr><td class='label-cell'>dc.identifier</td>"
        f"<td class='word-break'>{ident}</td></tr></table>"
    )


def t(day, hour=0):
    return datetime.datetime(2026, 3, day, hour)


def capture(cid, url, html, fetched, ingested=None, status=200, final=None):
    return {
        "capture_id": cid, "url": url, "final_url": final or url, "http_status": status, "html": html,
        "fetched_at": fetched, "ingested_at": ingested or fetched,
    }


def write_site(rows, prior=()):
    root = tempfile.mkdtemp(prefix="site-", dir="/tmp")
    schema = pa.schema([
        ("capture_id", pa.int64()), ("url", pa.string()), ("final_url", pa.string()), ("http_status", pa.int32()),
        ("html", pa.string()), ("fetched_at", pa.timestamp("us")), ("ingested_at", pa.timestamp("us")),
    ])
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{root}/snapshots.parquet")
    names = [f.name for f in PRIOR_SHEET_SCHEMA.fields]
    sheet = [{n: r.get(n, "") for n in names} for r in prior]
    fields = [pa.field("indice", pa.int64())] + [pa.field(n, pa.string()) for n in names[1:]]
    pq.write_table(pa.Table.from_pylist(sheet, pa.schema(fields)), f"{root}/prior_sheet.parquet")
    return root


def browse(offset):
    return f"{SITE}/browse?type=title&offset={offset}"


def handle(h, show=False):
    return f"{SITE}/handle/1/{h}" + ("?show=full" if show else "")


@pytest.fixture(scope="module")
def site():
    rows = [
        capture(1, browse(0), listing(0, [1, 2, 3, 4]), t(1)),
        capture(2, browse(20), listing(20, [5, 2, 6, 7]), t(1)),
        # titles 'A', 'a', 'A': the third repeats the first exactly
        capture(3, handle(1), item("A"), t(2)), capture(4, handle(1, True), full("X/1"), t(2)),
        capture(5, handle(2), item("a"), t(2)), capture(6, handle(2, True), full("X/2"), t(2)),
        capture(7, handle(3), item("A"), t(2)), capture(8, handle(3, True), full("X/3"), t(2)),
        # item 4: its full record arrives days later
        capture(9, handle(4), item("D"), t(3)), capture(10, handle(4, True), full(""), t(3), ingested=t(9)),
        # item 5 redirects to item 1's address
        capture(11, handle(5), item("E", full=False), t(3), final=handle(1)),
        # item 6: newer capture is an outage, older one is good
        capture(12, handle(6), item("F", full=False), t(3)),
        capture(13, handle(6), "<p>down</p>", t(4), status=503, final=MAINT),
        # item 7 is known to the earlier sheet by title
        capture(14, handle(7), item("Known", full=False), t(3)),
        capture(14, handle(7), item("Known", full=False), t(3)),
    ]
    prior = [{"indice": 7, "titulo": "Known", "url_base": browse(0), "url_repo": f"{SITE}/old/7", "dc_identifier": None}]
    return write_site(rows, prior)


def test_batch_harvest_rules(spark, site):
    got = sorted(tuple(r) for r in q.harvest_catalog(spark, site).collect())
    want = [(c["item_index"], c["listing_offset"], c["link_pos"], c["listing_url"], c["item_url"], c["title"])
            for c in brute.harvest(site)[0]]
    assert got == sorted(want)
    titles = [r[5] for r in got]
    assert titles == ["A", "a", "D", "F"] and got[0][0] == 8
    idents = {r.item_index: r.identifier for r in q.resolve_identifiers(spark, site).collect()}
    assert idents == {8: "X|1", 9: "X|2", 10: "D", 11: None}
