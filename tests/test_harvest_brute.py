"""The harvest's Spark plans against the plain-Python rules in ``brute``."""

import pytest

import brute
from compare import normalise
from conftest import data_dir
from harvestry.plans import queries as q

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    root = data_dir(request.param)
    rows, failures, pages = brute.harvest(root)
    return root, rows, failures, pages


def test_catalog_rows(spark, case):
    root, rows, _, _ = case
    got = q.harvest_catalog(spark, root).collect()
    want = [(c["item_index"], c["listing_offset"], c["link_pos"], c["listing_url"], c["item_url"], c["title"]) for c in rows]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_catalog_laws(spark, case):
    root, _, _, _ = case
    rows = q.harvest_catalog(spark, root).collect()
    idx = sorted(r.item_index for r in rows)
    assert idx == list(range(idx[0], idx[0] + len(idx))) if idx else True
    assert len({r.item_url for r in rows}) == len(rows)
    assert len({r.title for r in rows}) == len(rows)


def test_failures(spark, case):
    root, _, failures, _ = case
    got = {tuple(r) for r in q.quarantine_failures(spark, root).collect()}
    assert got == failures


def test_identifiers_and_keys(spark, case):
    root, rows, _, pages = case
    idents = brute.identifiers(rows, pages)
    got = {r.item_index: (r.identifier, r.source) for r in q.resolve_identifiers(spark, root).collect()}
    assert got == idents
    keys = brute.storage_keys(rows, idents, brute.table(root, "prior_sheet"))
    got_keys = {r.item_index: (r.base_key, r.storage_key) for r in q.storage_keys(spark, root).collect()}
    assert got_keys == keys


def test_reconcile(spark, case):
    root, rows, _, pages = case
    idents = brute.identifiers(rows, pages)
    keys = brute.storage_keys(rows, idents, brute.table(root, "prior_sheet"))
    want = brute.reconcile(root, rows, pages, keys)
    got = [tuple(r) for r in q.reconcile_attachments(spark, root).collect()]
    assert normalise(got) == normalise(want)


def test_rendered_fields_and_metadata_csv(spark, case):
    root, rows, _, pages = case
    idents = brute.identifiers(rows, pages)
    keys = brute.storage_keys(rows, idents, brute.table(root, "prior_sheet"))
    got = {r.item_index: tuple(r)[1:] for r in q.render_catalog_fields(spark, root).collect()}
    assert got == brute.rendered(rows, pages, keys)
    lines = {tuple(r) for r in q.export_metadata_csv(spark, root).collect()}
    assert lines == brute.export_lines(rows, pages, keys)


def test_catalog_rows_at_larger_scale(spark):
    # Enough rows that the numbering's range bounds come from a sample.
    root = data_dir("sf0.1")
    rows, _, _ = brute.harvest(root)
    got = sorted(tuple(r) for r in q.harvest_catalog(spark, root).collect())
    want = [(c["item_index"], c["listing_offset"], c["link_pos"], c["listing_url"], c["item_url"], c["title"]) for c in rows]
    assert got == sorted(want)
