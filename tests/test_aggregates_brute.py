"""Catalog aggregates against plain-Python versions built on the harvest rules."""

from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from harvestry.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    rows, _, pages = brute.harvest(root)
    prior = brute.table(root, "prior_sheet")
    idents = brute.identifiers(rows, pages)
    keys = brute.storage_keys(rows, idents, prior)
    recon = brute.reconcile(root, rows, pages, keys)
    return root, rows, pages, prior, idents, keys, recon


def names_of(rows, pages):
    """item_index -> ASCII author names (empty kept), from the item pages."""
    return {c["item_index"]: [brute.ascii_name(a) for a in (pages[c["page_url"]]["authors_raw"] or [])] for c in rows}


def test_key_and_identifier_reports(spark, case):
    root, rows, _, prior, idents, keys, _ = case
    taken = {brute.base_key(r["dc_identifier"] if r["dc_identifier"] is not None else r["titulo"]) for r in prior}
    groups = defaultdict(list)
    for idx, (base, key) in keys.items():
        groups[base].append((idx, key))
    want = set()
    for base, members in groups.items():
        if len(members) >= 2 or base in taken or base == "":
            want.add((base, tuple(sorted(i for i, _ in members)), base in taken, sum(k != base for _, k in members)))
    got = {(r.base_key, tuple(r.item_indexes), r.taken_by_prior, r.renamed) for r in q.storage_key_collisions(spark, root).collect()}
    assert got == want
    shared = defaultdict(list)
    for idx, (ident, source) in idents.items():
        if ident is not None and source != "title":
            shared[ident].append((idx, source))
    want = {(i, tuple(sorted(x for x, _ in m)), tuple(sorted({s for _, s in m}))) for i, m in shared.items() if len(m) >= 2}
    assert {(r.identifier, tuple(r.item_indexes), tuple(r.sources)) for r in q.shared_identifiers(spark, root).collect()} == want
    mix = Counter(source for _, source in idents.values())
    assert {tuple(r) for r in q.identifier_source_mix(spark, root).collect()} == set(mix.items())


def test_attachment_reports(spark, case):
    root, rows, pages, _, _, _, recon = case
    per_pair = defaultdict(lambda: [0, set()])
    for idx, _, _, ext, _, outcome, _ in recon:
        per_pair[(ext, outcome)][0] += 1
        per_pair[(ext, outcome)][1].add(idx)
    want = {(e, o, n, len(items)) for (e, o), (n, items) in per_pair.items()}
    assert {tuple(r) for r in q.attachment_type_mix(spark, root).collect()} == want
    counts = Counter(idx for idx, *_ in recon)
    n = {c["item_index"]: counts.get(c["item_index"], 0) for c in rows}
    assert {tuple(r) for r in q.attachments_per_item(spark, root).collect()} == set(Counter(n.values()).items())
    assert {tuple(r) for r in q.items_over_slot_limit(spark, root).collect()} == {(i, k) for i, k in n.items() if k > 30}
    nested = {r.item_index: [tuple(a) for a in r.attachments] for r in q.nest_attachments(spark, root).collect()}
    want_nested = {c["item_index"]: [] for c in rows}
    for idx, ordinal, url, ext, path, outcome, status in sorted(recon, key=lambda x: (x[0], x[1])):
        want_nested[idx].append((ordinal, url, ext, path, outcome, status))
    assert nested == want_nested
    pending = {url for _, _, url, _, _, outcome, _ in recon if url is not None and outcome in ("pending", "failed")}
    assert {r.url for r in q.pending_attachment_urls(spark, root).collect()} == pending


def test_author_and_collection_reports(spark, case):
    root, rows, pages, *_ = case
    names = names_of(rows, pages)
    per_author = defaultdict(set)
    for idx, ns in names.items():
        for a in ns:
            if a:
                per_author[a].add(idx)
    assert {tuple(r) for r in q.author_item_counts(spark, root).collect()} == {(a, len(s)) for a, s in per_author.items()}
    per_coll, coll_authors = defaultdict(set), defaultdict(set)
    for c in rows:
        for coll in set(pages[c["page_url"]]["collections"] or []):
            per_coll[coll].add(c["item_index"])
            coll_authors[coll].update(a for a in names[c["item_index"]] if a)
    assert {tuple(r) for r in q.items_per_collection(spark, root).collect()} == {(k, len(v)) for k, v in per_coll.items()}
    want = {(k, len(coll_authors[k]), len(v)) for k, v in per_coll.items()}
    assert {tuple(r) for r in q.collection_author_counts(spark, root).collect()} == want
    approx = {r.collection: r.authors_est for r in q.approx_distinct_authors_per_collection(spark, root).collect()}
    assert approx.keys() == per_coll.keys()
    for k, est in approx.items():
        exact = len(coll_authors[k])
        assert est == exact if exact == 0 else abs(est - exact) <= 0.05 * exact


def test_page_reports(spark, case):
    root, rows, pages, *_ = case
    subjects = defaultdict(set)
    for c in rows:
        fr = pages.get(c["full_record_url"]) if c["full_record_url"] else None
        for m in (fr["metadata"] if fr else []):
            if m["label"] == "dc.subject" and m["value_text"]:
                subjects[m["value_text"]].add(c["item_index"])
    assert {tuple(r) for r in q.subject_counts(spark, root).collect()} == {(k, len(v)) for k, v in subjects.items()}
    labels = defaultdict(lambda: [set(), 0])
    spellings, url_sets = defaultdict(set), defaultdict(set)
    for url, p in pages.items():
        if p["page_type"] == "full_record":
            for m in p["metadata"]:
                if m["in_export_table"] and m["label"] is not None:
                    labels[m["label"]][0].add(url)
                    labels[m["label"]][1] += 1
        if p["page_type"] == "item" and p["authors_raw"] is not None:
            for raw in p["authors_raw"]:
                spellings[brute.ascii_name(raw)].add(raw)
                url_sets[brute.ascii_name(raw)].add(url)
    assert {tuple(r) for r in q.metadata_label_inventory(spark, root).collect()} == {
        (k, len(u), n) for k, (u, n) in labels.items()
    }
    want = {(a, tuple(sorted(s)), len(url_sets[a])) for a, s in spellings.items() if len(s) >= 2 or a == ""}
    assert {(r.author, tuple(r.spellings), r.pages) for r in q.author_name_variants(spark, root).collect()} == want


def test_pending_pages_and_append(spark, case):
    root, rows, _, prior, *_ = case
    _, failures, _ = brute.harvest(root)
    pending = {}
    for url, kind, error in failures:
        if error == "not_captured" and url is not None:
            pending[url] = "item" if kind == "item" or pending.get(url) == "item" else kind
    assert {tuple(r) for r in q.pending_page_urls(spark, root).collect()} == set(pending.items())
    sheet = {tuple(sorted(r.items())) for r in prior}
    old = [(dict(r)["indice"], dict(r)["titulo"], dict(r)["url_repo"], dict(r)["url_base"], False) for r in sheet]
    new = [(c["item_index"], c["title"], c["item_url"], c["listing_url"], True) for c in rows]
    assert sorted(tuple(r) for r in q.append_items(spark, root).collect()) == sorted(old + new)


def test_earlier_sheet_and_orphans(spark, case):
    root, _, _, prior, _, _, recon = case
    want = brute.sheet_rows(prior)

    def norm(r):
        r = list(r)
        r[3] = tuple(r[3]) if r[3] is not None else None
        r[5] = tuple(r[5]) if r[5] is not None else None
        r[11] = tuple(tuple(a) for a in r[11])
        return tuple(r)

    got = [norm(tuple(r)) for r in q.load_prior_sheet(spark, root).collect()]
    assert sorted(got, key=repr) == sorted((norm(r) for r in want), key=repr)
    used = {p for *_, p, _, _ in [(x[0], x[4], x[5], x[6]) for x in recon]} | {
        a[1].strip() for r in want for a in r[11]
    }
    stored = {(r["path"], r["stored_at"]) for r in brute.table(root, "stored_files")}
    orphans = {(p, t) for p, t in stored if p not in used}
    assert {tuple(r) for r in q.orphan_stored_files(spark, root).collect()} == orphans


def test_sheet_validation(spark, case):
    from harvestry.sources.tables import SHEET_BLOCKS, slot_names

    root, _, _, prior, *_ = case
    copies = Counter(tuple(sorted(r.items())) for r in prior)
    variants = Counter(dict(row)["indice"] for row in copies)
    want = []
    for row, n in copies.items():
        r = dict(row)
        issues = []
        if n > 1:
            issues.append("repeated_row")
        for block in SHEET_BLOCKS:
            slots = [r[c] or "" for c in slot_names(block)]
            while slots and slots[-1] == "":
                slots.pop()
            if slots and len(slots) != len(",".join(slots).split(", ")):
                issues.append("shifted_slots")
                break
        if (r["href_doc_30"] or "") != "":
            issues.append("full_slots")
        if r["dc_date_issued"] == "Error":
            issues.append("bad_date")
        if r["titulo"] == "":
            issues.append("no_title")
        if variants[r["indice"]] > 1:
            issues.append("repeated_index")
        if issues:
            want.append((r["indice"], r["url_repo"], tuple(sorted(issues))))
    got = [(r.item_index, r.item_url, tuple(r.issues)) for r in q.validate_prior_sheet(spark, root).collect()]
    assert sorted(got) == sorted(want)
