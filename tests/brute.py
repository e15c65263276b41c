"""Plain-Python versions of the harvest rules, one item at a time, for tests.

They read the same Parquet tables with pyarrow and follow each rule literally,
in crawl order, with no joins or aggregates, so they check the Spark plans'
ordering, deduplication, numbering and outcomes independently.
"""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq

from harvestry.functions.page_fields import page_fields
from harvestry.functions.text import url_extension
from harvestry.profiles import DEFAULT_PROFILE

MAINT = DEFAULT_PROFILE.maintenance_url
OLDEST = datetime.min


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def page_type(url):
    if "/browse?" in url:
        return "listing"
    if url.endswith("?show=full"):
        return "full_record"
    return "item"


def offset_of(url):
    m = re.search(r"offset=([0-9]+)", url or "")
    return int(m.group(1)) if m else 0


def latest_pages(root):
    best = {}
    for r in table(root, "snapshots"):
        if r["http_status"] != 200 or r["html"] is None or r["final_url"] == MAINT:
            continue
        key = (r["fetched_at"] is not None, r["fetched_at"] or OLDEST, r["ingested_at"], r["capture_id"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r)
    out = {}
    for url, (_, r) in best.items():
        kind = page_type(url)
        fields = page_fields(kind, r["final_url"], r["html"], DEFAULT_PROFILE)
        out[url] = dict(r, page_type=kind, **fields)
    return out


def resume(prior):
    if not prior:
        return 1, 0
    top = max(r["indice"] for r in prior)
    return top + 1, max(offset_of(r["url_base"]) for r in prior if r["indice"] == top)


def harvest(root):
    """(catalog rows, failures, candidates) by the harvest rules."""
    pages = latest_pages(root)
    prior = table(root, "prior_sheet")
    next_index, resume_offset = resume(prior)
    links = []
    failures = set()
    for url, p in pages.items():
        if p["page_type"] != "listing" or offset_of(url) < resume_offset:
            continue
        if not p["item_links"]:
            failures.add((url, "listing", "no_links"))
        for pos, link in enumerate(p["item_links"]):
            links.append((offset_of(url), pos, url, link))
    links.sort(key=lambda x: (x[0], x[1], x[2]))
    usable = []
    for off, pos, listing_url, link in links:
        page = pages.get(link) if link is not None else None
        if page is None:
            failures.add((link, "item", "not_captured"))
            continue
        fr = page.get("full_record_url")
        if fr is not None and fr not in pages:
            failures.add((fr, "full_record", "not_captured"))
        if not page.get("has_title"):
            failures.add((link, "item", "no_title"))
            continue
        if fr is not None and fr not in pages:
            continue
        usable.append(dict(listing_offset=off, link_pos=pos, listing_url=listing_url, page_url=link,
                           item_url=page["final_url"], title=page["title"], full_record_url=fr))
    titles = {r["titulo"] for r in prior}
    urls = {r["url_repo"] for r in prior}
    rest = [c for c in usable if c["title"] not in titles and c["item_url"] not in urls]
    seen_url, by_url = set(), []
    for c in rest:
        if c["item_url"] not in seen_url:
            seen_url.add(c["item_url"])
            by_url.append(c)
    seen_title, rows = set(), []
    for c in by_url:
        if c["title"] not in seen_title:
            seen_title.add(c["title"])
            rows.append(c)
    for i, c in enumerate(rows):
        c["item_index"] = next_index + i
    return rows, failures, pages


IDENT_LABELS = ("dc.identifier", "dc.identifier.isbn", "dc.identifier.uri")


def identifiers(rows, pages):
    out = {}
    for c in rows:
        fr = c["full_record_url"]
        if fr is None:
            out[c["item_index"]] = (None, None)
            continue
        meta = [m for m in pages[fr]["metadata"] if m["value_text"] is not None]
        hit = None
        for label in IDENT_LABELS:
            found = [m for m in meta if m["label"] == label]
            if found:
                hit = (label, found[0]["value_text"])
                break
        if hit and hit[1] != "":
            out[c["item_index"]] = (hit[1].replace("/", "|"), hit[0])
        else:
            out[c["item_index"]] = (c["title"], "title")
    return out


def base_key(text):
    """Letters, numbers, spaces, hyphens and underscores stay; then spaces at the end go and
    the others become underscores."""
    import unicodedata

    key = ""
    spaces = 0
    for symbol in text:
        if symbol == " ":
            spaces += 1
        elif symbol in ("-", "_") or unicodedata.category(symbol)[0] in ("L", "N"):
            key += "_" * spaces + symbol
            spaces = 0
    return key


def storage_keys(rows, idents, prior):
    taken = {base_key(r["dc_identifier"] if r["dc_identifier"] is not None else r["titulo"]) for r in prior}
    owner = {}
    keys = {}
    for c in sorted(rows, key=lambda c: c["item_index"]):
        ident = idents[c["item_index"]][0]
        base = base_key(ident if ident is not None else c["title"])
        plain = base != "" and base not in taken and base not in owner
        if base not in owner:
            owner[base] = c["item_index"]
        keys[c["item_index"]] = (base, base if plain else f"{base}~{c['item_index']}")
    return keys


def mib(x):
    return f"{round(x / 1048576, 2):.2f}"


def status_text(a):
    if a["status_code"] is None:
        return None
    if a["status_code"] == 200:
        r = mib(a["received_bytes"] or 0)
        if a["declared_bytes"] is None:
            return f"{r} MB descargados de tamaño desconocido"
        return f"{r} MB descargados de {mib(a['declared_bytes'])} MB"
    return f"Error al descargar el archivo: {a['status_code']}"


def reconcile(root, rows, pages, keys):
    attempts = {}
    for a in table(root, "fetch_log"):
        attempts.setdefault(a["url"], {})[a["attempt_id"]] = a
    stored = {r["path"] for r in table(root, "stored_files")}
    out = []
    for c in rows:
        page = pages[c["page_url"]]
        primary = pages[c["full_record_url"]]["primary_links"] if c["full_record_url"] in pages else []
        links = primary if primary else page["fallback_links"]
        for i, url in enumerate(links, start=1):
            path = f"doc/{keys[c['item_index']][1]}_doc_{i}"
            tries = sorted(attempts.get(url, {}).values(), key=lambda a: (a["fetched_at"], a["attempt_id"]))
            ok = [a for a in tries if a["status_code"] == 200 and a["error"] is None]
            if url is None:
                outcome, status = "lookup_error", "Error en la búsqueda de documentos"
            elif path in stored:
                outcome, status = "existing", "Archivo ya existente"
            elif ok:
                outcome, status = "downloaded", status_text(ok[-1])
            elif tries:
                last = tries[-1]
                outcome = "failed"
                status = last["error"] if last["status_code"] is None else status_text(last)
            else:
                outcome, status = "pending", None
            ext = None if url is None else url_extension(url)
            out.append((c["item_index"], i, url, ext, path, outcome, status))
    return out


def stream_harvest(root):
    """Catalog rows of the incremental harvest: captures applied one arrival time
    at a time; after each, the ready candidates are taken in crawl order."""
    caps = {}
    for r in table(root, "snapshots"):
        if r["http_status"] == 200 and r["html"] is not None and r["final_url"] != MAINT:
            caps[r["capture_id"]] = r
    prior = table(root, "prior_sheet")
    next_index, resume_offset = resume(prior)
    urls = {r["url_repo"] for r in prior}
    titles = {r["titulo"] for r in prior}
    latest, parsed, rows = {}, {}, []

    def rec(r):
        return (r["fetched_at"] is not None, r["fetched_at"] or OLDEST, r["ingested_at"], r["capture_id"])

    def fields(r):
        if r["capture_id"] not in parsed:
            parsed[r["capture_id"]] = page_fields(page_type(r["url"]), r["final_url"], r["html"], DEFAULT_PROFILE)
        return parsed[r["capture_id"]]

    order = sorted(caps.values(), key=lambda r: (r["ingested_at"], r["capture_id"]))
    times = sorted({r["ingested_at"] for r in order})
    i = 0
    for t in times:
        while i < len(order) and order[i]["ingested_at"] == t:
            r = order[i]
            if r["url"] not in latest or rec(r) > rec(latest[r["url"]]):
                latest[r["url"]] = r
            i += 1
        cands = []
        for url, r in latest.items():
            if page_type(url) != "listing" or offset_of(url) < resume_offset:
                continue
            for pos, link in enumerate(fields(r)["item_links"]):
                page = latest.get(link) if link is not None else None
                if page is None or page_type(link) != "item":
                    continue
                f = fields(page)
                if not f["has_title"]:
                    continue
                if f["full_record_url"] is not None and f["full_record_url"] not in latest:
                    continue
                cands.append((offset_of(url), pos, url, page["final_url"], f["title"]))
        for off, pos, lurl, item_url, title in sorted(cands):
            if item_url in urls or title in titles:
                continue
            urls.add(item_url)
            titles.add(title)
            rows.append((next_index + len(rows), off, pos, lurl, item_url, title))
    return rows


PLAIN = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 '-")


def ascii_name(raw):
    """What remains in plain characters of a name taken apart into base letters and marks,
    from the first to the last of them that is no space."""
    import unicodedata

    parts = [part for symbol in raw for part in unicodedata.normalize("NFKD", symbol) if part in PLAIN]
    solid = [i for i, part in enumerate(parts) if part != " "]
    return "".join(parts[solid[0] : solid[-1] + 1]) if solid else ""


def rendered(rows, pages, keys):
    out = {}
    for c in rows:
        page = pages[c["page_url"]]
        fr = pages.get(c["full_record_url"]) if c["full_record_url"] else None
        authors = page["authors_raw"]
        colls = page["collections"]
        date = None
        if fr:
            dates = [m for m in fr["metadata"] if m["label"] == "dc.date.issued" and m["value_text"] is not None]
            date = dates[0]["value_own_text"] if dates else None
        has_file = bool(fr and fr["has_export_table"])
        out[c["item_index"]] = (
            "No disponible" if authors is None else "- ".join(ascii_name(a) for a in authors),
            "No disponible" if colls is None else ", ".join(colls),
            page["abstract"] if page["abstract"] is not None else "No disponible",
            date if date is not None else "No disponible",
            page["persistent_url"] if page["persistent_url"] is not None else "No disponible",
            f"metadato/{keys[c['item_index']][1]}.csv" if has_file else "sin meta ruta",
        )
    return out


def export_lines(rows, pages, keys):
    import csv
    import io

    out = set()
    for c in rows:
        fr = pages.get(c["full_record_url"]) if c["full_record_url"] else None
        if not fr or not fr["has_export_table"]:
            continue
        export = [m for m in fr["metadata"] if m["in_export_table"]]
        for i, m in enumerate(export):
            buf = io.StringIO()
            csv.writer(buf, delimiter="|", lineterminator="\r\n").writerow(m["cells"])
            out.add((keys[c["item_index"]][1], i, buf.getvalue()))
    return out


def reachable(pages):
    from collections import deque

    listings = [u for u, p in pages.items() if p["page_type"] == "listing"]
    if not listings:
        return {}
    seed = min(listings, key=lambda u: (offset_of(u), u))
    depth = {seed: 0}
    todo = deque([seed])
    while todo:
        u = todo.popleft()
        p = pages[u]
        if p["page_type"] == "listing":
            targets = list(p["next_links"]) + list(p["item_links"])
        elif p["page_type"] == "item":
            targets = [p["full_record_url"]]
        else:
            targets = []
        for t in targets:
            if t is not None and t in pages and t not in depth:
                depth[t] = depth[u] + 1
                todo.append(t)
    return {(u, pages[u]["page_type"], d) for u, d in depth.items()}


def changed_recaptures(root):
    caps = {}
    for r in table(root, "snapshots"):
        if r["http_status"] == 200 and r["html"] is not None and r["final_url"] != MAINT and page_type(r["url"]) == "item":
            caps[r["capture_id"]] = r
    by_url = {}
    for r in caps.values():
        f = page_fields("item", r["final_url"], r["html"], DEFAULT_PROFILE)
        by_url.setdefault(r["url"], []).append((r, (f["title"], f["abstract"])))
    out = set()
    for url, rows in by_url.items():
        versions = {v for _, v in rows}
        if len(versions) >= 2:
            times = [r["fetched_at"] for r, _ in rows if r["fetched_at"] is not None]
            out.add((url, len(rows), len(versions), min(times) if times else None, max(times) if times else None))
    return out


def title_groups(pages):
    from harvestry.functions.text import fold

    by_title, by_fold = {}, {}
    for p in pages.values():
        if p["page_type"] == "item" and p["has_title"]:
            by_title.setdefault(p["title"], set()).add(p["final_url"])
            by_fold.setdefault(fold(p["title"]), []).append(p)
    dup = {(t, len(u), tuple(sorted(u))) for t, u in by_title.items() if len(u) >= 2}
    near = set()
    for k, ps in by_fold.items():
        titles = sorted({p["title"] for p in ps})
        if len(titles) >= 2:
            near.add((k, tuple(titles), len({p["final_url"] for p in ps})))
    return dup, near


def keyword_matches(rows, pages, term="cion"):
    from harvestry.functions.text import fold

    needle = fold(term, False)
    out = set()
    for c in rows:
        t = needle in fold(c["title"], False)
        ab = pages[c["page_url"]]["abstract"]
        a = ab is not None and needle in fold(ab, False)
        if t or a:
            out.add((c["item_index"], c["title"], "both" if t and a else ("title" if t else "abstract")))
    return out


def sheet_rows(prior):
    """Nested rows of the earlier sheet, one per distinct row, by the sheet rules."""
    from harvestry.sources.tables import SHEET_BLOCKS, slot_names

    def as_list(value, sep):
        if value is None or value == "No disponible":
            return None
        return [] if value == "" else value.split(sep)

    def entries(row, block):
        slots = [row[n] or "" for n in slot_names(block)]
        while slots and slots[-1] == "":
            slots.pop()
        return ",".join(slots).split(", ") if slots else []

    out = []
    for row in {tuple(sorted(r.items())) for r in prior}:
        r = dict(row)
        blocks = {b: entries(r, b) for b in SHEET_BLOCKS}
        n = len(blocks["href_doc"])

        def at(b, i):
            return blocks[b][i] if i < len(blocks[b]) else ""

        atts = tuple((i + 1, at("href_doc", i), at("ext_doc", i), at("doc_urls", i), at("stat_doc", i)) for i in range(n))

        def missing(v):
            return None if v == "No disponible" else v

        out.append((
            r["indice"], r["dc_identifier"], r["titulo"], as_list(r["autores"], "- "), missing(r["abstract"]),
            as_list(r["coleccion"], ", "), missing(r["dc_date_issued"]), r["url_base"], r["url_repo"],
            missing(r["doi"]), None if r["metadato"] == "sin meta ruta" else r["metadato"], atts,
        ))
    return out
