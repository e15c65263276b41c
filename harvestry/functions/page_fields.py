"""Read the catalog fields out of one captured page.

One function per page type returns plain Python values; the Spark pass in
``harvestry.operators.extract`` runs them over whole tables of pages.
"""

from __future__ import annotations

from harvestry.functions.html_tree import (
    Node,
    own_text,
    parse,
    resolve,
    select,
    select_first,
    stripped_text,
    visible_text,
)
from harvestry.profiles import SiteProfile


def _hrefs(anchors, base):
    return [resolve(base, a.attrs.get("href")) for a in anchors]


def listing_fields(root: Node, base: str, profile: SiteProfile) -> dict:
    return {
        "item_links": _hrefs(select(root, profile.item_links), base),
        "next_links": _hrefs(select(root, profile.next_page_links), base),
    }


def _first_anchor_href(block: Node | None, base: str):
    if block is None:
        return None
    anchor = next((e for e in block.elements() if e.tag == "a"), None)
    if anchor is None:
        return None
    href = anchor.attrs.get("href")
    if href is None or href.strip() == "":
        return None
    return resolve(base, href)


def item_fields(root: Node, base: str, profile: SiteProfile) -> dict:
    title_node = select_first(root, profile.title)
    abstract_node = select_first(root, profile.abstract_block)
    abstract = visible_text(abstract_node) if abstract_node is not None else None
    body = visible_text(abstract_node, skip_headings=True) if abstract_node is not None else None

    links = select(root, profile.collection_links)
    collections = None
    if links:
        collections = [t for t in (visible_text(a) for a in links) if t != ""]

    authors_node = select_first(root, profile.authors_block)
    authors = None
    if authors_node is not None:
        names = (visible_text(d) for d in authors_node.elements() if d.tag == "div")
        authors = [n for n in names if n.strip() != ""]

    full_block = select_first(root, profile.full_record_block)
    full_anchor = None
    if full_block is not None:
        full_anchor = next((e for e in full_block.elements() if e.tag == "a"), None)
    full_url = None
    if full_anchor is not None and full_anchor.attrs.get("href") is not None:
        full_url = resolve(base, full_anchor.attrs.get("href"))

    return {
        "has_title": title_node is not None,
        "title": visible_text(title_node) if title_node is not None else None,
        "abstract": abstract if abstract else None,
        "abstract_body": body if body else None,
        "persistent_url": _first_anchor_href(select_first(root, profile.uri_block), base),
        "collections": collections,
        "authors_raw": authors,
        "full_record_url": full_url,
        "fallback_links": _hrefs(select(root, profile.fallback_files), base),
    }


def _metadata_row(tr: Node, pos: int, in_export: bool, profile: SiteProfile) -> dict:
    tds = tr.child_elements("td")
    label_cell = next((td for td in tds if td.attrs.get("class") == profile.label_class), None)
    label = value_text = value_own = None
    if label_cell is not None:
        label = own_text(label_cell, trim=False)
        siblings = tds[tds.index(label_cell) + 1:]
        value = next((td for td in siblings if td.attrs.get("class") == profile.value_class), None)
        if value is not None:
            value_text = visible_text(value)
            value_own = own_text(value)
    return {
        "row_pos": pos,
        "in_export_table": in_export,
        "cells": [stripped_text(td) for td in tds],
        "label": label,
        "value_text": value_text,
        "value_own_text": value_own,
    }


def full_record_fields(root: Node, base: str, profile: SiteProfile) -> dict:
    export = select_first(root, profile.export_table)
    export_rows = set()
    if export is not None:
        export_rows = {id(e) for e in export.elements() if e.tag == "tr"}
    rows = [
        _metadata_row(tr, pos, id(tr) in export_rows, profile)
        for pos, tr in enumerate(select(root, profile.table_rows))
    ]
    return {
        "has_export_table": export is not None,
        "metadata": rows,
        "primary_links": _hrefs(select(root, profile.primary_files), base),
    }


def page_fields(page_type: str, final_url: str, html: str, profile: SiteProfile) -> dict:
    """All fields of one page of the given type."""
    root = parse(html)
    if page_type == "listing":
        return listing_fields(root, final_url, profile)
    if page_type == "item":
        return item_fields(root, final_url, profile)
    return full_record_fields(root, final_url, profile)
