"""The word index, RIS records and the fetch plan on small hand-written rows, and the fetch
plan of whole folders against sending one URL after another."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from harvestry.operators.attachments import fetch_plan
from harvestry.operators.publish import bibliography, search_index
from harvestry.plans import queries as q
from harvestry.sinks import write_bibliography


def test_search_index_counts_folded_terms(spark):
    rows = [(1, "Año 2020: año-luz", None), (2, "", "LUZ y luz"), (3, None, None)]
    got = {tuple(r) for r in search_index(spark.createDataFrame(rows, "item_index long, title string, abstract string")).collect()}
    assert got == {("ano", 1, 2, 0), ("2020", 1, 1, 0), ("luz", 1, 1, 0), ("luz", 2, 0, 2), ("y", 2, 0, 1)}


def test_bibliography_lines(spark, tmp_path):
    items = spark.createDataFrame(
        [
            (1, "Año\r\nuno", None, None, None, "https://h/1", None),
            (2, "B", ["Ñu, A", "", "Ñu, A", None], "x\ny", "https://doi/2", "https://h/2", "https://h/2?full"),
        ],
        "item_index long, title string, authors_raw array<string>, abstract string, persistent_url string, "
        "item_url string, full_record_url string",
    )
    dates = spark.createDataFrame([(1, "s.f."), (2, "2019-05")], "item_index long, date_issued string")
    meta = [("dc.subject", "b"), ("dc.subject.other", "no"), ("dc.subject", "a"), (None, "no"), ("dc.subject", None)]
    full = spark.createDataFrame([("https://h/2?full", meta)], "url string, metadata array<struct<label:string,value_text:string>>")
    records = bibliography(items, dates, full)
    one = ["TY  - GEN", "TI  - Año uno", "UR  - https://h/1", "ER  - "]
    two = ["TY  - GEN", "TI  - B", "AU  - Ñu, A", "AU  - Ñu, A", "PY  - 2019", "AB  - x y", "KW  - b", "KW  - a",
           "UR  - https://doi/2", "ER  - "]
    assert {r.item_index: r.record for r in records.collect()} == {
        1: "".join(line + "\r\n" for line in one), 2: "".join(line + "\r\n" for line in two)
    }
    late = records.limit(0).unionByName(spark.createDataFrame([(10_000, "late")], records.schema))
    write_bibliography(records.unionByName(late), (tmp_path / "ris").as_uri())
    files = sorted((tmp_path / "ris" / "bibliography").iterdir())
    assert [f.name for f in files] == ["0000000000.ris", "0000000001.ris"]
    assert [f.read_bytes().decode("utf-8") for f in files] == ["".join(line + "\r\n" for line in one + two), "late"]


def sent_one_by_one(urls, interval):
    """(send_order, earliest_send_at) of every (host, free, place, url)."""
    last, count, out = {}, Counter(), {}
    for host, free, _, url in sorted(urls):
        at = max(free, last[host] + interval) if host in last else free
        last[host], count[host] = at, count[host] + 1
        out[url] = (host, count[host], at)
    return out


def test_fetch_plan_waits_and_spaces(spark):
    now = datetime(2026, 5, 1, 12)
    hosts = ["https://u:p@A.example:80/f", "http://b.example?x=", "no-scheme/"]
    names = ["a.example", "b.example", ""]
    links, log, want = [], [], []
    for i in range(60):
        url, free = f"{hosts[i % 3]}{i}", now
        links.append((i // 4, i % 4 + 1, url, "pending" if i % 5 else "failed"))
        if i % 5 == 0:
            log.append((url, now - timedelta(seconds=i * 9)))
            free = max(now, log[-1][1] + timedelta(seconds=420))
        want.append((names[i % 3], free, (i // 4, i % 4 + 1), url))
    links += [(99, 1, "https://a.example/stored", "existing"), (99, 2, None, "lookup_error"), (99, 3, links[0][2], "pending")]
    reconciled = spark.createDataFrame(links, "item_index long, ordinal int, url string, outcome string")
    state = spark.createDataFrame(log, "url string, last_attempt_at timestamp_ntz")
    got = {r.url: tuple(r)[1:] for r in fetch_plan(reconciled, state, F.lit(now).cast("timestamp_ntz")).collect()}
    assert got == sent_one_by_one(want, timedelta(seconds=5))
    without = fetch_plan(reconciled, state.limit(0), F.lit(None).cast("timestamp_ntz")).collect()
    assert len(without) == 60 and {r.earliest_send_at for r in without} == {None}
    orders = defaultdict(list)
    for r in without:
        orders[r.host].append(r.send_order)
    assert all(sorted(o) == list(range(1, 21)) for o in orders.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_cover_all_items(spark, folder):
    root = data_dir(folder)
    items = q.harvest_catalog(spark, root).count()
    assert q.export_bibliography(spark, root).count() == items
    assert {r.url for r in q.attachment_fetch_plan(spark, root).collect()} == {
        r.url for r in q.pending_attachment_urls(spark, root).collect()
    }
    index = q.build_search_index(spark, root)
    assert index.groupBy("term", "item_index").count().filter("count > 1").isEmpty()
    assert index.filter("title_count + abstract_count = 0").isEmpty()
