"""Fetching with an in-process transport, and the harvest's outputs read back."""

import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from harvestry import sinks
from harvestry.plans.jobs import fetch_pending, run_harvest
from harvestry.sources.fetch import HttpTransport, Response, fetch_urls


def FakeSite():
    """Made-up server answers for the test (a local function, so it is shipped
    to Python workers by value)."""

    def answer(url):
        if url.endswith("/ok"):
            return Response(200, url, 5, b"hello")
        if url.endswith("/short"):
            return Response(200, url, 10, b"hel", "incomplete body: reset")
        if url.endswith("/gone"):
            return Response(404, url, None, b"")
        raise ConnectionError("refused")

    return answer


def test_fetch_records_every_outcome_and_spaces_requests(spark):
    urls = ["https://a.example/ok", "https://a.example/short", "https://a.example/gone", "https://a.example/boom"]
    df = spark.createDataFrame([(u,) for u in urls + urls[:1]], "url string")
    rows = {r.url: r for r in fetch_urls(df, FakeSite(), min_interval_s=0.2).collect()}
    assert len(rows) == 4
    assert (rows[urls[0]].status_code, rows[urls[0]].received_bytes, bytes(rows[urls[0]].content)) == (200, 5, b"hello")
    assert rows[urls[1]].error.startswith("incomplete")
    assert rows[urls[2]].status_code == 404
    assert rows[urls[3]].status_code is None and "refused" in rows[urls[3]].error
    times = sorted(r.fetched_at for r in rows.values() if r.status_code is not None)
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    assert all(g >= 0.19 for g in gaps)


def test_pending_urls_of_a_host_are_spread_over_tasks(spark):
    def answer(url):
        from pyspark import TaskContext

        return Response(200, url, None, str(TaskContext.get().partitionId()).encode())

    work = tempfile.mkdtemp(prefix="fetches-", dir="/tmp")
    fetched = fetch_pending(spark, data_dir("sf0.001"), f"{work}/out", answer, min_interval_s=0.0)
    host = F.split("url", "/")[2]
    tasks = fetched.groupBy(host).agg(F.count("*").alias("urls"), F.countDistinct("content").alias("tasks"))
    largest = tasks.orderBy(F.desc("urls")).first()
    assert largest.urls > 10 and largest.tasks > 1


def test_store_keeps_only_complete_bodies(spark):
    work = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    urls = ["https://a.example/ok", "https://a.example/short", "https://a.example/gone"]
    fetched = fetch_urls(spark.createDataFrame([(u,) for u in urls], "url string"), FakeSite(), 0.0)
    wanted = spark.createDataFrame(
        [(urls[0], "doc/K_doc_1"), (urls[0], "doc/J_doc_2"), (urls[1], "doc/K_doc_2"), (urls[2], "doc/K_doc_3")],
        "url string, path string",
    )
    stored = sinks.store_attachments(fetched, wanted, f"{work}/store", as_files_under=f"{work}/files")
    assert sorted((r.path, r.size_bytes) for r in stored.collect()) == [("doc/J_doc_2", 5), ("doc/K_doc_1", 5)]
    assert open(f"{work}/files/doc/K_doc_1", "rb").read() == b"hello"
    assert not os.path.exists(f"{work}/files/doc/K_doc_2")
    # Running the same store step again stores nothing twice.
    sinks.store_attachments(fetched, wanted, f"{work}/store")
    assert spark.read.parquet(f"{work}/store").count() == 2


def test_large_bodies_pass_in_blocks(spark, tmp_path):
    def opener(url, timeout):
        """A made-up server whose bodies are generated while they are read."""
        import io

        size = 40_000_000

        class Answer(io.RawIOBase):
            status, headers, left = 200, {"Content-Length": str(size)}, size if "cut" not in url else size // 2

            def read(self, most):
                assert 0 < most <= 1 << 16
                block = b"x" * min(most, self.left)
                self.left -= len(block)
                return block

            def geturl(self):
                return url

        return Answer()

    wanted = [("https://a.example/1", "doc/K_doc_1"), ("https://a.example/1", "doc/J_doc_1"), ("https://a.example/cut", "doc/K_doc_2"), (None, "doc/L_doc_1")]
    table = spark.createDataFrame(wanted, "url string, path string")
    rows = {r.url: r for r in sinks.download_files(table, tmp_path.as_uri(), HttpTransport(opener=opener), 0.0).collect()}
    assert {u: (r.received_bytes, r.error, r.content) for u, r in rows.items()} == {
        "https://a.example/1": (40_000_000, None, None), "https://a.example/cut": (20_000_000, "incomplete body", None),
    }
    assert {str(f.relative_to(tmp_path)): f.stat().st_size for f in tmp_path.rglob("*_doc_*")} == {
        "doc/K_doc_1": 40_000_000, "doc/J_doc_1": 40_000_000,
    }
    assert not list(tmp_path.rglob("*.tmp"))


def test_metadata_files(spark):
    work = tempfile.mkdtemp(prefix="meta-", dir="/tmp")
    rows = [("K1", 1, "b|c\r\n"), ("K1", 0, "a\r\n"), ("K2", 0, '""\r\n')]
    sinks.write_metadata_files(spark.createDataFrame(rows, "storage_key string, line_no int, line string"), work)
    assert open(f"{work}/metadato/K1.csv", "rb").read() == b"a\r\nb|c\r\n"
    assert open(f"{work}/metadato/K2.csv", "rb").read() == b'""\r\n'


def test_metadata_of_keys_too_long_for_a_file_name(spark):
    work = tempfile.mkdtemp(prefix="meta-long-", dir="/tmp")
    rows = [("K" * 251, 0, "a\r\n"), ("K" * 252, 0, "b\r\n")]
    sinks.write_metadata_files(spark.createDataFrame(rows, "storage_key string, line_no int, line string"), work)
    assert os.listdir(f"{work}/metadato") == ["K" * 251 + ".csv"]
    assert [r.line for r in spark.read.parquet(f"{work}/metadato_long_keys").collect()] == ["b\r\n"]


@pytest.fixture(scope="module")
def harvest_run(spark):
    work = tempfile.mkdtemp(prefix="harvest-run-", dir="/tmp")
    root = data_dir("sf0.001")
    out = run_harvest(spark, root, work, wide=True)
    return root, work, out


def test_harvest_run_outputs(spark, harvest_run):
    from harvestry.plans import queries as q

    root, work, out = harvest_run
    catalog = spark.read.parquet(f"{work}/catalog")
    assert catalog.count() == q.harvest_catalog(spark, root).count()
    with_file = catalog.filter(F.col("metadata_path").isNotNull()).count()
    assert len(glob.glob(f"{work}/metadato/*.csv")) == with_file
    sheet = spark.read.option("header", True).option("multiLine", True).csv(f"{work}/sheet")
    rows = catalog.select(F.sum(F.greatest(F.ceil(F.size("attachments") / 30), F.lit(1)))).first()[0]
    assert len(sheet.columns) == 131 and sheet.count() == rows


def test_catalog_append_is_idempotent(spark, harvest_run):
    root, work, _ = harvest_run
    before = spark.read.parquet(f"{work}/catalog").count()
    again = run_harvest(spark, root, work)
    assert again["catalog"].count() == 0
    assert spark.read.parquet(f"{work}/catalog").count() == before


def test_wide_sheet_reads_back(spark, harvest_run):
    from harvestry.sources.sheet import read_catalog

    _, work, _ = harvest_run
    nested = {r.item_index: r for r in read_catalog(spark, f"{work}/catalog").collect()}
    wide = {r.item_index: r for r in read_catalog(spark, f"{work}/sheet", layout="wide").collect()}
    assert wide.keys() == nested.keys()
    for idx, row in nested.items():
        back = wide[idx]
        assert (back.title, back.item_url, back.abstract, back.collections) == (row.title, row.item_url, row.abstract, row.collections)
        kept = [a for a in row.attachments if a.outcome in ("existing", "downloaded")]
        assert [a.path for a in back.attachments if a.path.startswith("doc/")] == [a.path for a in kept]
    assert read_catalog(spark, f"{work}/no-such-table").count() == 0


def test_fetch_spreads_a_host_over_slots(spark):
    urls = [f"https://a.example/ok/{i}/ok" for i in range(12)]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = fetch_urls(df, FakeSite(), min_interval_s=0.05, slots_per_host=3).collect()
    assert sorted(r.url for r in rows) == sorted(urls)
    assert all(r.status_code == 200 for r in rows)


def test_urls_are_encoded_before_sending():
    class Answer(io.BytesIO):
        status, headers = 200, {"Content-Length": "2"}

        def geturl(self):
            return "https://a.example/"

    sent = []
    transport = HttpTransport(opener=lambda url, timeout: sent.append(url) or Answer(b"ok"))
    for url in ("https://a.example/añ o%20b;x=1.pdf?q=ü &r=%C3%A9#part", "https://ñandú.example/a", "http://a.example"):
        assert transport(url).body == b"ok"
    assert sent == [
        "https://a.example/a%C3%B1%20o%20b;x=1.pdf?q=%C3%BC%20&r=%C3%A9", "https://xn--and-6ma2c.example/a", "http://a.example",
    ]
