"""Value cases of the column functions, evaluated by Spark."""

import pytest
from pyspark.sql import functions as F

from harvestry.functions.text import csv_line, extension, is_video, normalize_author, storage_base, transfer_status
from harvestry.operators.pages import listing_offset


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_author_names(spark):
    raw = ["Núñez, José M.", "O'Higgins-Peña", "O’Brien", "Søren Weiß", "李明", "ﬁona", "Ana\nPaz", "  x  "]
    want = ["Nunez Jose M", "O'Higgins-Pena", "OBrien", "Sren Wei", "", "fiona", "AnaPaz", "x"]
    assert one_column(spark, raw, normalize_author) == want


def test_storage_base(spark):
    raw = ["123|45", "12|345", "http:||hdl.example.org|1|2", " Año 2020: ¿qué? ", "978-3-16", "???"]
    want = ["12345", "12345", "httphdlexampleorg12", "_Año_2020_qué", "978-3-16", ""]
    assert one_column(spark, raw, storage_base) == want


def test_extension(spark):
    cases = {
        "a/Tesis%20final.PDF?sequence=1": ".PDF",
        "a.tar.gz": ".gz",
        "a.pdf;jsessionid=1": ".pdf",
        "n%231.pdf": "",
        ".hidden": "",
        "v1.2/file": "",
        "a.c++": ".c++",
        "100%.pdf": ".pdf",
        "a.": ".",
        "a+b.pdf": ".pdf",
    }
    urls = ["https://h/" + k for k in cases]
    assert one_column(spark, urls, extension) == list(cases.values())


def test_video(spark):
    assert one_column(spark, ["a.mp4", "a.MP4", "a.mp4?x=1", "a.mkv", "b.flv"], is_video) == [True, False, False, False, True]


def test_listing_offset(spark):
    raw = ["?offset=40&offset=60", "?xoffset=007", "?offset=-5", "?page=2", "?offset=-5&offset=6", None]
    assert one_column(spark, raw, listing_offset) == [40, 7, 0, 0, 6, 0]


@pytest.mark.parametrize(
    "code,received,declared,want",
    [
        (200, 1048576, 1048576, "1.00 MB descargados de 1.00 MB"),
        (200, 131072, 393216, "0.12 MB descargados de 0.38 MB"),
        (200, 524288, None, "0.50 MB descargados de tamaño desconocido"),
        (200, 0, 0, "0.00 MB descargados de 0.00 MB"),
        (404, 0, None, "Error al descargar el archivo: 404"),
        (None, None, None, None),
    ],
)
def test_transfer_status(spark, code, received, declared, want):
    df = spark.createDataFrame([(code, received, declared)], "c int, r long, d long")
    got = df.select(transfer_status(F.col("c"), F.col("r"), F.col("d"))).first()[0]
    assert got == want


def test_csv_line(spark):
    rows = [(["dc.title", 'a|b "c"', ""],), ([],), ([""],), (["a", "b\nc"],)]
    df = spark.createDataFrame(rows, "cells array<string>")
    got = [r[0] for r in df.select(csv_line(F.col("cells"))).collect()]
    assert got == ['dc.title|"a|b ""c"""|\r\n', "\r\n", '""\r\n', 'a|"b\nc"\r\n']
