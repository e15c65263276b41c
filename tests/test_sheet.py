"""Reading and checking the earlier 131-column sheet, on made-up rows and whole folders."""

from collections import Counter

import pytest

import brute
from conftest import data_dir
from harvestry.plans import queries
from harvestry.releases import Releases
from harvestry.sinks import write_wide_csv
from harvestry.sources.sheet import CATALOG_DDL, load_prior_sheet, read_catalog, to_wide, validate_prior_sheet
from harvestry.sources.tables import PRIOR_SHEET_SCHEMA, slot_names


def sheet_row(indice, title, **values):
    # A made-up sheet row for the test; unused slots hold ''.
    row = {f.name: "" for f in PRIOR_SHEET_SCHEMA.fields}
    row.update(
        indice=indice, dc_identifier=f"ID|{indice}", titulo=title, autores="Ana- Luis", abstract="No disponible",
        coleccion="Tesis, Libros", dc_date_issued="2001", url_base="https://r/browse?offset=0",
        url_repo=f"https://r/handle/{indice}", doi="No disponible", metadato="sin meta ruta",
    )
    for block, entries in values.items():
        for name, value in zip(slot_names(block), entries):
            row[name] = value
    return tuple(row[f.name] for f in PRIOR_SHEET_SCHEMA.fields)


def test_load_undoes_sentinels_and_comma_split(spark):
    rows = [
        sheet_row(
            1, "A",
            href_doc=["doc/K_doc_1", " doc/K_doc_2", " doc/K_doc_3"],
            ext_doc=["", " .pdf"],
            doc_urls=["https://r/a", "b.pdf", " https://r/c", " https://r/d"],
            stat_doc=["Error en la descarga", " 0.41 MB descargados de 0.41 MB", " Archivo ya existente"],
        ),
        sheet_row(2, "B"),
        sheet_row(2, "B"),
    ]
    df = spark.createDataFrame(rows, PRIOR_SHEET_SCHEMA)
    out = {r.item_index: r for r in load_prior_sheet(df).collect()}
    assert len(out) == 2
    a = out[1]
    assert a.authors == ["Ana", "Luis"] and a.collections == ["Tesis", "Libros"]
    assert a.abstract is None and a.persistent_url is None and a.metadata_path is None
    assert [(x.ordinal, x.path, x.ext, x.url) for x in a.attachments] == [
        (1, "doc/K_doc_1", "", "https://r/a,b.pdf"),
        (2, "doc/K_doc_2", ".pdf", "https://r/c"),
        (3, "doc/K_doc_3", "", "https://r/d"),
    ]
    assert out[2].attachments == []


def test_validate_flags(spark):
    full = ["doc/K_doc_1"] + [f" doc/K_doc_{i}" for i in range(2, 31)]
    rows = [
        sheet_row(1, "A", doc_urls=["https://r/a", "b.pdf"], href_doc=["doc/x"]),
        sheet_row(2, "", href_doc=full),
        sheet_row(2, "C"),
        sheet_row(3, "D"),
        sheet_row(3, "D"),
    ]
    df = spark.createDataFrame(rows, PRIOR_SHEET_SCHEMA)
    got = sorted((r.item_index, r.item_url, tuple(r.issues)) for r in validate_prior_sheet(df).collect())
    assert got == [
        (1, "https://r/handle/1", ("shifted_slots",)),
        (2, "https://r/handle/2", ("full_slots", "no_title", "repeated_index")),
        (2, "https://r/handle/2", ("repeated_index",)),
        (3, "https://r/handle/3", ("repeated_row",)),
    ]


def test_wide_layout_aligns_slots(spark):
    atts = [(i, f"https://r/f,{i}.pdf", ".pdf", f"doc/K_doc_{i}", "downloaded", "ok") for i in range(1, 4)]
    catalog = spark.createDataFrame(
        [(1, None, "T", [], None, None, None, "https://r/browse?offset=0", "https://r/h/1", None, None, atts)],
        "item_index bigint, identifier string, title string, authors array<string>, abstract string, "
        "collections array<string>, date_issued string, listing_url string, item_url string, persistent_url string, "
        "metadata_path string, attachments array<struct<ordinal:int,url:string,ext:string,path:string,outcome:string,status:string>>",
    )
    wide = to_wide(catalog).first().asDict()
    assert len(wide) == 131
    assert (wide["Autores"], wide["Coleccion"], wide["Abstract"], wide["Metadato"]) == ("", "No disponible", "No disponible", "sin meta ruta")
    assert (wide["doc_urls"], wide["doc_urls_3"], wide["Href_doc_2"], wide["doc_urls_4"]) == (
        "https://r/f,1.pdf", "https://r/f,3.pdf", "doc/K_doc_2", ""
    )


def test_many_attachments_go_on_in_further_rows(spark, tmp_path):
    def item(index, n):
        atts = [(i, f"https://r/{index}/{i}", ".pdf", f"doc/K{index}_doc_{i}", "downloaded", "ok") for i in range(1, n + 1)]
        url = f"https://r/h/{index}"
        return (index, "K", f"T{index}", ["A"], ["A"], None, None, None, "https://r/b", url, None, f"K{index}", None, atts)

    sizes = {1: 0, 2: 30, 3: 31, 4: 95, 5: 1}
    catalog = spark.createDataFrame([item(i, n) for i, n in sizes.items()], CATALOG_DDL)
    assert to_wide(catalog).count() == 1 + 1 + 2 + 4 + 1
    write_wide_csv(catalog, str(tmp_path / "sheet"))
    back = {r.item_index: r.attachments for r in read_catalog(spark, str(tmp_path / "sheet"), layout="wide").collect()}
    expected = {i: [(k, f"doc/K{i}_doc_{k}") for k in range(1, n + 1)] for i, n in sizes.items()}
    assert {i: [(a.ordinal, a.path) for a in atts] for i, atts in back.items()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flagged_rows_are_kept_apart(spark, tmp_path, folder):
    root = data_dir(folder)
    releases = Releases(spark, str(tmp_path))
    issues = {(r.item_index, r.item_url) for r in queries.validate_prior_sheet(spark, root, releases).collect()}
    rows = Counter(tuple(r.values()) for r in brute.table(root, "prior_sheet"))
    clean, flagged = (Counter(map(tuple, releases.read(name).collect())) for name in ("clean", "flagged"))
    names = list(brute.table(root, "prior_sheet")[0])
    key = names.index("indice"), names.index("url_repo")
    assert flagged == Counter({r: n for r, n in rows.items() if (r[key[0]], r[key[1]]) in issues})
    assert clean == rows - flagged and clean and flagged
