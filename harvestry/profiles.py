"""Site profile: where each catalog field sits on the repository's pages.

A profile is plain data. Each selector is a chain of ``(tag, classes)`` steps
read as CSS descendant steps, so ``[(None, {"a"}), ("a", set())]`` is ``.a a``.
The default profile describes the repository's listing, item and full-record
pages; another site can be harvested by passing a different profile.
"""

from __future__ import annotations

from dataclasses import dataclass


def css(*steps):
    """Build a selector from ``(tag, "class1 class2")`` pairs."""
    return tuple((tag, frozenset(classes.split())) for tag, classes in steps)


@dataclass(frozen=True)
class SiteProfile:
    # listing pages
    item_links: tuple = css((None, "col-xs-12 col-sm-12 col-md-9 main-content"), (None, "artifact-title"), ("a", ""))
    next_page_links: tuple = css(("a", "next-page-link"))
    # item pages
    title: tuple = css(("h2", "page-header first-page-header"))
    abstract_block: tuple = css(("div", "simple-item-view-description item-page-field-wrapper table"))
    uri_block: tuple = css(("div", "simple-item-view-uri item-page-field-wrapper table"))
    collection_links: tuple = css(("ul", "ds-referenceSet-list"), ("li", ""), ("a", ""))
    authors_block: tuple = css(("div", "simple-item-view-authors item-page-field-wrapper table"))
    full_record_block: tuple = css(("div", "simple-item-view-show-full item-page-field-wrapper table"))
    fallback_files: tuple = css(("div", "item-page-field-wrapper table word-break"), ("a", ""))
    # full-record pages
    export_table: tuple = css(("table", "ds-includeSet-table"))
    table_rows: tuple = css(("table", ""), ("tr", ""))
    label_class: str = "label-cell"
    value_class: str = "word-break"
    primary_files: tuple = css(
        ("div", "file-list"),
        ("div", "file-link col-xs-6 col-xs-offset-6 col-sm-2 col-sm-offset-0"),
        ("a", ""),
    )
    # URL rules for page types
    listing_marker: str = "/browse?"
    full_record_suffix: str = "?show=full"
    maintenance_url: str = "https://repositorio.example.edu/maintenance.html"


DEFAULT_PROFILE = SiteProfile()

# Texts the catalog sheet writes, kept as the sheet has them.
MISSING_TEXT = "No disponible"  # a field the page did not have
NO_METADATA_PATH = "sin meta ruta"  # an item without a metadata CSV
STATUS_EXISTING = "Archivo ya existente"  # attachment already in the store
STATUS_LOOKUP_ERROR = "Error en la búsqueda de documentos"  # link that cannot be resolved
STATUS_HTTP_ERROR = "Error al descargar el archivo: {code}"  # non-200 answer
STATUS_RECEIVED = "{received} MB descargados de {declared} MB"  # sizes in MiB
STATUS_RECEIVED_UNKNOWN = "{received} MB descargados de tamaño desconocido"  # no declared size
FAILED_PATH = "no se pudo descargar el archivo"  # wide-sheet path of a failed download
LOOKUP_ERROR_PATH = "no se pudo procesar el documento"  # wide-sheet path of a lookup error
FAILED_STATUS = "Error en la descarga"  # wide-sheet status of a failed download

# Identifier labels of the full record, in the order they are tried.
IDENTIFIER_LABELS = ("dc.identifier", "dc.identifier.isbn", "dc.identifier.uri")
DATE_LABEL = "dc.date.issued"
SUBJECT_LABEL = "dc.subject"

# Video endings, matched case-sensitively on the raw URL.
VIDEO_SUFFIXES = (".mp4", ".avi", ".mov", ".wmv", ".flv")

# Listing walk: step between offsets, and the slots of the wide sheet.
LISTING_STEP = 20
WIDE_SLOTS = 30
