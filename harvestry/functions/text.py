"""Column functions for names, keys, URLs and status texts.

Most are native Spark expressions. Unicode decomposition, case folding and
percent-decoding with the catalog's exact rules have no built-in equivalent, so
those run as Arrow-batched pandas UDFs over single string columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from harvestry.profiles import (
    STATUS_HTTP_ERROR,
    STATUS_RECEIVED,
    STATUS_RECEIVED_UNKNOWN,
    VIDEO_SUFFIXES,
)

MIB = 1048576


# ------------------------------------------------------------ Python helpers

def fold(text: str, collapse_space: bool = True) -> str:
    """NFKD, drop combining marks (Mn), full case folding; optionally collapse
    white space runs to one space and trim."""
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    folded = bare.casefold()
    if collapse_space:
        folded = re.sub(r"\s+", " ", folded).strip()
    return folded


_SCHEME_HOST = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*")


def url_extension(url: str) -> str:
    """Extension of the file a URL names, after percent-decoding, with its dot."""
    decoded = unquote(url)
    head = _SCHEME_HOST.match(decoded)
    rest = decoded[head.end():] if head else decoded
    path = re.split(r"[?#]", rest, maxsplit=1)[0]
    segment = path.rsplit("/", 1)[-1].split(";", 1)[0]
    core = segment.lstrip(".")
    dot = core.rfind(".")
    return core[dot:] if dot >= 0 else ""


# ------------------------------------------------------------- pandas UDFs

def _series_map(fn):
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    return run


def _nfkd_series(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKD")


_MARKS: dict = {}


def _combining_marks() -> dict:
    """Translation table deleting every combining mark (category Mn); built once
    per process from the Unicode database."""
    if not _MARKS:
        import sys

        _MARKS.update({cp: None for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)) == "Mn"})
    return _MARKS


def _fold_series(collapse_space: bool):
    def run(s: pd.Series) -> pd.Series:
        folded = s.str.normalize("NFKD").str.translate(_combining_marks()).str.casefold()
        if collapse_space:
            folded = folded.str.replace(r"\s+", " ", regex=True).str.strip()
        return folded

    return run


_UDFS: dict = {}


def _udf(name: str, fn) -> Callable[[Column], Column]:
    """A string → string pandas UDF, created on first use (it needs a session)."""

    def apply(col: Column) -> Column:
        if name not in _UDFS:
            _UDFS[name] = pandas_udf(fn, "string")
        return _UDFS[name](col)

    return apply


nfkd = _udf("nfkd", _nfkd_series)
fold_key = _udf("fold_key", _fold_series(True))
fold_plain = _udf("fold_plain", _fold_series(False))
extension = _udf("extension", _series_map(url_extension))


# ------------------------------------------------------- native expressions

def normalize_author(name: Column) -> Column:
    """NFKD, then only ASCII letters, digits, space, '-' and the ASCII apostrophe,
    trimmed. Case and inner spacing are kept."""
    return F.trim(F.regexp_replace(nfkd(name), r"[^A-Za-z0-9 '\-]", ""))


def storage_base(identifier: Column) -> Column:
    """Key from an identifier: Unicode letters and numbers, space, '-' and '_';
    trailing spaces removed; spaces written as '_'."""
    kept = F.regexp_replace(identifier, r"[^\p{L}\p{N} _\-]", "")
    return F.translate(F.rtrim(kept), " ", "_")


def is_video(url: Column) -> Column:
    result = F.lit(False)
    for suffix in VIDEO_SUFFIXES:
        result = result | url.endswith(suffix)
    return result


def _mib(col: Column) -> Column:
    return F.format_string("%.2f", F.bround(col.cast("double") / F.lit(float(MIB)), 2))


def transfer_status(status_code: Column, received: Column, declared: Column) -> Column:
    """Status text of one download attempt, as the catalog shows it."""
    received_txt = _mib(F.coalesce(received, F.lit(0)))
    known = F.format_string(STATUS_RECEIVED.replace("{received}", "%s").replace("{declared}", "%s"), received_txt, _mib(declared))
    unknown = F.format_string(STATUS_RECEIVED_UNKNOWN.replace("{received}", "%s"), received_txt)
    error = F.format_string(STATUS_HTTP_ERROR.replace("{code}", "%s"), status_code.cast("string"))
    return (
        F.when(status_code.isNull(), F.lit(None).cast("string"))
        .when(status_code == 200, F.when(declared.isNull(), unknown).otherwise(known))
        .otherwise(error)
    )


def csv_line(cells: Column) -> Column:
    """One pipe-delimited CSV record with CRLF: a cell is quoted only when it holds
    '|', '"', CR or LF; a record of one empty cell is written as ``""``."""
    quoted = F.transform(
        cells,
        lambda c: F.when(
            c.rlike('[|"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        ).otherwise(c),
    )
    body = F.when((F.size(cells) == 1) & (F.get(cells, 0) == ""), F.lit('""')).otherwise(F.array_join(quoted, "|"))
    return F.concat(body, F.lit("\r\n"))
