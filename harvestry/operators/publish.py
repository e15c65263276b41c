"""What readers get from the catalog: a word index for its search and records for
reference managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import fold_plain
from harvestry.profiles import SUBJECT_LABEL


def terms(text: Column) -> Column:
    """Runs of letters and digits, without case and accents; none for null."""
    return F.coalesce(F.regexp_extract_all(fold_plain(text), F.lit(r"([\p{L}\p{N}]+)")), F.array().cast("array<string>"))


def search_index(items: DataFrame) -> DataFrame:
    """One row per term and item that has it in its title or abstract, with its
    occurrences in each (term, item_index, title_count, abstract_count)."""
    found = None
    for field in ("title", "abstract"):
        rows = items.select(F.explode(terms(F.col(field))).alias("term"), "item_index", F.lit(field).alias("field"))
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("term", "item_index").agg(
        F.count_if(F.col("field") == "title").alias("title_count"),
        F.count_if(F.col("field") == "abstract").alias("abstract_count"),
    )


def _lines(tag: str, values: Column) -> Column:
    """One RIS line per value that is neither null nor empty."""
    return F.transform(
        F.filter(values, lambda v: v.isNotNull() & (v != "")),
        lambda v: F.concat(F.lit(f"{tag}  - "), F.regexp_replace(v, r"\r\n|\r|\n", " "), F.lit("\r\n")),
    )


def bibliography(items: DataFrame, dates: DataFrame, full_pages: DataFrame) -> DataFrame:
    """Each item as an RIS record (item_index, record): title, authors as the page names
    them, year, abstract, subjects in page order, and its persistent or own URL."""
    subjects = full_pages.select(
        F.col("url").alias("full_record_url"),
        F.transform(F.filter("metadata", lambda m: m["label"] == SUBJECT_LABEL), lambda m: m["value_text"]).alias("subjects"),
    )
    year = F.regexp_extract("date_issued", r"^([0-9]{4})", 1)
    none = F.array().cast("array<string>")
    fields = [
        _lines("TI", F.array("title")),
        _lines("AU", F.coalesce("authors_raw", none)),
        _lines("PY", F.array(year)),
        _lines("AB", F.array("abstract")),
        _lines("KW", F.coalesce("subjects", none)),
        _lines("UR", F.array(F.coalesce("persistent_url", "item_url"))),
    ]
    record = F.concat(F.lit("TY  - GEN\r\n"), F.array_join(F.concat(*fields), ""), F.lit("ER  - \r\n"))
    # Abstracts make items wide, so what is joined to them is put together first.
    facts = (
        items.select("item_index", "full_record_url")
        .join(dates.select("item_index", "date_issued"), "item_index", "left")
        .join(subjects, "full_record_url", "left")
        .drop("full_record_url")
    )
    return items.join(facts, "item_index").select("item_index", record.alias("record"))
