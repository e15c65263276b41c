"""Catalog fields resolved from the full record, author names and storage keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import normalize_author, storage_base
from harvestry.profiles import DATE_LABEL, IDENTIFIER_LABELS


def resolve_identifiers(items: DataFrame, meta_rows: DataFrame) -> DataFrame:
    """Identifier of each item: the first present label among the identifier
    labels (first row in page order), '/' written '|'; the title when that value
    is empty or no label is present; null without a full-record link.

    ``items`` has item_index, title and full_record_url; ``meta_rows`` is
    ``metadata_rows`` of the full-record pages.
    """
    priority = F.array_position(F.array(*[F.lit(x) for x in IDENTIFIER_LABELS]), F.col("label"))
    first = (
        meta_rows.filter(F.col("label").isin(*IDENTIFIER_LABELS) & F.col("value_text").isNotNull())
        .groupBy(F.col("url").alias("full_record_url"))
        .agg(F.min(F.struct(priority.alias("p"), F.col("row_pos"), F.col("label"), F.col("value_text"))).alias("hit"))
    )
    joined = items.select("item_index", "title", "full_record_url").join(first, "full_record_url", "left")
    value = F.col("hit.value_text")
    use_value = value.isNotNull() & (value != "")
    return joined.select(
        "item_index",
        F.when(F.col("full_record_url").isNull(), F.lit(None).cast("string"))
        .when(use_value, F.translate(value, "/", "|"))
        .otherwise(F.col("title"))
        .alias("identifier"),
        F.when(F.col("full_record_url").isNull(), F.lit(None).cast("string"))
        .when(use_value, F.col("hit.label"))
        .otherwise(F.lit("title"))
        .alias("source"),
    )


def resolve_issued_dates(items: DataFrame, meta_rows: DataFrame) -> DataFrame:
    """The own text of the first issue-date row of each item's full record."""
    first = (
        meta_rows.filter((F.col("label") == DATE_LABEL) & F.col("value_text").isNotNull())
        .groupBy(F.col("url").alias("full_record_url"))
        .agg(F.min_by(F.col("value_own_text"), F.col("row_pos")).alias("date_issued"))
    )
    return items.select("item_index", "full_record_url").join(first, "full_record_url", "left").select(
        "item_index", "date_issued"
    )


def normalize_author_names(authors: DataFrame) -> DataFrame:
    """One row per raw author entry (url, author_pos from 0) with its ASCII form."""
    return authors.select("url", F.posexplode("authors_raw").alias("author_pos", "author_raw")).select(
        "url", F.col("author_pos").cast("int"), "author_raw", normalize_author(F.col("author_raw")).alias("author")
    )


def prior_bases(prior_sheet: DataFrame) -> DataFrame:
    """Storage-key bases the earlier sheet already uses."""
    base = storage_base(F.coalesce(F.col("dc_identifier"), F.col("titulo")))
    return prior_sheet.select(base.alias("base_key")).distinct()


def storage_keys(idents: DataFrame, prior_sheet: DataFrame) -> DataFrame:
    """Storage key of each new item; colliding, taken or empty bases get '~index'.

    ``idents`` has item_index, identifier and title.
    """
    based = idents.select("item_index", storage_base(F.coalesce(F.col("identifier"), F.col("title"))).alias("base_key"))
    owner = based.groupBy("base_key").agg(F.min("item_index").alias("owner"))
    taken = prior_bases(prior_sheet).select("base_key", F.lit(True).alias("taken"))
    keyed = based.join(owner, "base_key").join(taken, "base_key", "left")
    plain = (F.col("item_index") == F.col("owner")) & F.col("taken").isNull() & (F.col("base_key") != "")
    return keyed.select(
        "item_index",
        "base_key",
        F.when(plain, F.col("base_key"))
        .otherwise(F.concat(F.col("base_key"), F.lit("~"), F.col("item_index").cast("string")))
        .alias("storage_key"),
        F.col("taken").isNotNull().alias("taken_by_prior"),
    )


def storage_key_collisions(keys: DataFrame) -> DataFrame:
    """Bases held by two or more new items, taken by the earlier sheet, or empty."""
    return (
        keys.groupBy("base_key")
        .agg(
            F.array_sort(F.collect_list("item_index")).alias("item_indexes"),
            F.bool_or("taken_by_prior").alias("taken_by_prior"),
            F.sum(F.when(F.col("storage_key") != F.col("base_key"), 1).otherwise(0)).cast("bigint").alias("renamed"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter((F.col("n") >= 2) | F.col("taken_by_prior") | (F.col("base_key") == ""))
        .select("base_key", "item_indexes", "taken_by_prior", "renamed")
    )
