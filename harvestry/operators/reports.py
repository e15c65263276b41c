"""Reports over the new catalog items and the captured pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import fold, fold_key, fold_plain
from harvestry.profiles import SUBJECT_LABEL, WIDE_SLOTS


def items_per_collection(items: DataFrame) -> DataFrame:
    return (
        items.select("item_index", F.explode(F.array_distinct("collections")).alias("collection"))
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def _collection_authors(items: DataFrame, authors: DataFrame) -> DataFrame:
    """(collection, item_index, author) for each item's distinct collections and
    non-empty authors; author is null for an item without authors."""
    names = (
        authors.filter(F.col("author") != "")
        .groupBy("item_index")
        .agg(F.collect_set("author").alias("names"))
    )
    return (
        items.select("item_index", F.explode(F.array_distinct("collections")).alias("collection"))
        .join(names, "item_index", "left")
        .select("collection", "item_index", F.explode_outer("names").alias("author"))
    )


def collection_author_counts(items: DataFrame, authors: DataFrame) -> DataFrame:
    rows = _collection_authors(items, authors)
    return rows.groupBy("collection").agg(
        F.countDistinct("author").alias("authors"),
        F.countDistinct("item_index").alias("items"),
    )


def approx_distinct_authors_per_collection(items: DataFrame, authors: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct authors per collection from mergeable HyperLogLog sketches with 2 to
    the power ``precision`` registers; small collections are counted almost exactly."""
    rows = _collection_authors(items, authors)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("author", precision)).cast("double")
    return rows.groupBy("collection").agg(F.coalesce(estimate, F.lit(0.0)).alias("authors_est"))


def author_item_counts(authors: DataFrame) -> DataFrame:
    """``authors`` has item_index and author, one row per name entry."""
    return (
        authors.filter(F.col("author") != "")
        .select("author", "item_index")
        .distinct()
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def author_name_variants(normalized: DataFrame) -> DataFrame:
    spellings = normalized.select("author", "author_raw").distinct().groupBy("author").agg(
        F.array_sort(F.collect_list("author_raw")).alias("spellings")
    )
    pages = normalized.groupBy("author").agg(F.countDistinct("url").alias("pages"))
    return (
        spellings.join(pages, "author")
        .filter((F.size("spellings") >= 2) | (F.col("author") == ""))
        .select("author", "spellings", "pages")
    )


def issued_year(date: Column) -> Column:
    """The year that a date text starts with; null without four digits there."""
    head = F.substring(date, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def items_per_issued_year(dates: DataFrame) -> DataFrame:
    return dates.groupBy(issued_year(F.col("date_issued")).alias("issued_year")).agg(F.count(F.lit(1)).alias("items"))


def subject_counts(items: DataFrame, meta_rows: DataFrame) -> DataFrame:
    subjects = meta_rows.filter((F.col("label") == SUBJECT_LABEL) & F.col("value_text").isNotNull() & (F.col("value_text") != ""))
    return (
        items.select("item_index", F.col("full_record_url").alias("url"))
        .join(subjects.select("url", F.col("value_text").alias("subject")), "url")
        .select("subject", "item_index")
        .distinct()
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def metadata_label_inventory(meta_rows: DataFrame) -> DataFrame:
    return (
        meta_rows.filter(F.col("in_export_table") & F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.countDistinct("url").alias("pages"), F.count(F.lit(1)).alias("occurrences"))
    )


def identifier_source_mix(idents: DataFrame) -> DataFrame:
    return idents.groupBy("source").agg(F.count(F.lit(1)).alias("items"))


def attachment_type_mix(reconciled: DataFrame) -> DataFrame:
    return reconciled.groupBy("ext", "outcome").agg(
        F.count(F.lit(1)).alias("attachments"), F.countDistinct("item_index").alias("items")
    )


def attachment_counts(items: DataFrame, links: DataFrame) -> DataFrame:
    """Attachment links per item (anchors without href included), 0 when none."""
    counts = links.groupBy("item_index").agg(F.count(F.lit(1)).alias("n"))
    return items.select("item_index").join(counts, "item_index", "left").select(
        "item_index", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_attachments")
    )


def items_over_slot_limit(counts: DataFrame, slots: int = WIDE_SLOTS) -> DataFrame:
    return counts.filter(F.col("n_attachments") > slots).select(
        "item_index", F.col("n_attachments").alias("attachments")
    )


def attachments_per_item(counts: DataFrame) -> DataFrame:
    return counts.groupBy("n_attachments").agg(F.count(F.lit(1)).alias("items"))


COMPLETENESS_FIELDS = (
    "authors", "abstract", "collections", "persistent_url", "identifier", "date_issued", "attachments", "metadata_file",
)


def catalog_field_completeness(fields: DataFrame) -> DataFrame:
    """How many new items lack each field. ``fields`` has one boolean column
    ``missing_<field>`` per field of ``COMPLETENESS_FIELDS``."""
    sums = [F.sum(F.col(f"missing_{f}").cast("int")).alias(f) for f in COMPLETENESS_FIELDS]
    totals = fields.agg(F.count(F.lit(1)).alias("total"), *sums)
    pairs = ", ".join(f"'{f}', `{f}`" for f in COMPLETENESS_FIELDS)
    long = totals.select("total", F.expr(f"stack({len(COMPLETENESS_FIELDS)}, {pairs}) as (field, missing)"))
    return long.select(
        "field",
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("total") > 0, F.coalesce(F.col("missing"), F.lit(0)) / F.col("total")).alias("share"),
    )


def shared_identifiers(idents: DataFrame) -> DataFrame:
    real = idents.filter((F.col("source") != "title") & F.col("identifier").isNotNull())
    return (
        real.groupBy("identifier")
        .agg(
            F.array_sort(F.collect_list("item_index")).alias("item_indexes"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        )
        .filter(F.size("item_indexes") >= 2)
    )


def search_items_by_keyword(items: DataFrame, term: str = "cion") -> DataFrame:
    """Items whose title or abstract contains ``term``, ignoring case and accents."""
    needle = F.lit(fold(term, collapse_space=False))
    in_title = F.coalesce(F.contains(fold_plain(F.col("title")), needle), F.lit(False))
    in_abstract = F.coalesce(F.contains(fold_plain(F.col("abstract")), needle), F.lit(False))
    matched = (
        F.when(in_title & in_abstract, F.lit("both"))
        .when(in_title, F.lit("title"))
        .when(in_abstract, F.lit("abstract"))
    )
    return items.select("item_index", "title", matched.alias("matched_in")).filter(F.col("matched_in").isNotNull())


def duplicate_title_groups(titles: DataFrame) -> DataFrame:
    pairs = titles.select("title", "final_url").distinct()
    return (
        pairs.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("final_url")).alias("urls"))
        .filter(F.col("n_urls") >= 2)
    )


def near_duplicate_titles(titles: DataFrame) -> DataFrame:
    keyed = titles.select(fold_key(F.col("title")).alias("fold_key"), "title", "final_url")
    variants = keyed.select("fold_key", "title").distinct().groupBy("fold_key").agg(
        F.array_sort(F.collect_list("title")).alias("titles")
    )
    urls = keyed.groupBy("fold_key").agg(F.countDistinct("final_url").alias("n_urls"))
    return variants.filter(F.size("titles") >= 2).join(urls, "fold_key").select("fold_key", "titles", "n_urls")


def prior_item_drift(prior_sheet: DataFrame, titles: DataFrame) -> DataFrame:
    rows = prior_sheet.distinct().select("indice", "url_repo", "titulo")
    return (
        rows.join(titles.select(F.col("url").alias("url_repo"), F.col("title").alias("page_title")), "url_repo")
        .filter(F.col("page_title") != F.col("titulo"))
        .select(
            F.col("indice").alias("item_index"),
            F.col("url_repo").alias("item_url"),
            F.col("titulo").alias("sheet_title"),
            "page_title",
        )
    )


SENTENCE_SPLIT = r"(?<=[.!?;])\s+"
SEGMENT_WORDS = 25


def summarize_abstracts(items: DataFrame, segments: int = 2, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Extractive summary of each abstract: the ``segments`` passages whose words
    are most frequent in the whole abstract, in their original order, joined by
    an ellipsis. A passage is a sentence, or a run of ``segment_words`` words of
    a longer sentence, so a summary stays short however the text is punctuated.

    Every passage of every abstract is scored (word frequencies per item, a
    Luhn-style score), so long abstracts are read whole; the ranking is a window
    per item, bounded by the length of one abstract.
    """
    text = F.regexp_replace(F.coalesce(F.col("abstract_body"), F.col("abstract")), r"\s+", " ")
    sents = items.filter(text.isNotNull()).select(
        "item_index", F.posexplode(F.split(F.trim(text), SENTENCE_SPLIT)).alias("s_pos", "sentence")
    )
    tokens = sents.select(
        "item_index", "s_pos", F.posexplode(F.split(F.trim("sentence"), " ")).alias("t_pos", "token")
    ).filter(F.col("token") != "").withColumn("seg", F.floor(F.col("t_pos") / segment_words))
    words = tokens.withColumn("word", F.lower(F.regexp_replace("token", r"[^\p{L}\p{N}]", ""))).filter(F.col("word") != "")
    # Word frequency within the abstract, as a window: one shuffle, no join back.
    tf = F.count(F.lit(1)).over(Window.partitionBy("item_index", "word"))
    scored = words.withColumn("tf", tf).groupBy("item_index", "s_pos", "seg").agg(F.avg("tf").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("item_index").orderBy(F.col("score").desc(), F.col("s_pos"), F.col("seg"))
    )
    top = scored.withColumn("r", rank).filter(F.col("r") <= segments).select("item_index", "s_pos", "seg")
    passages = (
        tokens.join(top, ["item_index", "s_pos", "seg"])
        .groupBy("item_index", "s_pos", "seg")
        .agg(F.array_sort(F.collect_list(F.struct("t_pos", "token"))).alias("t"))
        .select("item_index", "s_pos", "seg", F.array_join(F.transform("t", lambda x: x["token"]), " ").alias("passage"))
    )
    summary = passages.groupBy("item_index").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("s_pos", "seg", "passage"))), lambda p: p["passage"]),
            " … ",
        ).alias("summary"),
        F.count(F.lit(1)).alias("summary_passages"),
    )
    totals = tokens.groupBy("item_index").agg(F.count(F.lit(1)).alias("abstract_words"))
    return items.select("item_index", "title").join(summary, "item_index").join(totals, "item_index")
