"""Put together the works that a reader asks for, with references and documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.publish import terms
from harvestry.operators.reports import issued_year
from harvestry.plans.harvest import Harvest
from harvestry.session import arrow_batch_rows, new_scratch_path, ship_package
from harvestry.sinks import write_bibliography, write_files

#: Items whose texts a Python worker folds at once: it holds every abstract several times.
ITEMS_PER_BATCH = 500


@dataclass(frozen=True)
class Request:
    """What a reader asks for; None asks for nothing. Case, accents and the order of words
    don't matter.

    All ``words`` stand in the title or abstract, all those of ``author`` in one name, and
    ``collection`` has the words of one of the item's collections. Undated items lie in no
    span of years.
    """

    words: str | None = None
    author: str | None = None
    collection: str | None = None
    year_from: int | None = None
    year_to: int | None = None


def _terms_of(spark: SparkSession, text: str) -> list[str]:
    return spark.range(1).select(F.array_sort(terms(F.lit(text)))).first()[0]


def selected_items(items: DataFrame, dates: DataFrame, request: Request) -> DataFrame:
    """item_index and title of the ``items`` that meet every part of the request."""
    spark = items.sparkSession
    found = items

    def literal(values: list[str]):
        return F.array(*map(F.lit, values)).cast("array<string>")

    if request.words is not None:
        wanted = literal(_terms_of(spark, request.words))
        found = found.filter(F.size(F.array_except(wanted, F.concat(terms(F.col("title")), terms(F.col("abstract"))))) == 0)
    if request.author is not None:
        wanted = literal(_terms_of(spark, request.author))
        names = items.select("item_index", F.explode("authors_raw").alias("name"))
        found = found.join(names.filter(F.size(F.array_except(wanted, terms(F.col("name")))) == 0), "item_index", "left_semi")
    if request.collection is not None:
        wanted = literal(_terms_of(spark, request.collection))
        names = items.select("item_index", F.explode("collections").alias("name"))
        found = found.join(names.filter(F.array_sort(terms(F.col("name"))) == wanted), "item_index", "left_semi")
    if request.year_from is not None or request.year_to is not None:
        year = issued_year(F.col("date_issued"))
        dated = dates.filter(year.isNotNull())
        if request.year_from is not None:
            dated = dated.filter(year >= request.year_from)
        if request.year_to is not None:
            dated = dated.filter(year <= request.year_to)
        found = found.join(dated, "item_index", "left_semi")
    return found.select("item_index", "title")


def documents_of(selected: DataFrame, reconciled: DataFrame, files: DataFrame) -> DataFrame:
    """The attachments of the selected items: item_index, ordinal, path and, if the store has
    the whole document, the ``name`` under which a reader gets it."""
    whole = files.filter(F.octet_length("content") == F.col("size_bytes")).select("path", F.lit(True).alias("whole"))
    own = reconciled.join(selected.select("item_index"), "item_index", "left_semi").join(whole, "path", "left")
    name = F.when((F.col("outcome") == "existing") & F.col("whole"), F.concat("path", F.coalesce("ext", F.lit(""))))
    return own.select("item_index", "ordinal", "path", name.alias("name"))


def deliver(harvest: Harvest, request: Request, target: str) -> DataFrame:
    """Write the references and stored documents of the selected works below ``target``.

    Returns one row per work: item_index, title, its reference as ``record``, the names of its
    ``documents`` in order, and how many of its attachments are missing.
    """
    spark = harvest.spark
    path = new_scratch_path(spark, "selection")
    items, dates, records = harvest.items, harvest.issued_dates, harvest.bibliography
    with arrow_batch_rows(spark, ITEMS_PER_BATCH):
        selected_items(items, dates, request).join(records, "item_index").write.parquet(path)
    selected = spark.read.parquet(path)
    files = harvest.store.stored_files
    documents = documents_of(selected, harvest.reconciled, files)
    write_bibliography(selected, target)
    write_files(files.join(documents.filter("name is not null"), "path").select(F.col("name").alias("path"), "content"), target)

    named = F.when(F.col("name").isNotNull(), F.struct("ordinal", "name"))
    lists = documents.groupBy("item_index").agg(
        F.transform(F.array_sort(F.collect_list(named)), lambda d: d["name"]).alias("documents"),
        F.count_if(F.col("name").isNull()).alias("missing_documents"),
    )
    return selected.join(lists, "item_index", "left").select(
        "item_index", "title", "record",
        F.coalesce("documents", F.array().cast("array<string>")).alias("documents"),
        F.coalesce("missing_documents", F.lit(0)).cast("long").alias("missing_documents"),
    )


def deliver_selection(
    spark: SparkSession, root: str, words: str | None = "de", author: str | None = None, collection: str | None = None,
    year_from: int | None = 2000, year_to: int | None = None,
) -> DataFrame:
    """Deliver the new works of ``root`` that meet the request into a fresh folder."""
    ship_package(spark)
    request = Request(words, author, collection, year_from, year_to)
    return deliver(Harvest.open(spark, root), request, new_scratch_path(spark, "delivery"))
