"""Turn raw documents into encoded training text, stage by stage.

Each stage takes (spark, docs, folder), ``docs`` being what the stage before has kept and
``folder`` the tables that stages learn from or compare with. Every result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.decontaminate import without_contaminated
from harvestry.llm.near_duplicates import near_duplicates
from harvestry.llm.personal_data import sanitise
from harvestry.llm.pieces import encode_documents
from harvestry.llm.quality import quality_scores
from harvestry.llm.tables import maybe_broadcast, read, written
from harvestry.session import ship_package


#: Texts that travel to a Python worker at once.
BATCH_ROWS = 1_500


def _prepare(spark: SparkSession) -> None:
    """Ship this package to the workers and have the session send them small batches: each
    batch is held several times while it is worked on."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Null texts are judged as empty
    ones, and rows with the same id stay or go together."""
    _prepare(spark)
    scores = quality_scores(docs, read(spark, folder, "labels"), F.lit(True))
    rejected = written(scores.filter("predicted = 0").select("doc_id"), "rejected")
    return docs.join(maybe_broadcast(rejected), "doc_id", "left_anti").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates. Documents
    without words are no copies of each other and stay."""
    _prepare(spark)
    copies = written(near_duplicates(docs).filter("not kept").select("doc_id"), "copies")
    return docs.join(maybe_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item; null and empty texts contain none."""
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def sanitised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for personal data and what would reveal it. Null
    texts become empty ones; ``n_chars`` follows the new text, other columns stay."""
    _prepare(spark)
    # Columns travel under names that no result has.
    names = {c: c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)}
    clean = sanitise(docs.toDF(*names.values()), tuple(n for n in names.values() if n != "text"))
    kept = {c: F.col("clean_text" if c == "text" else f"`{name}`") for c, name in names.items()}
    if "n_chars" in kept:
        kept["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(column.alias(c) for c, column in kept.items()))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, by the model in the folder TOKENIZER_DIR names, beside its
    other columns. Null and empty texts have no pieces. Columns of the documents that are
    named like a result (``pieces``, ``n_pieces``, ``restored``) make way for it."""
    _prepare(spark)
    docs = docs.drop("pieces", "n_pieces", "restored")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model, tuple(c for c in docs.columns if c != "text"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("decontamination", free_of_benchmarks),
    ("personal data", sanitised),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
