"""The operators over one folder of input tables, each as a function of (spark, folder).

The folder holds Parquet tables: ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.byte_pairs import decode_documents
from harvestry.llm.byte_pairs import encode_documents as encode_documents_in_tokens
from harvestry.llm.centroids import centroid_clusters
from harvestry.llm.decontaminate import contaminated
from harvestry.llm.exact_search import exact_top_k
from harvestry.llm.labelled import fold
from harvestry.llm.license_scan import license_labels
from harvestry.llm.near_duplicates import near_duplicates
from harvestry.llm.personal_data import sanitise
from harvestry.llm.pieces import encode_documents
from harvestry.llm.quality import quality_scores
from harvestry.llm.tables import read
from harvestry.llm.toxicity import toxicity_scores
from harvestry.llm.warc import archived_pages, write_archives
from harvestry.session import new_scratch_path


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, spans and the sanitised text."""
    return sanitise(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four of five folds of the labels."""
    held_out = fold(5) == 0
    scores = toxicity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two of three folds of the labels."""
    held_out = fold(3) == 1
    scores = quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return exact_top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document. ``tokenizers`` is the folder with the model,
    by default the one that the environment variable TOKENIZER_DIR names."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read(spark, folder, "documents"), model)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_labels(read(spark, folder, "documents")).drop("spans")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates(read(spark, folder, "documents"), width=2)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the shared scratch folder and read them back."""
    path = new_scratch_path(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return archived_pages(spark, path)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, after three updates of 16 centroids."""
    return centroid_clusters(read(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE tokens, and the digest of the
    text that they decode to. ``tokenizers`` is the folder with the tokenizer's file, by
    default the one that the environment variable TOKENIZER_DIR names."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents_in_tokens(read(spark, folder, "documents"), model)
    encoded = encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    decoded = decode_documents(encoded, model, ("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
