"""Bounded training samples of labelled documents and the fixed test fold."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, label) for which ``use`` holds,
    chosen by a hash of their id and so the same on every run. Rows without a label are
    left out; a document labelled twice counts once, with its larger label."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & use)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fitted(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], object]) -> object:
    """``fit(texts, labels)`` of a bounded sample, in one task of an executor rather than in
    the driver's memory. Texts come in the order of their ids, so a model can be repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())])
        rows = [row for batch in batches for row in batch.to_pylist()]
        table = pa.Table.from_pylist(rows, schema).sort_by("doc_id")
        model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    lean = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "label")
    found = lean.repartition(1).mapInArrow(run, "model binary").first()
    # Spark runs no task at all over a table that it knows to be empty.
    return pickle.loads(found["model"]) if found else fit(pa.array([], pa.string()), np.zeros(0, np.int32))
