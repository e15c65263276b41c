"""Exact nearest neighbours by inner product over integer vectors.

Vectors are packed into blocks. Each block of query vectors meets each block of candidates
in some task, where scores are accumulated one dimension (term) at a time: the queries that
have the dimension add their weight times the candidates' weights to a dense score array.
Partition selection keeps the best of a block, and a merge over all blocks gives the final
list. Nothing is approximated, and blocks bound the memory whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from harvestry.llm.tables import written

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 8192
#: Scores that are accumulated together; a tile of them stays in a processor's cache.
QUERY_TILE, CANDIDATE_TILE = 64, 2048
#: Query blocks that meet a candidate block in one task.
MOST_MET = 32


def quantised(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(False)), whole)


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (id, v) packed by a hash of their id into blocks of about ``size``."""
    count = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias(name)
    packed = rows.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
    return packed.select(name, F.col("rows.id").alias(f"{name}_ids"), F.col("rows.v").alias(f"{name}_vectors"))


def _matrix(vectors: list, dimensions: int) -> np.ndarray:
    out = np.zeros((len(vectors), dimensions), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def block_best(query_ids, queries: np.ndarray, ids, candidates: np.ndarray, k: int):
    """The ``k`` best candidates of each query: (query_id, id, score), ties to smaller
    ids. ``ids`` must be in ascending order."""
    # Sums of 32 bits take half the time; they are used if none can overflow.
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.int32 if largest < 2**31 - 1 else np.int64
    postings, queries = np.ascontiguousarray(candidates.T, dtype=kind), queries.astype(kind)
    n, k = len(ids), min(k, len(ids))
    own = np.searchsorted(ids, query_ids)
    found = (own < n) & (ids[np.minimum(own, n - 1)] == query_ids)
    added = np.empty((QUERY_TILE, CANDIDATE_TILE), dtype=kind)
    out = []
    for top in range(0, len(queries), QUERY_TILE):
        tile = queries[top : top + QUERY_TILE]
        scores = np.zeros((len(tile), n), dtype=kind)
        for left in range(0, n, CANDIDATE_TILE):
            part = scores[:, left : left + CANDIDATE_TILE]
            for weights, posted in zip(tile.T, postings[:, left : left + CANDIDATE_TILE], strict=True):
                having = np.flatnonzero(weights)
                if len(having) == len(tile):
                    part += np.multiply(weights[:, None], posted, out=added[: len(tile), : len(posted)])
                elif len(having):
                    part[having] += weights[having, None] * posted
        rows = np.flatnonzero(found[top : top + QUERY_TILE])
        scores[rows, own[top + rows]] = np.iinfo(kind).min
        least = np.partition(scores, n - k, axis=1)[:, n - k, None]
        kept = scores >= least
        if (kept.sum(axis=1) > k).any():
            # Of those equal to the k-th score, the first ones.
            above, equal = scores > least, scores == least
            kept = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        row, column = np.nonzero(kept)
        others = ~(found[top + row] & (own[top + row] == column))
        row, column = row[others], column[others]
        out.append((query_ids[top + row], ids[column], scores[row, column].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _searched(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in candidates.itertuples(index=False):
            widest = max(len(v) for vectors in (*queries["q_vectors"], block.c_vectors) for v in vectors)
            ids, vectors = np.asarray(block.c_ids), _matrix(block.c_vectors, widest)
            for row in queries.itertuples(index=False):
                found.append(block_best(np.asarray(row.q_ids), _matrix(row.q_vectors, widest), ids, vectors, k))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors:
    (query_id, rank, vec_id, score), equal scores ranked by smaller vec_id.

    Reads ``vec_id`` (unique) and ``embedding``, whose components become
    ``floor(scale * x)``. Vectors that are null or hold null or non-finite components take
    no part; shorter vectors count as ending in zeros. A query with fewer than ``k`` others
    gets them all. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
    rows = rows.select(F.col("vec_id").alias("id"), quantised("embedding", scale).alias("v"), "is_query")
    rows = written(rows.filter(F.col("v").isNotNull() & F.col("id").isNotNull()), "vectors")
    queries = written(_blocks(rows.filter("is_query"), QUERY_BLOCK, "q"), "query-blocks")
    candidates = written(_blocks(rows, CANDIDATE_BLOCK, "c"), "candidate-blocks")
    # Query blocks go to where a candidate block is; one meets MOST_MET of them in a task.
    blocks, turns = max(1, -(-rows.count() // CANDIDATE_BLOCK)), -(-queries.count() // MOST_MET)
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    sent = queries.withColumn("turn", F.pmod("q", F.lit(max(1, turns)))).withColumn("c", F.explode(numbers))
    waiting = candidates.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, turns - 1)).cast("long"))))
    met = sent.drop("q").groupBy("c", "turn").cogroup(waiting.groupBy("c", "turn"))
    best = met.applyInPandas(_searched(k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
