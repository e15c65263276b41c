"""Cluster integer vectors around centroids with built-in column functions only.

The centroids are few and stand as literal arrays in the query. ``zip_with`` and
``aggregate`` give a vector's distance to each of them, ``array_min`` over (distance,
number) pairs picks the nearest, and a new centroid comes from one sum per component. Each
of these sums is combined within a task first, so a cluster may hold most of the rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.exact_search import quantised
from harvestry.llm.tables import written

#: Components up to this size have distances that fit a long integer.
LARGEST = 2**24
SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _distance(vector: str, centroid: list[int]) -> Column:
    """Squared Euclidean distance of an integer array to a fixed one."""
    fixed = F.expr(f"array({','.join(f'{x}L' for x in centroid)})")
    squares = F.zip_with(vector, fixed, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def _nearest(vector: str, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; of equally near ones the first."""
    each = [F.struct(_distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return F.array_min(F.array(*each))


def _moved(rows: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of each cluster's vectors, rounded down; a centroid without any stays."""
    assigned = rows.select(_nearest("v", centroids)["cluster"].alias("cluster"), "v")
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    out = list(centroids)
    for cluster, count, *total in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
        out[cluster] = [s // count for s in total]
    return out


def centroid_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of every vector after ``rounds`` updates: (vec_id, cluster, distance,
    cluster_inertia, inertia, centroid_sha256).

    Reads ``vec_id`` and ``embedding``, whose components become ``floor(scale * x)``. The
    first centroids are the ``clusters`` vectors with the smallest SHA-256 of ``seed:vec_id``.
    ``distance`` is squared; the inertias sum it over the cluster and over all vectors.

    Vectors that are null, have not exactly ``dimensions`` components, or hold a component
    that is null, not finite or beyond ``LARGEST`` after scaling are left out. Repeated rows
    count as often as they occur. With fewer vectors than ``clusters`` there are as many
    clusters as vectors, and an empty table gives no rows. Other columns are ignored.
    """
    rows = vectors.filter(F.size("embedding") == dimensions)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), quantised("embedding", scale).alias("v"))
    rows = rows.filter(F.col("v").isNotNull() & F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.between(-LARGEST, LARGEST)))
    rows = written(rows, "whole-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = [list(row.v) for row in rows.orderBy(by_hash, "v").limit(clusters).collect()]
    if not centroids:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    for _ in range(rounds):
        centroids = _moved(rows, centroids)

    nearest = rows.select("vec_id", _nearest("v", centroids).alias("nearest"))
    assigned = written(nearest.select("vec_id", "nearest.cluster", "nearest.distance"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    known = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    known = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(*(name.split()[0] for name in SCHEMA.split(", ")))
