"""Shared helpers: intermediate tables, size-checked broadcasts and graph components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.session import new_scratch_path, ship_package

#: Rows of a few numbers each that a join may broadcast (some tens of megabytes).
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, with this package on the Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder: computed once, and safe when
    executors are lost. Reading it back keeps the schema even without rows."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written, narrow table for broadcasting if it has at most ``rows`` rows;
    a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df


def _minimum(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """Connected components of an undirected graph of long ids: one row (id, component)
    for each id that has an edge to another, the component being its smallest id.

    Alternates two steps over the edge table until nothing changes: every node links its
    larger neighbours, then its smaller neighbours, to the smallest one it knows. Each
    step is an aggregate and a join, the number of rounds grows with the logarithm of the
    size, and no component is ever gathered in one place.
    """
    edges = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).filter("u <> v").distinct()
    edges = written(edges, "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _minimum(both).select("u", F.least("u", "low").alias("low"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.filter("u <> v").distinct()
        low = _minimum(large)
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = written(small.filter("u <> v").distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
