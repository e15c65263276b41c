"""Order-dependent steps: first row per key and gapless numbering.

Both avoid a window over one partition. ``first_per_key`` is a hash aggregate
(a key holding many rows is reduced on the map side), and ``number_in_order``
numbers rows across range partitions with a prefix sum over per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.session import scratch_dir


def first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep, per ``key``, the row that comes first by ``order`` (a unique key)."""
    payload = [c for c in df.columns if c not in order and c != key]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + payload]).select(
        *df.columns
    )


def number_in_order(df: DataFrame, order: list, start, name: str = "item_index") -> DataFrame:
    """Add ``name``: 0-based rank of each row by ``order`` plus ``start``, gapless.

    ``order`` must be a unique key so that the numbering is deterministic. Rows
    are range-partitioned by ``order`` (so a crowded key range is split across
    tasks), numbered inside their partition, and shifted by the number of rows
    in the partitions before them. The range bounds are sampled at random, so
    the partitioned, locally numbered rows are checkpointed to the shared
    folder before the per-partition counts are taken from them: counts and rows
    then come from the same partitioning, even if a stage is recomputed.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (
        df.checkpoint(eager=True)
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition: small by construction, so it is broadcast.
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_before") + local).cast("bigint"))
        .drop("_pid", "_mid", "_before")
    )
