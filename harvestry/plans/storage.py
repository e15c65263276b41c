"""Keep each distinct attachment content once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.releases import Releases
from harvestry.session import new_scratch_path
from harvestry.sources.tables import read_stored_files


def kept_paths(sums: DataFrame) -> DataFrame:
    """Under which path each file's content stays: ``sums`` and kept_path, freed_bytes.

    ``sums`` has path, size_bytes, stored_at, content_bytes and digest. Of complete files with
    the same content the one stored first stays, then that of the smallest path. Incomplete
    files stay where they are and stand in for no other.
    """
    complete = F.coalesce(F.col("content_bytes") == F.col("size_bytes"), F.lit(False))
    first = sums.filter(complete).groupBy("digest").agg(F.min(F.struct("stored_at", "path")).alias("first"), F.count("*").alias("n"))
    # Contents that only one file has need no partner.
    shared = first.filter("n > 1").select("digest", F.col("first.path").alias("first_path"))
    kept = F.when(complete & F.col("first_path").isNotNull(), F.col("first_path")).otherwise(F.col("path"))
    freed = F.when(F.col("kept_path") != F.col("path"), F.col("content_bytes")).otherwise(0).cast("long")
    return sums.join(shared, "digest", "left").withColumn("kept_path", kept).withColumn("freed_bytes", freed).drop("first_path")


def compact(files: DataFrame, releases: Releases) -> DataFrame:
    """Publish ``files`` (path, size_bytes, content, stored_at; paths are unique) as
    ``contents``, the files that stay, and ``paths``, which leads every path to one of them
    and is returned. Both show at once, so no path ever leads nowhere."""
    spark = files.sparkSession
    sums = new_scratch_path(spark, "file-sums")
    # Contents are read once for their digests; everything up to the last step is lean.
    files.select(
        "path", "size_bytes", "stored_at",
        F.octet_length("content").cast("long").alias("content_bytes"), F.sha2("content", 256).alias("digest"),
    ).write.parquet(sums)
    draft = releases.draft()
    paths = draft.write("paths", kept_paths(spark.read.parquet(sums)))
    dropped = paths.filter(F.col("kept_path") != F.col("path")).select("path")
    draft.write("contents", files.join(dropped, "path", "left_anti"))
    draft.commit()
    return paths


def stored_files(releases: Releases) -> DataFrame:
    """The files as they were before ``compact``: each path with its own size, time and bytes."""
    contents = releases.read("contents").select(F.col("path").alias("kept_path"), "content")
    return releases.read("paths").join(contents, "kept_path").select("path", "size_bytes", "content", "stored_at")


def compact_attachment_store(spark: SparkSession, root: str) -> DataFrame:
    """Compact the attachment store of ``root`` into a fresh folder: where each path's content
    stays, and the bytes that this frees."""
    releases = Releases(spark, new_scratch_path(spark, "compact-store"))
    return compact(read_stored_files(spark, root), releases).select("path", "kept_path", "content_bytes", "freed_bytes")
