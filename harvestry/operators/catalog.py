"""The catalog table: insert-only merges and files no row points to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_items(catalog: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The catalog after an insert-only merge of ``new_rows``.

    Existing rows are kept as they are (``is_new`` false). A new row is added
    only if neither its item URL nor its title is already in the catalog, so
    merging the same batch again adds nothing.
    """
    known = catalog.select("item_index", "title", "item_url", "listing_url")
    fresh = (
        new_rows.select("item_index", "title", "item_url", "listing_url")
        .join(known.select("title"), "title", "left_anti")
        .join(known.select("item_url"), "item_url", "left_anti")
    )
    return known.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))


def orphan_stored_files(stored_files: DataFrame, reconciled: DataFrame, prior_catalog: DataFrame) -> DataFrame:
    """Stored files that neither a new attachment nor an earlier row points to."""
    new_paths = reconciled.select("path")
    old_paths = prior_catalog.select(F.explode("attachments").alias("a")).select(
        F.regexp_replace(F.col("a.path"), r"^\s+|\s+$", "").alias("path")
    )
    used = new_paths.unionByName(old_paths).filter(F.col("path").isNotNull())
    return stored_files.select("path", "stored_at").join(used, "path", "left_anti")
