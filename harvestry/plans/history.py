"""Keep the history of all items' records while captures keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.operators.history import item_states, item_versions
from harvestry.plans.pages import PAGES_PER_BATCH
from harvestry.profiles import DEFAULT_PROFILE, SiteProfile
from harvestry.releases import Releases
from harvestry.session import arrow_batch_rows, new_scratch_path
from harvestry.sources.tables import read_snapshots


def extend_history(releases: Releases, snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Take captures into the history and publish its ``versions``, which are returned.

    What each capture shows is kept as ``states``, so only pages of captures that are new
    are parsed. Versions are then drawn from all states: a capture that arrives late may
    split or lengthen earlier ones. Captures taken in before change nothing.
    """
    draft = releases.draft()
    known = draft.read("states")
    if known is not None:
        snapshots = snapshots.join(known.select("capture_id"), "capture_id", "left_anti")
    with arrow_batch_rows(snapshots.sparkSession, PAGES_PER_BATCH):
        draft.write("states", item_states(snapshots, profile), add=True)
    versions = draft.write("versions", item_versions(draft.read("states")))
    draft.commit()
    return versions


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each item's record in the captures of ``root``."""
    return extend_history(Releases(spark, new_scratch_path(spark, "history")), read_snapshots(spark, root))
