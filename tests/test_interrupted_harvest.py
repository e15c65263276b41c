"""A harvest that breaks off at any point ends up, once repeated, equal to an unbroken one."""

import pytest

from conftest import data_dir
from harvestry import sinks
from harvestry.plans import jobs
from harvestry.plans.harvest import Harvest
from harvestry.plans.pages import PageStore
from harvestry.plans.publish import GROWING, Stopped, publish, publish_harvest
from harvestry.releases import Releases
from harvestry.session import ship_package


def state(spark, out):
    """Everything that readers find under ``out``."""
    tables = {n: sorted(map(repr, spark.read.parquet(f"{out}/{n}").collect())) for n in ("catalog", "attachments", "failures", "pending_pages")}
    files = {str(p.relative_to(out)): p.read_bytes() for n in ("metadato", "bibliography") for p in (out / n).iterdir() if p.name[0] != "."}
    return tables, files


def test_a_run_that_breaks_off_while_writing_out(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("made up for this test")

    root, whole, broken = data_dir("sf0.001"), tmp_path / "whole", tmp_path / "broken"
    jobs.run_harvest(spark, root, str(whole))
    for step in ("write_metadata_files", "write_bibliography", "append_catalog"):
        with monkeypatch.context() as patched, pytest.raises(OSError, match="made up"):
            patched.setattr(sinks, step, fail)
            jobs.run_harvest(spark, root, str(broken))
    for _ in range(2):
        jobs.run_harvest(spark, root, str(broken))
        assert state(spark, broken) == state(spark, whole)
    assert len(state(spark, whole)[1]) > 1


def test_outputs_show_together(spark, tmp_path):
    ship_package(spark)
    releases = Releases(spark, str(tmp_path))
    for output in ("catalog", "failures"):
        with pytest.raises(Stopped):
            publish(Harvest(PageStore.open(spark, data_dir("sf0.001"))), releases, output)
        assert all(releases.read(name) is None for name in (*GROWING, "failures"))


def test_records_per_item_do_not_depend_on_a_break(spark):
    root = data_dir("sf0.001")
    whole = {tuple(r) for r in publish_harvest(spark, root).collect()}
    assert {tuple(r) for r in publish_harvest(spark, root, "attachments").collect()} == whole
    assert {r[0] for r in whole} == {*GROWING, "failures"}
