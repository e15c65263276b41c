"""The command line runs a harvest and a single query."""

import os
import subprocess
import sys
import tempfile

from conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "harvestry", "--master", "local[2]", *args],
                          capture_output=True, text=True, env=env, timeout=600, cwd=REPO)


def test_harvest_and_query(spark):
    work = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    root = data_dir("sf0.001")
    done = run("harvest", root, f"{work}/out", "--wide")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "catalog rows" in done.stdout
    assert spark.read.parquet(f"{work}/out/catalog").count() > 0
    done = run("query", "resume_point", root, f"{work}/resume")
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(f"{work}/resume").count() == 1
    assert run("query", "no_such_query", root, f"{work}/x").returncode == 2
