"""Session helpers: a configured local session, the shared scratch folder and
shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set = set()
_lock = threading.Lock()

# Settings every harvest session wants: AQE for runtime re-planning and skew,
# small Arrow batches since one page can be large, UTC for calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "harvestry") -> SparkSession:
    """A local session configured for harvest jobs (tests, benchmarks, laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """Shared folder for materialised intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, so that tests can run anywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="harvestry-scratch-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_dir(spark).rstrip('/')}/harvestry-{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``harvestry`` importable on Python workers, once per Spark context.

    Set ``spark.harvestry.shipPackage=false`` when executors already have the
    package installed (a wheel or ``--py-files`` at submit time).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if spark.conf.get("spark.harvestry.shipPackage", "true").lower() == "false":
        return
    with _lock:
        if key in _shipped:
            return
        folder = tempfile.mkdtemp(prefix="harvestry-pkg-")
        archive = os.path.join(folder, "harvestry.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(_PACKAGE_DIR):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        rel = os.path.relpath(full, os.path.dirname(_PACKAGE_DIR))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _shipped.add(key)


@contextmanager
def arrow_batch_rows(spark: SparkSession, limit: int):
    """Cap rows per Arrow batch while a Python pass runs over large rows (whole
    pages), so one batch stays a few megabytes; the previous setting is restored."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    current = int(previous) if previous else 10000
    spark.conf.set(key, str(min(current, limit) if current > 0 else limit))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
