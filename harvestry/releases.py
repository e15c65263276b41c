"""Tables that become visible together.

A folder of releases holds every table's files and, for each release, one small list that
says which files make up which table. Tables of a new release are written first, beside the
old ones; writing its list is the single step that shows them to readers, all at once. A run
that breaks off before leaves the last release as it was, and may simply be repeated. Rows
can be added to a table without writing its earlier files again. One writer at a time is
assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Releases:
    """The releases under ``base``, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict]:
        """Number and tables of the last release; (0, {}) before the first."""
        pattern, files = self._path("release-*.json")
        names = [str(status.getPath().getName()) for status in files.globStatus(pattern) or []]
        if not names:
            return 0, {}
        last = max(names)
        text = self.spark.read.text(f"{self.base}/{last}", wholetext=True).first()[0]
        return int(last[len("release-") : -len(".json")]), json.loads(text)

    def read(self, table: str) -> DataFrame | None:
        """A table of the last release, or None if it has none of that name."""
        return self._rows(self._latest()[1].get(table))

    def _rows(self, found: dict | None) -> DataFrame | None:
        if found is None:
            return None
        schema = T.StructType.fromJson(found["schema"])
        return self.spark.read.schema(schema).parquet(*(f"{self.base}/{folder}" for folder in found["folders"]))

    def draft(self) -> "Draft":
        return Draft(self)


class Draft:
    """The next release while its tables are written. Nothing shows before ``commit``."""

    def __init__(self, releases: Releases):
        self.releases = releases
        number, self.tables = releases._latest()
        self.number = number + 1

    def write(self, table: str, rows: DataFrame, add: bool = False) -> DataFrame:
        """Write ``rows`` as ``table``, or with ``add`` after the rows that it has. Returns
        the rows as written."""
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.releases.base}/{folder}"
        rows.write.option("compression", "zstd").parquet(path)
        earlier = self.tables[table]["folders"] if add and table in self.tables else []
        self.tables[table] = {"schema": rows.schema.jsonValue(), "folders": [*earlier, folder]}
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def read(self, table: str) -> DataFrame | None:
        """A table as it will be once this release shows."""
        return self.releases._rows(self.tables.get(table))

    def commit(self) -> None:
        """Show the release: its list appears under its final name in one step."""
        target, files = self.releases._path(f"release-{self.number:08d}.json")
        if files.exists(target):
            raise RuntimeError(f"another writer has published {target}")
        waiting, _ = self.releases._path(f".draft-{uuid.uuid4().hex}")
        stream = files.create(waiting)
        stream.write(bytearray(json.dumps(self.tables).encode()))
        stream.close()
        if not files.rename(waiting, target):
            raise RuntimeError(f"cannot publish {target}")
