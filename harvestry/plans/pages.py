"""The parsed-page table every harvest query reads.

Parsing HTML is the one expensive Python step, so it runs once per input and
its result is written as a Parquet table in the shared scratch folder
(``spark.checkpoint.dir``). That cuts the lineage back to the raw captures, lets
later queries prune columns and page types, and survives lost executors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators.extract import parse_pages
from harvestry.operators.snapshots import latest_per_url, page_type, usable_captures, without_pages
from harvestry.profiles import DEFAULT_PROFILE, SiteProfile
from harvestry.session import arrow_batch_rows, new_scratch_path
from harvestry.sources.tables import (
    PRIOR_SHEET_SCHEMA,
    read_fetch_log,
    read_prior_sheet,
    read_snapshots,
    read_stored_files,
)

_STORES: dict = {}
INPUT_TABLES = ("snapshots", "fetch_log", "stored_files", "prior_sheet")
# Pages per Arrow batch in the parse pass: a page can be hundreds of kilobytes.
PAGES_PER_BATCH = 64
#: Captures whose ids a join may broadcast (some tens of megabytes).
BROADCAST_CAPTURES = 1_000_000


def input_state(spark: SparkSession, root: str) -> tuple:
    """Size and modification time of each input table, on whatever file system it is:
    results kept for a folder are valid as long as this stays the same."""
    state = []
    for name in INPUT_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            state.append((name, files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_pages(ids: DataFrame) -> DataFrame:
    """A written list of capture ids, ready to be joined with pages. Pages are large, so they
    stay where they are; beside a very long list they are shuffled, but never sorted."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_CAPTURES else ids.hint("shuffle_hash")


def of_captures(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``pages`` of the captures ``ids``, so that a join with these shuffles no others.
    Beside a very long list all pages stay, since finding them would shuffle them too."""
    few = ids.count() <= BROADCAST_CAPTURES
    return pages.join(F.broadcast(ids), "capture_id", "left_semi") if few else pages


def superseded(captures: DataFrame) -> DataFrame:
    """Ids of the ``captures`` whose URL has a newer one."""
    lean = captures.select("capture_id", "url", "final_url", "fetched_at", "ingested_at")
    latest = latest_per_url(lean, columns=("capture_id",)).select("capture_id")
    return written(lean.select("capture_id").join(latest, "capture_id", "left_anti").distinct(), "superseded")


def with_latest(parsed: DataFrame, captures: DataFrame) -> DataFrame:
    """``parsed`` with ``is_latest``, which marks the newest of ``captures`` for each URL."""
    older = superseded(captures).withColumn("is_latest", F.lit(False))
    return parsed.join(beside_pages(older), "capture_id", "left").withColumn("is_latest", F.col("is_latest").isNull())


def parse_once(captures: DataFrame, profile: SiteProfile) -> DataFrame:
    """The parsed pages of ``captures``, each capture once. Only those that were delivered
    several times are shuffled to drop the copies."""
    copied = written(captures.groupBy("capture_id").agg(F.count("*").alias("n")).filter("n > 1").select("capture_id"), "copied")
    if copied.isEmpty():
        return parse_pages(captures, profile)
    ids = beside_pages(copied)
    # The parser keeps one of the copies that meet in a partition.
    together = captures.join(ids, "capture_id", "left_semi").repartition("capture_id")
    return parse_pages(captures.join(ids, "capture_id", "left_anti").unionByName(together), profile)


class PageStore:
    """Input tables of one harvest folder, and their parsed pages. With the store of an
    ``earlier`` state of the folder, only the capture files added since are parsed."""

    def __init__(
        self, spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE, earlier: PageStore | None = None
    ):
        self.spark = spark
        self.root = root
        self.profile = profile
        self.earlier = earlier

    @classmethod
    def open(cls, spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> "PageStore":
        """The store of ``root`` for this Spark application, renewed whenever its input
        tables have changed."""
        key, state = (spark.sparkContext.applicationId, root, profile), input_state(spark, root)
        before, store = _STORES.get(key, (None, None))
        if before != state:
            # A store that never parsed anything has nothing to go on from.
            store = cls(spark, root, profile, store if store and "parsed" in vars(store) else None)
            _STORES[key] = state, store
        return store

    # -- raw inputs
    @property
    def snapshots(self) -> DataFrame:
        return read_snapshots(self.spark, self.root)

    @property
    def prior_sheet(self) -> DataFrame:
        return read_prior_sheet(self.spark, self.root)

    @property
    def fetch_log(self) -> DataFrame:
        return read_fetch_log(self.spark, self.root)

    @property
    def stored_files(self) -> DataFrame:
        return read_stored_files(self.spark, self.root)

    @cached_property
    def capture_list(self) -> DataFrame:
        """Every capture once, without its page. Whoever needs no fields of a page reads
        this instead of the far larger capture table."""
        return written(without_pages(self.snapshots), "captures")

    @cached_property
    def capture_files(self) -> DataFrame:
        """The files of the capture table, with their sizes and times."""
        facts = ("file_path", "file_size", "file_modification_time")
        return written(self.snapshots.select(*[F.col(f"_metadata.{fact}") for fact in facts]).distinct(), "capture-files")

    # -- parsed pages
    def to_parse(self) -> tuple[DataFrame, DataFrame | None]:
        """Captures to parse, and the pages that were parsed before. If an earlier file has
        changed or gone, everything is parsed again."""
        files, earlier = self.capture_files, self.earlier
        if earlier is None or not earlier.capture_files.exceptAll(files).isEmpty():
            return self.snapshots, None
        added = [row.file_path for row in files.exceptAll(earlier.capture_files).collect()]
        return self.snapshots.filter(F.col("_metadata.file_path").isin(added)), earlier.parsed

    def build_parsed(self) -> DataFrame:
        """Plan of the parsed table: every distinct usable capture, parsed, with
        ``is_latest`` marking the newest usable capture of each URL."""
        captures, known = self.to_parse()
        usable = usable_captures(captures, self.profile).withColumn("page_type", page_type(F.col("url"), self.profile))
        parsed = parse_once(usable, self.profile)
        if known is not None:
            parsed = known.drop("is_latest").unionByName(parsed.join(known.select("capture_id"), "capture_id", "left_anti"))
        return with_latest(parsed, usable_captures(self.capture_list, self.profile))

    @cached_property
    def parsed(self) -> DataFrame:
        with arrow_batch_rows(self.spark, PAGES_PER_BATCH):
            parsed = written(self.build_parsed(), "parsed-pages")
        self.earlier = None
        return parsed

    def pages(self, kind: str, latest_only: bool = True) -> DataFrame:
        df = self.parsed.filter(F.col("page_type") == kind)
        return df.filter(F.col("is_latest")) if latest_only else df

    @property
    def latest(self) -> DataFrame:
        """Latest usable capture per URL: url, capture_id, final_url, fetched_at, page_type."""
        return self.parsed.filter(F.col("is_latest")).select(
            "url", "capture_id", "final_url", "fetched_at", "page_type"
        )


class GrownStore(PageStore):
    """An earlier store with further captures, download attempts and stored files. Only the
    new captures are parsed; a capture that the store has already counts once."""

    def __init__(self, base: PageStore, captures: DataFrame, attempts: DataFrame, files: DataFrame):
        super().__init__(base.spark, base.root, base.profile)
        self.base, self.captures, self.attempts, self.files = base, captures, attempts, files

    @property
    def snapshots(self) -> DataFrame:
        return self.base.snapshots.unionByName(self.captures)

    @property
    def prior_sheet(self) -> DataFrame:
        return self.base.prior_sheet

    @property
    def fetch_log(self) -> DataFrame:
        return self.base.fetch_log.unionByName(self.attempts)

    @property
    def stored_files(self) -> DataFrame:
        return self.base.stored_files.unionByName(self.files)

    @cached_property
    def capture_list(self) -> DataFrame:
        both = self.base.capture_list.unionByName(without_pages(self.captures))
        return written(both.dropDuplicates(["capture_id"]), "captures")

    @cached_property
    def parsed(self) -> DataFrame:
        """The earlier pages stay in their files, and only those of new captures are written.
        A short list tells which pages have a newer one now."""
        known = self.base.parsed
        usable = usable_captures(self.captures, self.profile).withColumn("page_type", page_type(F.col("url"), self.profile))
        with arrow_batch_rows(self.spark, PAGES_PER_BATCH):
            new = written(parse_once(usable, self.profile).join(known.select("capture_id"), "capture_id", "left_anti"), "parsed-pages")
        rivals = known.filter("is_latest").drop("is_latest").join(new.select("url"), "url", "left_semi")
        older = superseded(rivals.unionByName(new))
        pages, count = known.unionByName(new.withColumn("is_latest", F.lit(True))), older.count()
        if count == 0:
            return pages
        pages = pages.join(beside_pages(older.withColumn("older", F.lit(True))), "capture_id", "left")
        pages = pages.withColumn("is_latest", F.col("is_latest") & F.col("older").isNull()).drop("older")
        # Beside a very long list each reader would shuffle all pages.
        return pages if count <= BROADCAST_CAPTURES else written(pages, "parsed-pages")


class TableStore(PageStore):
    """A store over tables that are at hand, with pages that are parsed already."""

    def __init__(self, parsed: DataFrame, fetch_log: DataFrame, stored_files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE):
        super().__init__(parsed.sparkSession, "", profile)
        self.parsed = with_latest(parsed, parsed)
        self._tables = fetch_log, stored_files

    @property
    def prior_sheet(self) -> DataFrame:
        return self.spark.createDataFrame([], PRIOR_SHEET_SCHEMA)

    @property
    def fetch_log(self) -> DataFrame:
        return self._tables[0]

    @property
    def stored_files(self) -> DataFrame:
        return self._tables[1]
