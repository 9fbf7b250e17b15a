"""Versioned table publishing on plain files.

Every write goes to a fresh version folder that no reader uses yet.  A
publication is one small numbered file that names the folders of each table; readers look up the newest
publication of a table and read the folders it names.  Only one writer can create the file of a number, so
two writers never publish over each other: the later one starts again from what the earlier one has published.  A table that grows keeps its earlier
folders and gains one with the new rows.  So a set of tables is published together or not at all,
a reader never sees a half-written version, and a rerun after a stop simply
writes a new version: leftovers of the stopped run are never referenced.
Nothing is updated in place.  A table that grew by many small parts has these merged into a new folder, and
``clean_up`` removes what no kept publication names, among the files that the same store object has written.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PUBLICATIONS = "_publications"
PUBLICATION = "number long, version string, table_name string, path string, batch string, published_at timestamp_ntz, " \
    "earlier_batches array<string>"
# From this many parts on, small ones are merged as a table grows.
MANY_PARTS = 8
MERGED_FILE_BYTES = 128 << 20
# A local disk checks for a file and creates it in two steps; writers of one process take turns.
_one_at_a_time = threading.Lock()


class TableStore:
    """Published table versions below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()  # folders made by this object
        self._settled: set[str] = set()  # those of them that were published or given up
        self._created: dict[int, str] = {}  # publications made by this object

    # -- writing ---------------------------------------------------------
    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    @staticmethod
    def new_version() -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, version: str, partition_by=None) -> str:
        """Write one table version (never over an existing folder)."""
        path = self.version_path(name, version)
        self._written.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_all(self, tables: dict[str, DataFrame], version: str, partition_by=None) -> dict[str, str]:
        """Write several tables of one version as concurrent Spark jobs."""
        partition_by = partition_by or {}
        workers = max(1, min(len(tables), 8))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {name: pool.submit(self.write, name, df, version, partition_by.get(name))
                       for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, tables: dict[str, DataFrame], version: str | None = None, partition_by=None,
                batch: str | None = None) -> str:
        """Write every table, then publish them together in one append."""
        version = version or self.new_version()
        paths = self.write_all(tables, version, partition_by)
        self.commit(version, {name: [path] for name, path in paths.items()}, batch)
        return version

    def append(self, name: str, rows: Callable[[DataFrame | None], DataFrame], batch: str | None = None) -> None:
        """Publish ``name`` with rows added; only these are written.

        ``rows`` derives them from the table as published.  If another writer publishes meanwhile, they are derived
        again from its result.  A batch that was published before adds nothing.
        """
        while not (batch and self.batch_published(batch)):
            number, version, earlier = self.latest(), self.new_version(), self.current_paths(name)
            added = rows(self.spark.read.parquet(*earlier) if earlier else None)
            parts = self._merge_small(name, [*earlier, self.write(name, added, version)])
            created = self._create(number + 1, version, {name: parts}, batch)
            self._settled |= {self.version_path(name, version), parts[-1]} & self._written
            if created:
                return

    def _merge_small(self, name: str, parts: list[str]) -> list[str]:
        """The parts, the latest of them merged if there are many.

        A part joins the merged one unless it is at least twice as large, so a row is written again only as
        often as the table doubles.
        """
        if len(parts) <= MANY_PARTS:
            return parts
        first, size = len(parts) - 1, self._bytes(parts[-1])
        while first and (before := self._bytes(parts[first - 1])) < 2 * size:
            first, size = first - 1, size + before
        if first == len(parts) - 1:
            return parts
        rows = self.spark.read.parquet(*parts[first:]).coalesce(max(1, size // MERGED_FILE_BYTES))
        return [*parts[:first], self.write(name, rows, self.new_version())]

    def commit(self, version: str, paths: dict[str, list[str]], batch: str | None = None,
               after: int | None = None) -> bool:
        """Publish tables whose rows lie in the given folders.

        With ``after`` this only succeeds while that is the newest publication.
        """
        while not (created := self._create((self.latest() if after is None else after) + 1, version, paths, batch)):
            if after is not None:
                break
        return created

    def _create(self, number: int, version: str, paths: dict[str, list[str]], batch: str | None) -> bool:
        """Create the publication of this number, whole or not at all; False if there is one already."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()
        rows = [{"number": number, "version": version, "table_name": name, "path": path, "batch": batch,
                 "published_at": now} for name, parts in paths.items() for path in parts]
        if rows:  # batches stay known when their publications are removed
            rows[0]["earlier_batches"] = self._batches()
        hadoop, conf = self.spark._jvm.org.apache.hadoop.fs, self.spark._jsc.hadoopConfiguration()
        folder = f"{self.root}/{PUBLICATIONS}"
        draft, final = hadoop.Path(f"{folder}/.{version}"), hadoop.Path(f"{folder}/{number:012d}.json")
        out = draft.getFileSystem(conf).create(draft)
        out.write("\n".join(map(json.dumps, rows)).encode())
        out.close()
        without_overwriting = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            with _one_at_a_time:
                hadoop.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, without_overwriting)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        self._created[number] = final.toString()
        self._settled |= {path for parts in paths.values() for path in parts} & self._written
        return True

    # -- removing --------------------------------------------------------
    def _fs(self, path: str):
        """Hadoop's path object and its file system."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _full(self, path: str) -> str:
        found, fs = self._fs(path)
        return fs.makeQualified(found).toString()

    def _bytes(self, path: str) -> int:
        found, fs = self._fs(path)
        return fs.getContentSummary(found).getLength()

    def files(self, folder: str) -> list[str]:
        """Every file below a folder."""
        found, fs = self._fs(folder)
        entries, names = fs.listFiles(found, True), []
        while entries.hasNext():
            names.append(entries.next().getPath().toString())
        return names

    def kept_publications(self, keep: int) -> list:
        """Rows of the publications that are among the newest ``keep`` of any of their tables."""
        pubs = self.publications()
        newest = Window.partitionBy("table_name").orderBy(F.desc("number"))
        numbers = pubs.withColumn("age", F.dense_rank().over(newest)).where(F.col("age") <= keep).select("number").distinct()
        return pubs.join(numbers, "number", "left_semi").collect()

    def unneeded_files(self, folder: str, kept: list) -> list[str]:
        """Files below a folder that the given publications don't name, by themselves or by their folder."""
        named = {unquote(self._full(row.path)) for row in kept}
        folders = named | {path.rsplit("/", 1)[0] for path in named if path.endswith(".parquet")}

        def needed(path: str) -> bool:
            above, _, file = unquote(path).rpartition("/")
            marker = file.startswith("_") and above in folders  # such as _SUCCESS
            return marker or any(unquote(path) == name or unquote(path).startswith(name + "/") for name in named)

        return [path for path in self.files(folder) if not needed(path)]

    def clean_up(self, keep: int) -> None:
        """Remove older publications and the files that only they name.

        The newest ``keep`` publications of each table stay as they are, and so do their readers.  Only what this object
        has written itself is removed, so files of earlier runs and of other writers stay.  A log read with
        ``read_all`` loses the rows of removed publications.
        """
        kept = self.kept_publications(keep)
        numbers = {row.number for row in kept}
        for number in sorted(self._created.keys() - numbers):
            path, fs = self._fs(self._created.pop(number))
            fs.delete(path, False)
        for folder in sorted(self._settled):
            unneeded = self.unneeded_files(folder, kept)
            path, fs = self._fs(folder)
            if len(unneeded) == len(self.files(folder)):
                fs.delete(path, True)
                self._settled.remove(folder)
            else:
                for file in unneeded:
                    path, fs = self._fs(file)
                    fs.delete(path, False)

    # -- reading ---------------------------------------------------------
    def publications(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(PUBLICATION).json(f"{self.root}/{PUBLICATIONS}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None  # nothing published yet
            raise

    def latest(self) -> int:
        """Number of the newest publication; 0 before the first."""
        pubs = self.publications()
        return 0 if pubs is None else pubs.agg(F.max("number")).first()[0] or 0

    def current_paths(self, name: str) -> list[str]:
        """Folders of the newest publication of ``name``; none if it was never published."""
        pubs = self.publications()
        if pubs is None:
            return []
        newest = (pubs.where(F.col("table_name") == name).groupBy("number")
                  .agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy(F.col("number").desc()).first())
        return newest["paths"] if newest else []

    def read(self, name: str) -> DataFrame | None:
        paths = self.current_paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def read_all(self, name: str) -> DataFrame | None:
        """Rows of every published version of ``name``: a log to which each publication adds."""
        paths = self.all_paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def all_paths(self, name: str) -> list[str]:
        """Folders of every publication of ``name``."""
        pubs = self.publications()
        return [] if pubs is None else [
            r.path for r in pubs.where(F.col("table_name") == name).select("path").distinct().collect()]

    def table_names(self) -> list[str]:
        pubs = self.publications()
        return [] if pubs is None else sorted(r.table_name for r in pubs.select("table_name").distinct().collect())

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the current version of every published table as a temporary view,
        so the star can be queried with ``spark.sql``."""
        names = [name for name in self.table_names() if not name.startswith("_")]
        for name in names:
            self.read(name).createOrReplaceTempView(prefix + name)
        return [prefix + n for n in names]

    def _batches(self) -> list[str]:
        """Names of all batches published so far."""
        pubs = self.publications()
        if pubs is None:
            return []
        names = F.array_append(F.coalesce("earlier_batches", F.array().cast("array<string>")), F.col("batch"))
        return sorted(row.name for row in pubs.select(F.explode(names).alias("name")).where("name is not null").distinct().collect())

    def batch_published(self, batch: str) -> bool:
        return batch in self._batches()

    def snapshot(self, name: str, suffix: str) -> str | None:
        """Copy the current version of ``name`` to a dated backup folder."""
        current = self.read(name)
        if current is None:
            return None
        path = f"{self.root}/_backups/{name}_{suffix}"
        current.write.mode("errorifexists").parquet(path)
        return path


def write_clustered(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` bucketed and sorted by ``key`` as a catalog table at ``path``.

    Joins and aggregations on ``key`` between tables bucketed the same way read
    without a shuffle, and the sort inside each file lets Parquet row-group
    statistics skip data for lookups by key.
    """
    # Dealt out as the buckets are, each bucket is written by one task into one file.
    (df.repartition(buckets, key).write.mode("errorifexists").option("path", path)
     .bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Store ``df`` partitioned by ``column`` so filters on it read only matching folders.

    The returned table has the columns and types of ``df``.
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
