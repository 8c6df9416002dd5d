"""Tables that change together: readers see all of a refresh or none of it.

A refresh writes new folders only, ``<root>/<table>/run=<id>/...``, and ends by
publishing one small file that lists the folders of every table. Readers take the
latest list. So a refresh that fails halfway changes nothing for them, and tables
partitioned by month, or by zone and month, share the folders of all months that it
didn't touch.

One refresh may run at a time. Folders that no list names any more stay until the
caller clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampgrid.sources.tables import rebalance_enabled

ZONE_MONTH = ("country", "month")
MONTH = ("month",)
_TIMES_CONF = "spark.sql.parquet.outputTimestampType"
_LIST = "version long, publisher string, table string, run string, part string"


class Snapshots:
    """The published tables under ``root``, plus what this refresh has written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.refresh = uuid.uuid4().hex[:12]
        self._writes = 0
        self._listed: dict[tuple, DataFrame] = {}
        self.version, self.folders = self._published()

    def _published(self) -> tuple[int, dict[str, set[tuple[str, str]]]]:
        """The latest version and each table's folders, as (run, part)."""
        try:
            lists = self.spark.read.schema(_LIST).parquet(f"{self.root}/_published")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        latest = lists.agg(F.max(F.struct("version", "publisher"))).first()[0]
        if latest is None:
            return 0, {}
        found: dict[str, set[tuple[str, str]]] = {}
        for r in lists.where((F.col("version") == latest.version) & (F.col("publisher") == latest.publisher)).collect():
            found.setdefault(r.table, set()).add((r.run, r.part))
        return latest.version, found

    def read(self, table: str, schema: T.StructType, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its partitions. A table without any
        folder is empty. Partition columns that ``schema`` names can be filtered
        on to skip folders. The files of the same folders are listed once."""
        folders = sorted(f for f in self.folders.get(table, ()) if parts is None or f[1] in parts)
        if not folders:
            return self.spark.createDataFrame([], schema)
        key = (table, schema.json(), *folders)
        if key not in self._listed:
            base = f"{self.root}/{table}"
            paths = [f"{base}/run={run}/{part}".rstrip("/") for run, part in folders]
            self._listed[key] = self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)
        return self._listed[key]

    def _new_run(self) -> str:
        self._writes += 1
        return f"{self.refresh}-{self._writes}"

    def changed(self, table: str) -> list[str]:
        """Partitions of a table that this refresh has written."""
        return sorted({part for run, part in self.folders.get(table, ()) if run.startswith(self.refresh)})

    def write(self, table: str, rows: DataFrame) -> None:
        """Write rows that take the place of a whole table."""
        run = self._new_run()
        rows.write.parquet(f"{self.root}/{table}/run={run}")
        self.folders[table] = {(run, "")}

    def write_months(self, table: str, rows: DataFrame, replace: Collection[str] | None = None, by: tuple[str, ...] = ZONE_MONTH,
                     partitioned: bool = False) -> None:
        """Write rows that take the place of their partitions (``by`` zone and month, or
        month), and of those in ``replace``, which may have no rows any more. Rows
        already ``partitioned`` that way are written where they are."""
        run = self._new_run()
        path = f"{self.root}/{table}/run={run}"
        if not partitioned and rebalance_enabled(self.spark):
            rows = rows.hint("rebalance", *by)
        with _times_as_integers(self.spark):
            rows.write.partitionBy(*by).parquet(path)
        written = partitions(self.spark.read.schema(rows.schema).parquet(path), by)
        gone = {*written, *(replace or ())}
        kept = {f for f in self.folders.get(table, ()) if f[1] not in gone}
        self.folders[table] = kept | {(run, part) for part in written}

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table without partitions; returns the stored rows."""
        run = self._new_run()
        path = f"{self.root}/{table}/run={run}"
        rows.write.parquet(path)
        self.folders[table] = self.folders.get(table, set()) | {(run, "")}
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self) -> int:
        """Show readers everything written so far, in one step."""
        rows = [(self.version + 1, self.refresh, table, run, part) for table, found in self.folders.items() for run, part in sorted(found)]
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").parquet(f"{self.root}/_published")
        self.version += 1
        return self.version


@contextmanager
def _times_as_integers(spark: SparkSession) -> Iterator[None]:
    """Store times as integers, which takes far less time for large tables than the
    12-byte form that Spark writes unless told otherwise. Readers see no difference."""
    before = spark.conf.get(_TIMES_CONF)
    spark.conf.set(_TIMES_CONF, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(_TIMES_CONF, before)


def partitions(rows: DataFrame, by: tuple[str, ...] = ZONE_MONTH) -> list[str]:
    """The partitions that rows with the columns ``by`` fall into (at most one for each
    zone and month)."""
    named = lambda value: "__HIVE_DEFAULT_PARTITION__" if value is None else value
    return ["/".join(f"{name}={named(r[name])}" for name in by) for r in rows.select(*by).distinct().collect()]
