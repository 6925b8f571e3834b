"""Keyed tables that keep every version of their rows.

A version is a set of changed rows over the version before it, a snapshot of
all rows, or both.  Its files are written first; one row appended to the
table's log then makes it the newest version, so a reader sees it whole or not
at all, and a run that fails leaves the table as it was.  One writer at a time
may add versions.

    <folder>/log/     one row per version
    <folder>/rows/    a folder of rows for each change and snapshot
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.upsert import upsert
from streamtally.sources.tables import read_stored

LOG_SCHEMA = "version int, changes string, snapshot string, update_log string, through_batch long"
# Changes that a reader merges at most; one more, and they are folded into a snapshot.
MOST_CHANGES = 20


class VersionedTable:
    """A table in ``folder`` with at most one row for each value of ``keys``.

    Rows whose key has a null are never changed, only kept.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark, self.folder, self.keys = spark, folder.rstrip("/"), keys

    def versions(self) -> list[Row]:
        """The log, oldest version first; its size is the number of versions."""
        log = read_stored(self.spark, f"{self.folder}/log", LOG_SCHEMA).collect()
        log.sort(key=lambda entry: entry.version)
        if [entry.version for entry in log] != list(range(len(log))):
            raise RuntimeError(f"{self.folder} was changed by two writers at once")
        return log

    def through_batch(self, update_log: str) -> int:
        """The last batch of a job's update log that the table holds; -1 without any."""
        return max((v.through_batch for v in self.versions() if v.update_log == update_log), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, by default the newest one."""
        log = [v for v in self.versions() if version is None or v.version <= version]
        base = max(i for i, v in enumerate(log) if v.snapshot)
        rows = self.spark.read.parquet(log[base].snapshot)
        pending = [v for v in log[base + 1:] if v.changes]
        if not pending:
            return rows
        later = self._changes(pending)
        if len(pending) == 1:
            # A change has one row for each key, so there is nothing to choose from.
            return upsert(rows, later, self.keys)
        newest = later.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), "version").alias("row"))
        return upsert(rows, newest.select("row.*"), self.keys)

    def changes(self, version: int | None = None) -> DataFrame | None:
        """Every changed row, or those of one version, with the ``version`` that changed it; None without any."""
        return self._changes([v for v in self.versions() if version in (None, v.version)])

    def _changes(self, log: list[Row]) -> DataFrame | None:
        parts = [self.spark.read.parquet(v.changes).withColumn("version", F.lit(v.version)) for v in log if v.changes]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def adopt(self, path: str) -> int:
        """Make the table stored in ``path`` the newest version, without copying it."""
        return self._add(len(self.versions()), None, path)

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows`` the newest version and return its number."""
        return self._add(len(self.versions()), None, self._write(rows))

    def change(self, rows: DataFrame, update_log: str | None = None, through_batch: int | None = None) -> int:
        """Put ``rows``, one for each key, over the newest version; returns the new version's number.

        They may have further columns, which :meth:`changes` returns.  If they
        come from a job's update log, its name and their last batch are kept.
        """
        log = self.versions()
        path = self._write(rows)
        pending = len(log) - max(i for i, v in enumerate(log) if v.snapshot)
        snapshot = None
        if pending > MOST_CHANGES:
            snapshot = self._write(upsert(self.read(), self.spark.read.parquet(path), self.keys))
        return self._add(len(log), path, snapshot, update_log, through_batch)

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.folder}/rows/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    def _add(self, version: int, *entry: str | int | None) -> int:
        columns = [F.lit(value).cast(c.split()[1]).alias(c.split()[0])
                   for value, c in zip_longest((version, *entry), LOG_SCHEMA.split(", "))]
        self.spark.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(f"{self.folder}/log")
        return version
