"""The stored result table of the word count and its update log.

The result table holds ``time_window, word, count`` and is unique on
(time_window, word) for non-null words.  A streaming job does not rewrite it
on every micro-batch; it appends the batch's new absolute counts to an
update log partitioned by ``batch_id``.  Appending is idempotent for readers:
a replayed micro-batch writes the same counts again under the same batch id,
which changes no maximum.

From time to time the logged batches are folded into a new version of the
table (:func:`fold_updates`).  The current counts are then those of the newest
version with the batches logged since (:func:`current_counts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.upsert import COUNT_KEYS, last_updates, upsert_counts, with_ids
from streamtally.sinks.versions import VersionedTable
from streamtally.sources.tables import read_stored

UPDATE_SCHEMA = "time_window long, word string, count long, batch_id long"


def append_updates(batch: DataFrame, batch_id: int, updates_dir: str) -> None:
    """Append one micro-batch of ``time_window, word, count`` updates to the log."""
    batch.write.mode("append").parquet(f"{updates_dir}/batch_id={batch_id}")


def read_update_log(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The update log: ``time_window, word, count, batch_id``; empty if nothing was logged yet."""
    return read_stored(spark, updates_dir, UPDATE_SCHEMA)


def counts_table(spark: SparkSession, folder: str, start: str) -> VersionedTable:
    """The result table kept in ``folder``; a new one begins with the table stored in ``start``."""
    table = VersionedTable(spark, folder, COUNT_KEYS)
    if not table.versions():
        table.adopt(start)
    return table


def _logged_since(table: VersionedTable, updates_dir: str) -> DataFrame:
    return read_update_log(table.spark, updates_dir).where(F.col("batch_id") > table.through_batch(updates_dir))


def current_counts(table: VersionedTable, updates_dir: str) -> DataFrame:
    """The result table after every logged update: each (time_window, word)
    with updates takes its newest count; other rows stay, null words included."""
    return upsert_counts(table.read(), last_updates(_logged_since(table, updates_dir), order=["batch_id"]))


def fold_updates(table: VersionedTable, updates_dir: str, stopped: bool = False) -> None:
    """Make a new version of the table from the batches logged since the last one.

    The job may go on logging meanwhile.  Its newest batch can be incomplete
    and is left for the next time, unless the job has ``stopped``.
    """
    logged = _logged_since(table, updates_dir)
    first, last = logged.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None or (first == last and not stopped):
        return
    through = last if stopped else last - 1
    changes = last_updates(logged.where(F.col("batch_id") <= through), order=["batch_id"])
    rows = table.read()
    table.change(with_ids(changes, rows) if "id" in rows.columns else changes, updates_dir, through)
