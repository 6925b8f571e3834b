"""Reports and maintenance over the stored result table and its update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.time import utc_day
from streamtally.operators.counting import WINDOW_US, with_time_window
from streamtally.operators.upsert import COUNT_KEYS, last_updates, upsert_counts
from streamtally.plans.common import lasting_dir, word_records, work_dir
from streamtally.sinks.results import counts_table
from streamtally.sinks.versions import VersionedTable
from streamtally.sources.tables import read_table, table_path

HOUR_MS = 3_600_000
VERSION_CHANGES = "version int, day date, time_window long, word string, previous_count long, count long"


def windowed_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored counts, newest windows first (the documented result query)."""
    return (read_table(spark, tables_dir, "windowed_counts")
            .select("time_window", "word", "count")
            .orderBy(F.desc("time_window")))


def top_words_per_window(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent stored words of every window, ties by word.

    The rank filter lets Spark cut each group to ``top`` rows before the
    shuffle (a partial window-group limit), so a large window costs little.
    """
    stored = read_table(spark, tables_dir, "windowed_counts").where(F.col("word").isNotNull())
    w = Window.partitionBy("time_window").orderBy(F.desc("count"), F.asc("word"))
    return (stored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("time_window", "rank", "word", "count"))


def hourly_word_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 10-second counts summed per epoch-aligned UTC hour and word."""
    stored = read_table(spark, tables_dir, "windowed_counts").where(F.col("word").isNotNull())
    hour = F.col("time_window") - F.pmod("time_window", F.lit(HOUR_MS))
    return stored.groupBy(hour.alias("hour_window"), "word").agg(F.sum("count").alias("count"))


def stored_counts_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken rules in the stored table, one row per stored row and problem."""
    stored = read_table(spark, tables_dir, "windowed_counts")
    # Repeated (window, word) pairs come from a grouped count, partially
    # aggregated before its shuffle, and are joined back to their rows; a
    # null word never matches the join, so its repeats are not duplicates.
    repeated = (stored.where(F.col("word").isNotNull())
                .groupBy("time_window", "word").agg(F.count(F.lit(1)).alias("_dups"))
                .where(F.col("_dups") > 1))
    checked = stored.join(repeated, ["time_window", "word"], "left")
    problems = F.array(
        F.when(F.col("word").isNull(), F.lit("null_word")),
        F.when(F.col("_dups").isNotNull(), F.lit("duplicate_pair")),
        F.when(F.pmod("time_window", F.lit(WINDOW_US // 1000)) != 0, F.lit("misaligned_window")),
        F.when(F.col("count") < 1, F.lit("non_positive_count")),
    )
    return (checked.select("id", F.explode(F.array_compact(problems)).alias("problem")))


def reconcile_stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts against counts recomputed from the word topic, over the
    stored windows; every (window, word) whose counts differ."""
    table = read_table(spark, tables_dir, "windowed_counts")
    windows = table.select("time_window").distinct()
    stored = (table.where(F.col("word").isNotNull())
              .select("time_window", "word", F.col("count").alias("stored_count")))
    computed = (with_time_window(word_records(spark, tables_dir))
                .join(windows, "time_window", "left_semi")
                .groupBy("time_window", "word").agg(F.count(F.lit(1)).alias("computed_count")))
    both = stored.join(computed, ["time_window", "word"], "full_outer")
    return both.where(~F.col("stored_count").eqNullSafe(F.col("computed_count"))).select(
        "time_window", "word", "stored_count", "computed_count")


def distinct_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sink's update feed with each (batch_id, seq) once."""
    return read_table(spark, tables_dir, "count_updates").dropDuplicates(["batch_id", "seq"])


def count_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose count is below the previous update of the same window and word."""
    ups = distinct_updates(spark, tables_dir)
    w = Window.partitionBy("time_window", "word").orderBy("batch_id", "seq")
    return (ups.withColumn("previous_count", F.lag("count").over(w))
            .where(F.col("count") < F.col("previous_count"))
            .select("batch_id", "seq", "time_window", "word", "count", "previous_count"))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of the update feed that were delivered more than once."""
    ups = read_table(spark, tables_dir, "count_updates")
    return (ups.groupBy("batch_id")
            .agg(F.countDistinct("emitted_at").alias("deliveries"),
                 F.countDistinct("seq").alias("rows"),
                 F.min("emitted_at").alias("first_emitted"),
                 F.max("emitted_at").alias("last_emitted"))
            .where(F.col("deliveries") > 1))


def merge_count_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored table after applying an update feed in (batch_id, seq) order.

    Replayed batches repeat their rows and apply once: a replayed row has the
    same (batch_id, seq) and count, so the last update per (window, word) is
    the same with or without it, and no de-duplicating shuffle is needed.
    The last update wins even when it is lower.  Stored rows with a null
    word are kept as they are.
    """
    latest = last_updates(updates)
    return upsert_counts(stored, latest)


def upsert_window_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the update feed to the result table and return its rows with a non-null word.

    The merged table, null words included, becomes the newest version in
    ``folder``.  A later call continues from it; the first one starts from the
    stored table.
    """
    table = counts_table(spark, folder or lasting_dir(spark, "windowed-counts", tables_dir),
                         table_path(tables_dir, "windowed_counts"))
    table.replace(merge_count_updates(table.read(), read_table(spark, tables_dir, "count_updates")))
    return table.read().where(F.col("word").isNotNull()).select("time_window", "word", "count")


def result_table_versions_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Update the stored counts day by day and report what every version changed.

    A batch belongs to the UTC day of its first delivery.  Each version is made
    from the one before and one day's batches.  Rows carry the position of
    their last update, so a batch that is older than what a pair already has
    changes nothing, whatever day it comes on.
    """
    run = work_dir(spark, "count-versions")
    stored = read_table(spark, tables_dir, "windowed_counts")
    unset = {"batch_id": F.lit(None).cast("long"), "seq": F.lit(None).cast("long")}
    once = stored.where("word is not null").groupBy("time_window", "word").agg(
        F.max("id").alias("id"), F.max_by("count", "id").alias("count"))
    table = VersionedTable(spark, folder or f"{run}/table", COUNT_KEYS)
    table.replace(stored.where("word is null").select("id", *COUNT_KEYS, "count").unionByName(once).withColumns(unset))

    updates = read_table(spark, tables_dir, "count_updates")
    days = updates.groupBy("batch_id").agg(utc_day(F.min("emitted_at")).alias("day"))
    updates.drop("emitted_at").join(days, "batch_id").write.partitionBy("day").parquet(f"{run}/updates")
    by_day = spark.read.parquet(f"{run}/updates")
    last_id = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    for (day,) in sorted(by_day.select("day").distinct().collect()):
        last = (by_day.where(F.col("day") == F.lit(day)).groupBy(*COUNT_KEYS)
                .agg(F.max_by(F.struct("count", "batch_id", "seq"), F.struct("batch_id", "seq")).alias("new")))
        held = table.read().select(*COUNT_KEYS, "id", F.struct("batch_id", "seq").alias("held"),
                                   F.col("count").alias("previous_count"))
        changed = (last.join(held, COUNT_KEYS, "left")
                   .where("id is null or held.batch_id is null or struct(new.batch_id, new.seq) > held")
                   .select(F.coalesce("id", F.lit(last_id + 1) + F.monotonically_increasing_id()).alias("id"),
                           *COUNT_KEYS, "new.*", "previous_count", F.lit(day).alias("day")))
        version = table.change(changed)
        last_id = table.changes(version).agg(F.max("id")).first()[0] or last_id
    changes = table.changes()
    if changes is None:
        return spark.createDataFrame([], VERSION_CHANGES)
    return (changes.where(~F.col("count").eqNullSafe(F.col("previous_count")))
            .select(*[c.split()[0] for c in VERSION_CHANGES.split(", ")]))


def repaired_totals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The true total of every word and window, though its counter may have lost its state.

    Counts only grow, so one below its predecessor means a fresh start, and
    the predecessor has to be added back.  ``updates`` holds each update once.
    Columns: time_window, word, last_count, repaired_count, losses.
    """
    first = (stored.where(F.col("word").isNotNull()).groupBy("time_window", "word")
             .agg(F.max_by("count", "id").alias("count"))
             .withColumns({"batch_id": F.lit(None).cast("long"), "seq": F.lit(None).cast("long")}))
    history = first.unionByName(updates.where(F.col("word").isNotNull())
                                .select("time_window", "word", "count", "batch_id", "seq"))
    # The stored count has no batch and sorts first.
    previous = F.lag("count").over(Window.partitionBy("time_window", "word").orderBy("batch_id", "seq"))
    lost = F.when(F.col("count") < F.col("previous"), F.col("previous"))
    return (history.withColumn("previous", previous).groupBy("time_window", "word")
            .agg(F.max_by("count", F.struct("batch_id", "seq")).alias("last_count"),
                 F.coalesce(F.sum(lost), F.lit(0)).alias("lost"), F.count(lost).alias("losses"))
            .select("time_window", "word", "last_count",
                    (F.col("last_count") + F.col("lost")).alias("repaired_count"), "losses"))


def recovered_counts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The totals that :func:`repaired_totals` had to repair.
    Columns: time_window, word, last_count, recovered_count, losses."""
    return (repaired_totals(stored, updates).where("losses > 0")
            .withColumnRenamed("repaired_count", "recovered_count"))


def lost_count_recovery_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Repair the stored counts that a restarted counter overwrote with lower ones.

    Writes a new version of the result table, with all updates applied and
    the recovered totals in place of the lost ones, and returns what was
    recovered.
    """
    stored = read_table(spark, tables_dir, "windowed_counts")
    updates = distinct_updates(spark, tables_dir)
    recovered = recovered_counts(stored, updates).checkpoint()
    changes = (last_updates(updates).join(recovered, ["time_window", "word"], "left")
               .select("time_window", "word", F.coalesce("recovered_count", "count").alias("count")))
    upsert_counts(stored, changes).write.mode("overwrite").parquet(out_path or work_dir(spark, "recovered-counts"))
    return recovered
