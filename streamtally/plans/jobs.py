"""Queries that run a streaming job once over topic dumps and return its output.

Each starts the job with ``trigger(availableNow=True)`` on the dump file in
``tables_dir``, waits for it to drain, and reads back what its sink wrote.
Working folders (sink, checkpoint) are fresh per run under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.offsets import after_commits
from streamtally.operators.upsert import COUNT_KEYS
from streamtally.plans.common import work_dir
from streamtally.plans.store import distinct_updates, repaired_totals
from streamtally.sinks.archive import read_archive
from streamtally.sinks.delivery import read_ledger
from streamtally.sinks.outbox import read_outbox
from streamtally.sinks.results import counts_table, fold_updates, read_update_log
from streamtally.sinks.versions import VersionedTable
from streamtally.sources.files import stream_file_table
from streamtally.sources.tables import read_table, table_path
from streamtally.sources.topics import stream_topic_dump
from streamtally.streaming import jobs

ONCE = {"availableNow": True}


def _arriving(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder, and the name in it if need be, under which a table is streamed.

    Spark streams from folders only, so a table stored as a single file is
    picked by name from the folder that holds it.
    """
    path = table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return tables_dir, f"{name}.parquet"
    return path, None


def _dump_stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Stream a topic table stored as a folder of part files or as a single file."""
    return stream_topic_dump(spark, *_arriving(spark, tables_dir, topic))


def run_once(query) -> None:
    """Wait for an ``availableNow`` query to finish; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def tokenizer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize the text-line topic into the word topic; returns one row per
    token with its source partition, offset and position."""
    run = work_dir(spark, "tokenizer")
    run_once(jobs.start_tokenizer(_dump_stream(spark, tables_dir, "textlines"), f"{run}/words",
                                  f"{run}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{run}/words").select(
        "partition", "offset", F.col("position").cast("int").alias("position"), F.col("value").cast("string").alias("word"), F.col("timestamp").alias("ts"))


def result_table(spark: SparkSession, tables_dir: str, updates_dir: str, folder: str) -> DataFrame:
    """Upsert a stopped job's updates into the result table kept in ``folder``,
    which starts as the stored one, and return its rows with a non-null word."""
    table = counts_table(spark, folder, table_path(tables_dir, "windowed_counts"))
    fold_updates(table, updates_dir, stopped=True)
    return table.read().where(F.col("word").isNotNull()).select("time_window", "word", "count")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the word topic per 10-second window and upsert into the result table."""
    run = work_dir(spark, "word-count")
    run_once(jobs.start_word_count(_dump_stream(spark, tables_dir, "words"), f"{run}/updates",
                                   f"{run}/checkpoint", trigger=ONCE))
    return result_table(spark, tables_dir, f"{run}/updates", f"{run}/windowed_counts")


def word_count_reseed_job(spark: SparkSession, tables_dir: str, group: str = "word-counter") -> DataFrame:
    """Restart the word count after its checkpoint is lost.

    The new counter starts from the repaired stored totals instead of zero and
    reads on where the consumer group had committed.  Its counts become a new
    version of the result table, whose rows with a non-null word are returned.
    """
    run = work_dir(spark, "word-count-reseed")
    totals = repaired_totals(read_table(spark, tables_dir, "windowed_counts"), distinct_updates(spark, tables_dir))
    totals.select("time_window", "word", F.col("repaired_count").alias("count")).write.parquet(f"{run}/totals")
    words = after_commits(_dump_stream(spark, tables_dir, "words"), read_table(spark, tables_dir, "consumer_offsets"), group)
    run_once(jobs.start_word_count(words, f"{run}/updates", f"{run}/checkpoint", trigger=ONCE, totals_dir=f"{run}/totals"))
    return result_table(spark, tables_dir, f"{run}/updates", f"{run}/windowed_counts")


def text_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize and count the text-line topic in one streaming job and upsert."""
    run = work_dir(spark, "text-word-count")
    run_once(jobs.start_text_word_count(_dump_stream(spark, tables_dir, "textlines"),
                                        f"{run}/updates", f"{run}/checkpoint", trigger=ONCE))
    return result_table(spark, tables_dir, f"{run}/updates", f"{run}/windowed_counts")


def inbox_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry arriving text files through every stage: publish their lines, split
    them into words, and keep word counts per window in a result table."""
    run = work_dir(spark, "inbox-word-count")
    files = stream_file_table(spark, *_arriving(spark, tables_dir, "text_files"))
    run_once(jobs.start_text_feed(files, f"{run}/lines", f"{run}/checkpoint/lines", trigger=ONCE))
    run_once(jobs.start_tokenizer(stream_topic_dump(spark, f"{run}/lines"), f"{run}/words", f"{run}/checkpoint/words",
                                  trigger=ONCE, dedupe=False))
    run_once(jobs.start_word_count(stream_topic_dump(spark, f"{run}/words"), f"{run}/updates", f"{run}/checkpoint/counts",
                                   trigger=ONCE, dedupe=False))
    table = VersionedTable(spark, f"{run}/counts", COUNT_KEYS)
    table.replace(spark.createDataFrame([], "time_window long, word string, count long"))
    fold_updates(table, f"{run}/updates", stopped=True)
    return table.read()


def processing_time_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second window of the consumer's clock when each
    micro-batch is read, as a wall-clock stamping consumer counts them.

    Results depend on when the job runs; the total per word does not.
    """
    run = work_dir(spark, "processing-time-word-count")
    run_once(jobs.start_text_word_count(_dump_stream(spark, tables_dir, "textlines"),
                                        f"{run}/updates", f"{run}/checkpoint", trigger=ONCE,
                                        processing_time=True))
    log = read_update_log(spark, f"{run}/updates")
    return (log.groupBy("time_window", "word")
            .agg(F.max_by("count", "batch_id").alias("count")))


def login_notification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect failed logins and notify while the job runs: an e-mail for the
    first failure of a key and window, an alert for every further one.
    Returns the notifications delivered, with their texts."""
    run = work_dir(spark, "login-notifications")
    run_once(jobs.start_failed_logins(_dump_stream(spark, tables_dir, "loglines"), f"{run}/out",
                                      f"{run}/checkpoint", trigger=ONCE, notify=True))

    def texts(outbox: str, route: str, text: str) -> DataFrame:
        return read_outbox(spark, f"{run}/out", outbox).select(
            "key", "time_window", "count", F.lit(route).alias("route"), F.col(text).alias("text"))

    written = texts("alerts", "alert", "message").unionByName(texts("emails", "email", "body"))
    delivered = read_ledger(spark, f"{run}/out/delivered").select("key", "time_window", "count", "route")
    return (written.join(delivered, ["key", "time_window", "count", "route"], "left_semi")
            .select("key", "time_window", "count", "route", "text"))


def topic_archive_job(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the records of the three topics, each once and unchanged, by topic and day."""
    run = work_dir(spark, "topic-archive")
    archive_dir = archive_dir or f"{run}/archive"
    for topic in ("textlines", "words", "loglines"):
        run_once(jobs.start_archive(_dump_stream(spark, tables_dir, topic), archive_dir,
                                    f"{run}/checkpoint-{topic}", trigger=ONCE))
    return read_archive(spark, archive_dir)


def failed_login_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect failed logins per key and 10-second window; every failure emits
    a routed update, and alert and e-mail outboxes are written."""
    run = work_dir(spark, "failed-logins")
    run_once(jobs.start_failed_logins(_dump_stream(spark, tables_dir, "loglines"),
                                      f"{run}/out", f"{run}/checkpoint", trigger=ONCE))
    return read_outbox(spark, f"{run}/out", "updates").select("key", "time_window", "count", "route")
