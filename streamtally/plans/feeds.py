"""Feeders: text files and event tables published to topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.logs import render_log_line
from streamtally.functions.text import file_lines, is_blank, split_lines, strip_blanks
from streamtally.plans.common import work_dir
from streamtally.sinks.topics import publish, publish_kafka
from streamtally.sources.tables import read_table
from streamtally.sources.topics import TOPIC_SCHEMA


def line_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text file: lines the feeder publishes and blank lines it drops."""
    blank = F.transform(F.coalesce(split_lines("content"), F.array().cast("array<string>")), is_blank)
    tally = F.aggregate(blank, F.struct(F.lit(0).cast("long").alias("published"), F.lit(0).cast("long").alias("dropped")),
                        lambda n, b: F.struct((n.published + (~b).cast("long")).alias("published"),
                                              (n.dropped + b.cast("long")).alias("dropped")))
    return (read_table(spark, tables_dir, "text_files").select("path", tally.alias("n"))
            .select("path", "n.published", "n.dropped"))


def send_lines(rows: DataFrame, line: str, topic: str, topic_dir: str | None = None,
               bootstrap_servers: str | None = None, **options) -> int:
    """Publish a text column as keyless records: to Kafka if servers are named,
    else to the file dump in ``topic_dir``, for which :func:`publish` takes
    ``options``.  Returns the number published."""
    if bootstrap_servers:
        return publish_kafka(rows, bootstrap_servers, topic, F.col(line))
    if not topic_dir:
        raise ValueError("name a folder or the servers to publish to")
    return publish(rows, topic_dir, topic, F.col(line), **options)


def feed_text_files(text_files: DataFrame, topic_dir: str | None = None, topic: str = "textlines",
                    bootstrap_servers: str | None = None, behind: DataFrame | None = None) -> int:
    """Publish the stripped, non-blank lines of text files as keyless records.

    In a file dump the lines of one file stay in one topic partition in file
    order, and the path and line number travel as header columns.  Returns
    the number published.
    """
    kept = (file_lines(text_files).where(~F.col("blank"))
            .select("path", "line_no", strip_blanks("line").alias("line")))
    return send_lines(kept, "line", topic, topic_dir, bootstrap_servers, headers=["path", "line_no"],
                      cluster=["path"], order=["path", "line_no"], behind=behind)


def text_file_feed_job(spark: SparkSession, tables_dir: str, topic_dir: str | None = None,
                       topic: str = "textlines") -> DataFrame:
    """Feed every text file into the text-line topic and return the published lines."""
    topic_dir = topic_dir or work_dir(spark, "textlines-topic")
    feed_text_files(read_table(spark, tables_dir, "text_files"), topic_dir, topic)
    return spark.read.parquet(topic_dir).select(
        "path", "line_no", F.col("value").cast("string").alias("value"))


def event_log_lines(events: DataFrame, failure_type: str = "error") -> DataFrame:
    """Render events as five-field log lines; ``ts`` is UTC wall-clock time.

    Rows without ts, user_id or event_type are skipped.  Columns: event_id, value.
    """
    ok = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                      & F.col("event_type").isNotNull())
    return ok.select("event_id", render_log_line(
        F.col("event_id"), F.col("ts").cast("timestamp_ntz"), F.col("user_id"),
        F.col("event_type"), failure_type).alias("value"))


def feed_events(events: DataFrame, topic_dir: str | None = None, topic: str = "loglines",
                bootstrap_servers: str | None = None, behind: DataFrame | None = None) -> int:
    """Publish events as log lines (:func:`event_log_lines`); returns the number published."""
    return send_lines(event_log_lines(events), "value", topic, topic_dir, bootstrap_servers,
                      headers=["event_id"], behind=behind)


def log_feed_job(spark: SparkSession, tables_dir: str, topic_dir: str | None = None,
                 topic: str = "loglines") -> DataFrame:
    """Render the event table as log lines, publish them to the log-line topic,
    and return what was published (event_id, value)."""
    topic_dir = topic_dir or work_dir(spark, "loglines-topic")
    feed_events(read_table(spark, tables_dir, "events"), topic_dir, topic)
    return spark.read.parquet(topic_dir).select(
        "event_id", F.col("value").cast("string").alias("value"))


def topic_feed_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the text files and the events to the topics of the dumps
    ``textlines`` and ``loglines``, behind the records that these hold.

    What is published goes to ``folder``; the dumps stay as they are.  Another
    call for the same folder adds the messages once more, behind the first ones.
    Returns every message there.
    """
    folder = folder or work_dir(spark, "topic-feed")
    for table, source, feed in (("textlines", "text_files", feed_text_files), ("loglines", "events", feed_events)):
        held = read_table(spark, tables_dir, table)
        named = held.where(F.col("topic").isNotNull()).select("topic").first()
        feed(read_table(spark, tables_dir, source), f"{folder}/{table}", named["topic"] if named else table, behind=held)
    columns = ["topic", "partition", "offset", F.col("value").cast("string").alias("value")]
    return (spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/textlines").select(*columns)
            .unionByName(spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/loglines").select(*columns)))
