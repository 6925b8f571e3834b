"""Health reports over the topic dumps and consumer positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import STRIP_CHARS, decode_utf8, is_one_word, is_valid_utf8, strip_blanks
from streamtally.operators.prefix import with_stream_time
from streamtally.operators.records import distinct_records
from streamtally.plans.common import work_dir
from streamtally.sources.tables import TOPIC_TABLES, read_table


def all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three topic dumps as one DataFrame of records."""
    return reduce(DataFrame.unionByName, [read_table(spark, tables_dir, t) for t in TOPIC_TABLES])


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, repeated rows, tombstones, offset range and
    gaps, time range and values that are not valid UTF-8."""
    per_offset = (all_topics(spark, tables_dir)
                  .groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max(F.col("value").isNull().cast("int")).alias("null_value"),
                       F.max((~is_valid_utf8("value")).cast("int")).alias("bad_utf8"),
                       F.min("timestamp").alias("ts")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("copies") - 1).alias("repeated_rows"),
                 F.sum("null_value").cast("long").alias("tombstones"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.min("ts").alias("min_ts"),
                 F.max("ts").alias("max_ts"),
                 F.coalesce(F.sum("bad_utf8"), F.lit(0)).cast("long").alias("invalid_utf8"))
            .withColumn("missing_offsets",
                        F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "repeated_rows", "tombstones", "min_offset",
                    "max_offset", "missing_offsets", "min_ts", "max_ts", "invalid_utf8"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and topic partition: committed position, retained range and lag."""
    offsets = read_table(spark, tables_dir, "consumer_offsets")
    ranges = (all_topics(spark, tables_dir).groupBy("topic", "partition")
              .agg(F.min("offset").alias("start_offset"),
                   (F.max("offset") + 1).alias("end_offset")))
    groups = offsets.select("group_id", "topic").distinct()
    commits = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"))
    rows = (groups.join(ranges, "topic")
            .join(commits, ["group_id", "topic", "partition"], "left"))
    position = F.greatest(F.coalesce("committed_offset", "start_offset"), F.col("start_offset"))
    return rows.select("group_id", "topic", "partition", "committed_offset", "start_offset",
                       "end_offset",
                       F.greatest(F.col("end_offset") - position, F.lit(0)).cast("long").alias("lag"))


def late_record_report(spark: SparkSession, tables_dir: str, threshold_s: float = 60.0) -> DataFrame:
    """Records more than ``threshold_s`` seconds behind their partition's stream time."""
    recs = distinct_records(all_topics(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp"))
    timed = with_stream_time(recs)
    lateness = (F.unix_micros("stream_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (timed.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > F.lit(threshold_s))
            .select("topic", "partition", "offset", "timestamp", "stream_time", "lateness_seconds"))


def retry_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads written more than once: equal key, value and timestamp at
    different offsets of one topic.

    Values are compared by length and SHA-256 digest, computed before the
    shuffle, so the grouping moves 40 bytes per record instead of the whole
    payload; two different values with the same length and digest would
    need a SHA-256 collision.  Keys are short and compared as they are
    (a null key equals a null key).
    """
    recs = distinct_records(all_topics(spark, tables_dir).where(F.col("value").isNotNull())
                            .select("topic", "partition", "offset", "key", "timestamp",
                                    F.length("value").alias("_len"),
                                    F.sha2("value", 256).alias("_digest")))
    return (recs.groupBy("topic", "key", "timestamp", "_len", "_digest")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("partition", "offset")).alias("first"))
            .where(F.col("copies") >= 2)
            .select("topic", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "copies"))


def classify_words(words: DataFrame) -> DataFrame:
    """Validate word-topic records: adds ``reason`` (null when valid).

    Valid: non-null, valid UTF-8, and empty or one run of word characters
    that equals its own lower-case form.
    """
    text = decode_utf8("value")
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(~is_valid_utf8("value"), F.lit("invalid_utf8"))
              .when((text != F.lit("")) & ~is_one_word(text), F.lit("not_one_word"))
              .when(F.lower(text) != text, F.lit("not_lower_case")))
    return words.withColumn("text", text).withColumn("reason", reason)


def word_topic_quarantine(spark: SparkSession, tables_dir: str,
                          quarantine_path: str | None = None,
                          valid_path: str | None = None) -> DataFrame:
    """Records of the word topic a tokenizer could not have written, with the
    first reason that applies.  Invalid records are written to a quarantine
    table and valid ones passed on unchanged, to the given paths or else under
    the session's checkpoint folder."""
    checked = classify_words(read_table(spark, tables_dir, "words"))
    # Copies of a record classify alike, so records are classified first and
    # only the invalid ones, with the reported columns, cross the shuffle
    # that removes copies.
    invalid = distinct_records(checked.where(F.col("reason").isNotNull())
                               .select("topic", "partition", "offset", "text", "reason"))
    quarantine_path = quarantine_path or work_dir(spark, "word-quarantine")
    invalid.write.mode("overwrite").parquet(quarantine_path)
    (distinct_records(checked.where(F.col("reason").isNull()).drop("text", "reason"))
     .write.mode("overwrite").parquet(valid_path or work_dir(spark, "valid-words")))
    invalid = spark.read.parquet(quarantine_path)
    return invalid.select("partition", "offset", F.col("text").alias("value"), "reason")


def textline_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem records of the text-line topic: tombstones, undecodable bytes,
    blank values and values with surrounding white space."""
    recs = read_table(spark, tables_dir, "textlines")
    text = decode_utf8("value")
    stripped = strip_blanks(text, STRIP_CHARS)
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(~is_valid_utf8("value"), F.lit("invalid_utf8"))
              .when(stripped == F.lit(""), F.lit("blank"))
              .when(stripped != text, F.lit("untrimmed")))
    # Classified before copies are removed: only problem records, as
    # position, reason and length, cross the shuffle.
    problems = (recs.select("topic", "partition", "offset", reason.alias("reason"),
                            F.char_length(text).cast("long").alias("chars"))
                .where(F.col("reason").isNotNull()))
    return distinct_records(problems).select("partition", "offset", "reason", "chars")
