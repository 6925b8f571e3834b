"""Word counts and vocabulary reports over the text-line and word topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import strip_blanks, tokens
from streamtally.functions.time import (
    DAY_US, HOUR_US, SECOND_US, bucket_start_ms, bucket_start_ts, epoch_micros, floor_to,
)
from streamtally.operators.counting import WINDOW_US, running_totals, window_count, with_time_window
from streamtally.operators.prefix import with_stream_time
from streamtally.operators.records import RECORD_KEYS, distinct_records, topic_text
from streamtally.plans.common import text_records, text_tokens, topic_values, word_records
from streamtally.sources.tables import read_table, table_bytes

# 2024-01-01 00:00:00 UTC, the time origin of documents turned into lines.
DOCUMENT_EPOCH_US = 1_704_067_200 * SECOND_US
# Lines whose word pairs one task counts before they are shuffled.  A line has many
# pairs that occur once, so memory follows the lines.
PAIRED_LINES = 100_000
# Stored bytes of documents whose words one task counts.  Most words occur once in
# their window, so memory follows the text.
COUNTED_BYTES = 4 * 1024 * 1024


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second window of the text-line topic, newest windows
    first: the batch form of the streaming word count and of the documented
    result query over it."""
    counts = window_count(text_tokens(spark, tables_dir), ["word"], "timestamp", WINDOW_US)
    return counts.select("time_window", "word", "count").orderBy(F.desc("time_window"), "word")


def total_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word over the whole text-line topic: token count and lines holding it.

    With a line's words sorted, each occurrence that differs from the one
    before it is the word's first in that line, so one grouping counts both.
    """
    lines = text_records(spark, tables_dir, "textlines").select(F.array_sort(tokens("text")).alias("t"))
    marked = F.expr("transform(t, (w, i) -> named_struct('word', w, 'first', i = 0 or t[i - 1] != w))")
    return (lines.select(F.explode(marked).alias("w")).groupBy("w.word")
            .agg(F.count(F.lit(1)).alias("count"), F.count_if("w.first").alias("lines")))


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each word first and last appeared, and in how many lines."""
    recs = text_records(spark, tables_dir, "textlines")
    per_line = recs.select("timestamp", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    return per_line.groupBy("word").agg(F.min("timestamp").alias("first_seen"),
                                        F.max("timestamp").alias("last_seen"),
                                        F.count(F.lit(1)).alias("lines"))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: tokens, words first seen in that hour and the running vocabulary."""
    counts = (text_tokens(spark, tables_dir)
              .groupBy("word", bucket_start_ts("timestamp", HOUR_US).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    first = F.min("hour_start").over(Window.partitionBy("word"))
    per_hour = (counts.withColumn("new", F.col("hour_start") == first).groupBy("hour_start")
                .agg(F.sum("n").alias("tokens"), F.count_if("new").alias("new_words")))
    # One row per hour of the log: a single ordered window over a few hundred rows.
    w = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (per_hour.withColumn("vocabulary", F.sum("new_words").over(w))
            .select("hour_start", "tokens", "new_words", "vocabulary"))


def windowed_bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs within lines per 10-second window.

    Lines are dealt by position to as many tasks as :data:`PAIRED_LINES` asks for.
    """
    lines = read_table(spark, tables_dir, "textlines")
    tasks = max(spark.sparkContext.defaultParallelism, 1 + lines.count() // PAIRED_LINES)
    recs = topic_text(lines.repartition(tasks, "partition", "offset")).select("timestamp", tokens("text").alias("t"))
    pairs = F.expr("transform(sequence(0, size(t) - 2), i -> named_struct('first', t[i], 'second', t[i + 1]))")
    bigrams = (recs.where(F.size("t") >= 2)
               .select("timestamp", F.explode(pairs).alias("p"))
               .select("timestamp", "p.first", "p.second"))
    return window_count(bigrams, ["first", "second"], "timestamp", WINDOW_US).select(
        "time_window", "first", "second", "count")


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words per 10-second window, within 5% of the exact number in
    every window.

    The bound has to hold for windows of a handful of words too, where a
    hashing sketch (HyperLogLog) can merge two words into one register and
    miss by far more than 5%.  So the count is exact and still cheap: the
    distinct (window, word) pairs are the grouping keys of the windowed word
    count, partial aggregation keeps one row per pair and task before the
    shuffle, and the second grouping per window reads one row per pair.
    """
    pairs = with_time_window(text_tokens(spark, tables_dir)).select("time_window", "word").distinct()
    return pairs.groupBy("time_window").agg(F.count(F.lit(1)).cast("double").alias("distinct_words"))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter words holding at least ``share`` of all tokens, with counts.

    Counts are exact: a grouped count with map-side partial aggregation keeps
    one row per word and task before the shuffle.  The per-word counts (one
    row per distinct word) are checkpointed, so the token total and the
    filter read them without tokenizing the topic twice.
    """
    counts = (text_tokens(spark, tables_dir).groupBy("word")
              .agg(F.count(F.lit(1)).alias("c")).checkpoint())
    total = counts.agg(F.sum("c")).scalar()
    return (counts.where(F.col("c") >= F.lit(share) * total)
            .select("word", F.col("c").cast("double").alias("count")))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line length in code points.

    ``percentile_approx`` returns actual lengths whose rank error is at most
    lines / ``accuracy``; count and maximum are exact.
    """
    lens = distinct_records(topic_values(spark, tables_dir, "textlines")
                            .select(*RECORD_KEYS, F.char_length("text").alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lens.agg(F.count(F.lit(1)).alias("lines"), q.alias("q"), F.max("n").alias("max_chars")) \
        .select("lines", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                F.col("q")[2].cast("long").alias("p99"), F.col("max_chars").cast("long").alias("max_chars"))


def coalesced_word_updates(spark: SparkSession, tables_dir: str, commit_us: int = SECOND_US) -> DataFrame:
    """Word-count updates as commits coalesce them: per commit interval, the new
    total of every (window, word) changed in it."""
    words = with_time_window(word_records(spark, tables_dir))
    per_commit = (words.withColumn("commit_end", F.timestamp_micros(
        floor_to(epoch_micros("timestamp"), commit_us) + F.lit(commit_us)))
        .groupBy("time_window", "word", "commit_end").agg(F.count(F.lit(1)).alias("m")))
    return running_totals(per_commit, ["time_window", "word"], "commit_end", "m").select(
        "commit_end", "time_window", "word", "count")


def late_word_count(spark: SparkSession, tables_dir: str, retention_us: int = DAY_US) -> DataFrame:
    """Event-time word counts per window, dropping records that reach their
    partition after stream time has passed their window by the retention."""
    timed = with_time_window(with_stream_time(word_records(spark, tables_dir)))
    window_end_us = F.col("time_window") * F.lit(1000) + F.lit(WINDOW_US)
    late = window_end_us <= epoch_micros("stream_time") - F.lit(retention_us)
    return (timed.where(~F.coalesce(late, F.lit(False)))
            .groupBy("time_window", "word").agg(F.count(F.lit(1)).alias("count")))


def document_lines(documents: DataFrame) -> DataFrame:
    """Documents as timestamped text lines.

    Text is split on LF and lines are numbered from 0, blank ones included;
    a line's time is 2024-01-01 UTC plus (doc_id + line number) seconds.
    Lines are stripped and blank ones dropped.  Columns: ts, value.
    """
    lines = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return (lines.select(
        F.timestamp_micros(F.lit(DOCUMENT_EPOCH_US)
                           + (F.col("doc_id") + F.col("line_no")) * F.lit(SECOND_US)).alias("ts"),
        strip_blanks("line").alias("value"))
        .where(F.col("value") != F.lit("")))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 10-second window over documents turned into timed text lines.

    The lines of a window are brought together before they are split into words.
    They are smaller than their counted words, and the tasks that read documents
    hold no counts.  :data:`COUNTED_BYTES` sets how many tasks count.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                1 + table_bytes(spark, tables_dir, "documents") // COUNTED_BYTES)
    lines = document_lines(read_table(spark, tables_dir, "documents")).repartition(
        tasks, bucket_start_ms("ts", WINDOW_US))
    words = lines.select("ts", F.explode(tokens("value")).alias("word"))
    return window_count(words, ["word"], "ts", WINDOW_US).select("time_window", "word", "count")


def trending_words(spark: SparkSession, tables_dir: str, min_count: int = 20,
                   ratio: float = 5.0) -> DataFrame:
    """Words whose hourly count is at least ``min_count`` and ``ratio`` times the
    previous hour's; the previous hour comes from an equi-join on hour - 1."""
    hourly = (text_tokens(spark, tables_dir)
              .groupBy("word", bucket_start_ts("timestamp", HOUR_US).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("count")))
    prev = hourly.select("word", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                         F.col("count").alias("previous"))
    joined = hourly.join(prev, ["word", "hour_start"], "left").withColumn(
        "previous", F.coalesce("previous", F.lit(0)).cast("long"))
    return (joined.where((F.col("count") >= min_count)
                         & (F.col("count") >= F.lit(ratio) * F.col("previous")))
            .select("word", "hour_start", "count", "previous"))
