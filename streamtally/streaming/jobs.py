"""The streaming jobs.

* tokenizer: text-line topic -> word topic, one record per token.
* word count: word topic -> counts per 10-second window -> result table.
* text word count: text-line topic -> counts -> result table, in one query.
* failed logins: log-line topic -> failures per key and window -> one update
  per failure, routed to the alert or e-mail outbox.

Each job is a function that takes a streaming DataFrame of topic records
(from :mod:`streamtally.sources.topics`) and starts a query with a checkpoint
location.  The checkpoint keeps the source positions and the aggregation
state, so a restarted query continues counts and neither repeats nor skips
records.  Sinks are append-only and idempotent for readers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtally.functions.logs import first_field
from streamtally.functions.messages import DEFAULT_CHANNEL, DEFAULT_RECIPIENT
from streamtally.functions.text import file_lines, strip_blanks, tokens
from streamtally.functions.time import bucket_start_ms
from streamtally.operators.counting import route
from streamtally.operators.records import decoded_values
from streamtally.sinks.archive import append_to_archive
from streamtally.sinks.delivery import Channel, deliver_batch
from streamtally.sinks.outbox import append_outboxes
from streamtally.sinks.results import append_updates
from streamtally.sinks.topics import kafka_rows

# What tells records apart; only file dumps have a position.
STREAM_KEYS = ["topic", "partition", "offset", "position"]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "1 second"}))


def stream_records(records: DataFrame, topic: str | None = None, dedupe: bool = True,
                   late_after: str | None = None, containing: str | None = None) -> DataFrame:
    """Records of one topic with tombstones dropped and values decoded as ``text``.

    ``dedupe`` drops records repeated by their :data:`STREAM_KEYS`, which a file
    dump can hold.  Without ``late_after`` the seen positions stay in state
    for good; with it, a watermark of that delay on the record timestamp
    lets Spark forget positions older than the watermark (copies share
    their timestamp, so a copy is never behind its original).  A Kafka
    source delivers each offset once, so jobs on Kafka turn ``dedupe`` off.

    With ``containing`` only records with that text are kept.  Copies are alike,
    so the others are dropped first and their positions need no state.
    """
    if topic:
        records = records.where(F.col("topic") == F.lit(topic))
    # Spark carries every column to where copies are dropped, and nothing reads these two.
    records = decoded_values(records).drop("key", "value")
    if containing:
        records = records.where(F.col("text").contains(containing))
    if late_after:
        records = records.withWatermark("timestamp", late_after)
    if dedupe:
        keys = [key for key in STREAM_KEYS if key in records.columns]
        records = records.dropDuplicatesWithinWatermark(keys) if late_after else records.dropDuplicates(keys)
    return records


# ------------------------------------------------------------------ text files

# Topic partitions that the lines of text files are dealt to, a file to one.
FILE_PARTITIONS = 16


def start_text_feed(files: DataFrame, topic_dir: str, checkpoint: str, topic: str = "textlines",
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish the lines of text files as they arrive (``path, content, modified_at``).

    Lines are stripped, blank ones dropped.  A line's record has the file's
    time and, within a topic partition, the file's offset and the line's
    position, so the records keep the order of the file.  The file sink commits
    each micro-batch once, so a restart publishes no line twice.  Offsets are
    hashes of paths: jobs that read the dump need not de-duplicate it and
    should not.
    """
    place = F.xxhash64("path")
    lines = file_lines(files, "modified_at").where(~F.col("blank"))
    records = lines.select(
        F.lit(None).cast("binary").alias("key"), F.encode(strip_blanks("line"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"), F.pmod(place, F.lit(FILE_PARTITIONS)).cast("int").alias("partition"),
        F.shiftrightunsigned(place, 1).alias("offset"), F.col("modified_at").alias("timestamp"),
        F.col("line_no").alias("position"), "path")
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("path", topic_dir).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------ tokenizer

def tokenized(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, position, word, ts (source record time).

    The position counts the tokens of a record.  If the record itself has a
    position, that one fills the upper 32 bits; neither needs more, as Spark's
    arrays are shorter.
    """
    line = F.coalesce("position", F.lit(0)) if "position" in records.columns else F.lit(0)
    return (records.select("partition", "offset", line.cast("long").alias("line"),
                           F.posexplode(tokens("text")).alias("at", "word"), F.col("timestamp").alias("ts"))
            .select("partition", "offset", (F.shiftleft("line", 32) + F.col("at")).alias("position"), "word", "ts"))


def start_tokenizer(records: DataFrame, words_dir: str | None, checkpoint: str,
                    topic_prefix: str = "", trigger: dict | None = None,
                    dedupe: bool = True, bootstrap_servers: str | None = None,
                    late_after: str | None = None) -> StreamingQuery:
    """Stream text lines into the word topic.

    Each token becomes a keyless record with the source record's timestamp.
    With ``words_dir`` the topic is a file dump there: a word has the partition
    and offset of its line and its position in it.  The file sink commits
    each micro-batch once through its log in the checkpoint, so a restart
    neither repeats nor skips records.  With ``bootstrap_servers`` instead,
    the words go to the Kafka topic ``<prefix>words`` (at least once).
    """
    toks = tokenized(stream_records(records, f"{topic_prefix}textlines" if topic_prefix else None,
                                    dedupe, late_after))
    if bootstrap_servers:
        writer = (kafka_rows(toks, F.col("word"), timestamp=F.col("ts")).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", f"{topic_prefix}words")
                  .option("checkpointLocation", checkpoint))
    else:
        out = toks.select(
            F.lit(None).cast("binary").alias("key"),
            F.encode("word", "UTF-8").alias("value"),
            F.lit(f"{topic_prefix}words").alias("topic"),
            "partition", "offset",
            F.col("ts").alias("timestamp"),
            "position",
        )
        writer = (out.writeStream.format("parquet").outputMode("append")
                  .option("path", words_dir).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------ archive

def start_archive(records: DataFrame, archive_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Stream topic records, unchanged, into a long-term table by topic and day."""
    def write(batch: DataFrame, _: int) -> None:
        append_to_archive(batch, archive_dir)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------ word counts

def window_counts(words: DataFrame, key: str = "word", window: str = "10 seconds",
                  worth: str | None = None) -> DataFrame:
    """Streaming count per key and tumbling window of the record timestamp.

    Without a watermark on the input no record is ever dropped as late and
    window state is kept for good (the result table's size).  With one
    (see :func:`stream_records`), Spark evicts windows that closed before
    the watermark and drops records behind it.  A row counts once, or as often
    as the column ``worth`` says.
    """
    total = F.sum(worth) if worth else F.count(F.lit(1))
    counts = words.groupBy(F.window("timestamp", window).alias("w"), key).agg(total.alias("count"))
    return counts.select(F.unix_millis("w.start").alias("time_window"), key, "count")


def with_totals(words: DataFrame, totals_dir: str) -> DataFrame:
    """Add stored totals (``time_window, word, count``) to a stream of words, as
    rows ``worth`` as many words as they count."""
    totals = words.sparkSession.readStream.schema("time_window long, word string, count long").parquet(totals_dir)
    return (words.select("timestamp", "word", F.lit(1).cast("long").alias("worth"))
            .unionByName(totals.select(F.timestamp_millis("time_window").alias("timestamp"), "word",
                                       F.col("count").alias("worth"))))


def _update_log_writer(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_updates(batch, batch_id, updates_dir)
    return write


def start_word_count(words: DataFrame, updates_dir: str, checkpoint: str,
                     topic_prefix: str = "", window: str = "10 seconds",
                     late_after: str | None = None, trigger: dict | None = None,
                     dedupe: bool = True, processing_time: bool = False,
                     totals_dir: str | None = None) -> StreamingQuery:
    """Count words of the word topic per window and log every changed count.

    Update mode emits, per micro-batch, the new total of each (window, word)
    that changed; the batch is appended to the update log that the result
    table is merged from (:mod:`streamtally.sinks.results`).  With
    ``processing_time`` records are stamped with the consumer's clock when
    their micro-batch runs, instead of their own timestamp.

    After a checkpoint is lost, a new one can start from the totals stored in
    the folder ``totals_dir``: its first micro-batch reads them all and logs
    them with what it counts itself.  Restarts have to name the folder again.
    """
    if processing_time:
        words = words.withColumn("timestamp", F.current_timestamp())
    recs = stream_records(words, f"{topic_prefix}words" if topic_prefix else None, dedupe,
                          late_after)
    found = recs.withColumn("word", F.col("text"))
    counts = (window_counts(with_totals(found, totals_dir), "word", window, "worth") if totals_dir
              else window_counts(found, "word", window))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_update_log_writer(updates_dir))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_text_word_count(lines: DataFrame, updates_dir: str, checkpoint: str,
                          topic_prefix: str = "", window: str = "10 seconds",
                          late_after: str | None = None, trigger: dict | None = None,
                          dedupe: bool = True, processing_time: bool = False) -> StreamingQuery:
    """Tokenize text lines and count the words per window in one query.

    With ``processing_time`` the records are stamped with the consumer's
    clock when their micro-batch runs, instead of their own timestamp.
    """
    if processing_time:
        lines = lines.withColumn("timestamp", F.current_timestamp())
    recs = stream_records(lines, f"{topic_prefix}textlines" if topic_prefix else None, dedupe,
                          late_after)
    toks = recs.select("timestamp", F.explode(tokens("text")).alias("word"))
    counts = window_counts(toks, "word", window)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_update_log_writer(updates_dir))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------ failed logins

# Failures of one key and window that a task has read, with their latest time.
TALLY = pa.schema([("key", pa.string()), ("time_window", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")),
                   ("n", pa.int64())])
# Most tallies that a task holds before it passes them on.
HELD_TALLIES = 100_000
# The first and last new count of a key and window in one micro-batch.
NEW_COUNTS_SCHEMA = "key string, time_window long, first long, last long"
COUNT_STATE_SCHEMA = "n long"


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows of :data:`TALLY` by key and window, so that a task passes on
    one row for a key, however often it failed."""
    held = TALLY.empty_table()
    for batch in batches:
        rows = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(TALLY)])
        sums = rows.group_by(["key", "time_window"]).aggregate([("timestamp", "max"), ("n", "sum")])
        held = pa.table([sums[c] for c in ("key", "time_window", "timestamp_max", "n_sum")], schema=TALLY)
        if len(held) > HELD_TALLIES:
            yield from held.to_batches()
            held = TALLY.empty_table()
    yield from held.to_batches()


def _new_counts(key: tuple, batches: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the range p+1..p+m for the m new failures of a (key, window) group."""
    before = int(state.get[0]) if state.exists else 0
    m = sum(int(pdf["n"].sum()) for pdf in batches)
    if m == 0:
        return
    state.update((before + m,))
    yield pd.DataFrame({"key": [key[0]], "time_window": [int(key[1])],
                        "first": [before + 1], "last": [before + m]})


def _running_counts(tallies: DataFrame) -> DataFrame:
    """The range p+1..p+m of new counts for every key and window with m new failures.

    Spark's own aggregation keeps the tallies of a key and window with the time
    of their micro-batch, which is the same for all rows of one and for its
    replay.  It tells the new failures from the p earlier ones, so no
    Python function has to be called for each key and window.
    """
    now = F.current_timestamp()
    kept = (tallies.select("key", "time_window", F.struct(now.alias("at"), "n").alias("tally"))
            .groupBy("key", "time_window").agg(F.collect_list("tally").alias("kept")))

    def total(found: Column) -> Column:
        return F.aggregate(found, F.lit(0).cast("long"), lambda so_far, tally: so_far + tally.n)

    return kept.select("key", "time_window",
                       (total(F.filter("kept", lambda tally: tally.at != now)) + F.lit(1)).alias("first"),
                       total(F.col("kept")).alias("last"))


def _expiring_counts(window_ms: int):
    """:func:`_new_counts` whose state ends with its window: once the
    event-time watermark passes the window's end, no record of the window
    can arrive any more, so its running total is removed."""
    def updates(key: tuple, batches: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        yield from _new_counts(key, batches, state)
        if state.exists:
            state.setTimeoutTimestamp(int(key[1]) + int(window_ms))
    return updates


def failure_updates(logs: DataFrame, needle: str = "login failed", delimiter: str = "|",
                    window_ms: int = 10_000, alert_above: int = 1,
                    email_above: int = 0, late_after: str | None = None, tally: bool = True) -> DataFrame:
    """Streaming per-failure count updates with routes.

    A failure is a record whose text contains ``needle``; its key is the
    text before the first ``delimiter``.  Each failure of a (key, window)
    emits the next count, and the route is ``alert`` above ``alert_above``,
    else ``email`` above ``email_above``.

    Each task adds up its failures before the running totals are looked up, so
    a hot key costs one row per task.  With ``late_after`` a watermark of that
    delay on the failures removes a window's total from state once it passes
    the window's end.  A stream that has this watermark already cannot get
    another one: its failures go on one by one, with ``tally`` off.
    """
    fails = (logs.where(F.col("text").contains(needle))
             .select(first_field("text", delimiter).alias("key"),
                     bucket_start_ms("timestamp", window_ms * 1000).alias("time_window"),
                     "timestamp", F.lit(1).cast("long").alias("n")))
    tallies = fails
    if tally:
        tallies = fails.mapInArrow(_tallied, "key string, time_window long, timestamp timestamp, n long")
    if late_after:
        if tally:
            tallies = tallies.withWatermark("timestamp", late_after)
        new = tallies.groupBy("key", "time_window").applyInPandasWithState(
            _expiring_counts(window_ms), NEW_COUNTS_SCHEMA, COUNT_STATE_SCHEMA, "update",
            GroupStateTimeout.EventTimeTimeout)
    else:
        new = _running_counts(tallies)
    ups = new.select("key", "time_window", F.explode(F.sequence("first", "last")).alias("count"))
    return ups.withColumn("route", route("count", alert_above, email_above))


def _outbox_writer(out_dir: str, channel: str, recipient: str, notify: bool, email_channel: Channel | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_outboxes(batch, batch_id, out_dir, channel, recipient)
        if notify:
            deliver_batch(batch.sparkSession, out_dir, batch_id, email_channel)
    return write


def start_failed_logins(logs: DataFrame, out_dir: str, checkpoint: str, topic_prefix: str = "",
                        needle: str = "login failed", window_ms: int = 10_000,
                        alert_above: int = 1, email_above: int = 0,
                        channel: str = DEFAULT_CHANNEL, recipient: str = DEFAULT_RECIPIENT,
                        trigger: dict | None = None, dedupe: bool = True,
                        processing_time: bool = False,
                        late_after: str | None = None, notify: bool = False,
                        email_channel: Channel | None = None) -> StreamingQuery:
    """Detect failed logins and write routed updates plus both outboxes.

    One query serves both routes through one ``foreachBatch``, so the count
    state exists once.  The checkpoint holds the per-(key, window) totals.
    With ``processing_time`` records are windowed by the consumer's clock
    when their micro-batch runs.  With ``late_after`` a watermark of that
    delay drops records behind it and removes a window's total from state
    once the watermark passes the window's end; without it, every total is
    kept for good.  With ``notify`` each micro-batch's notifications are
    delivered before the next one starts (:func:`deliver_batch`): e-mails by
    ``email_channel``, alerts, and e-mails without a sender, to the log.
    """
    if processing_time:
        logs = logs.withColumn("timestamp", F.current_timestamp())
    # Forgetting the positions of old records takes the watermark before the failures are added up,
    # and that watermark follows all records, not only failures.
    recs = stream_records(logs, f"{topic_prefix}loglines" if topic_prefix else None, dedupe,
                          late_after if dedupe else None, None if late_after else needle)
    ups = failure_updates(recs, needle, "|", window_ms, alert_above, email_above, late_after,
                          tally=not (dedupe and late_after))
    writer = (ups.writeStream.outputMode("update")
              .foreachBatch(_outbox_writer(out_dir, channel, recipient, notify, email_channel))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()
