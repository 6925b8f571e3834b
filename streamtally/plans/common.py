"""Inputs shared by the queries: cleaned topic records and parsed log lines.

Every topic input here counts a repeated record position once.  Copies of a
record are identical rows, so whatever is derived from one copy (decoded
text, parsed fields, a filter result) is identical too.  The helpers
therefore do the per-row work and filtering first and de-duplicate last,
over the record position plus only the columns the query needs: the
de-duplicating shuffle then carries a few small columns instead of whole
log lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.logs import FAILED, first_field, parse_log_line
from streamtally.functions.text import strip_blanks, tokens
from streamtally.operators.records import RECORD_KEYS, decoded_values, distinct_records, topic_text
from streamtally.sources.tables import read_table

FAILURE_TEXT = "login failed"
# Parsed log fields a query can ask for; ``raw_value`` holds the bytes of malformed lines.
LOG_FIELDS = ("well_formed", "user_id", "event_time", "ip_address", "action", "message", "raw_value")
# The fields most login reports use: everything but the free text.
SHORT_LOG_FIELDS = ("well_formed", "user_id", "event_time", "ip_address", "action")


def _shared_dir(spark: SparkSession) -> str:
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/streamtally"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and checkpoints.

    It lies under the session's checkpoint folder (``spark.checkpoint.dir``),
    which a cluster points at shared storage; executors and a restarted
    driver can all reach it.
    """
    return f"{_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder, next to those of :func:`work_dir`, of a table that later runs
    over the same ``tables_dir`` continue."""
    return f"{_shared_dir(spark)}/{name}-of-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex}"


def topic_values(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Non-null records of a topic dump with the value decoded as ``text``;
    repeated copies are still present."""
    return decoded_values(read_table(spark, tables_dir, topic))


def text_records(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Distinct non-null records of a topic dump:
    topic, partition, offset, timestamp and the decoded ``text``."""
    return topic_text(read_table(spark, tables_dir, topic))


def parsed_logs(spark: SparkSession, tables_dir: str,
                fields: tuple[str, ...] | list[str] = SHORT_LOG_FIELDS,
                where: Column | None = None) -> DataFrame:
    """Every distinct non-null log record with the chosen parsed ``fields``.

    Lines are stripped and parsed (:func:`parse_log_line`) before the
    de-duplicating shuffle; ``where`` filters them there too, so only the
    kept records and chosen fields cross it.  Columns: topic, partition,
    offset, timestamp and ``fields`` (any of :data:`LOG_FIELDS`).
    """
    recs = topic_values(spark, tables_dir, "loglines")
    parsed = recs.select(*RECORD_KEYS, "timestamp", "value",
                         parse_log_line(strip_blanks("text")).alias("_p"))
    flat = parsed.select(
        *RECORD_KEYS, "timestamp", F.when(~F.col("_p.ok"), F.col("value")).alias("raw_value"),
        F.col("_p.ok").alias("well_formed"),
        F.col("_p.user_id").alias("user_id"),
        F.col("_p.event_time").alias("event_time"),
        F.col("_p.ip_address").alias("ip_address"),
        F.col("_p.action").alias("action"),
        F.col("_p.message").alias("message"),
    )
    if where is not None:
        flat = flat.where(where)
    return distinct_records(flat.select(*RECORD_KEYS, "timestamp", *fields))


def well_formed_logs(spark: SparkSession, tables_dir: str,
                     fields: tuple[str, ...] | list[str] = SHORT_LOG_FIELDS) -> DataFrame:
    """Log records that fit the five-field format, with their fields."""
    return parsed_logs(spark, tables_dir, fields, where=F.col("well_formed"))


def failed_logins(spark: SparkSession, tables_dir: str,
                  fields: tuple[str, ...] | list[str] = SHORT_LOG_FIELDS) -> DataFrame:
    """Well-formed lines whose action is exactly a failed login."""
    # The action is null on malformed lines, so one test covers both.
    return parsed_logs(spark, tables_dir, fields, where=F.col("action") == F.lit(FAILED))


def text_failures(spark: SparkSession, tables_dir: str, needle: str = FAILURE_TEXT) -> DataFrame:
    """Records whose text contains ``needle`` (case-sensitive, anywhere), keyed
    by the text before the first ``|``, label and trailing space kept.

    Columns: topic, partition, offset, timestamp, key.
    """
    recs = topic_values(spark, tables_dir, "loglines")
    return distinct_records(recs.where(F.col("text").contains(needle))
                            .select(*RECORD_KEYS, "timestamp", first_field("text").alias("key")))


def text_tokens(spark: SparkSession, tables_dir: str, topic: str = "textlines") -> DataFrame:
    """One row per token of every distinct non-null text-line record.

    Lines are de-duplicated first and tokenized after the shuffle: a line is
    smaller than its token rows.  Columns: partition, offset, timestamp,
    position, word.
    """
    recs = text_records(spark, tables_dir, topic)
    return recs.select("partition", "offset", "timestamp",
                       F.posexplode(tokens("text")).alias("position", "word"))


def word_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null records of the word topic; the word is the decoded value, exact."""
    recs = topic_values(spark, tables_dir, "words")
    return distinct_records(recs.select(*RECORD_KEYS, "timestamp", F.col("text").alias("word")))
