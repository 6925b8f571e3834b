"""Record hygiene for topic data: de-duplication and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8

RECORD_KEYS = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one row per record position (topic, partition, offset).

    A dump can hold the same record twice, always as identical rows, so in
    batch a plain ``distinct`` over the columns present keeps one copy.  It
    is a hash aggregation with map-side partial de-duplication.  Select only
    the columns needed (position included) before calling it, so only those
    cross the shuffle; anything derived per row from a copy is identical
    too, so parsing and filtering can run before it.  On a stream,
    ``dropDuplicates`` on the position keeps the seen positions in state.
    """
    if records.isStreaming:
        return records.dropDuplicates(keys or RECORD_KEYS)
    return records.distinct()


def decoded_values(records: DataFrame, out: str = "text") -> DataFrame:
    """Drop tombstones (null values) and add the value decoded as UTF-8."""
    return records.where(F.col("value").isNotNull()).withColumn(out, decode_utf8("value"))


def topic_text(records: DataFrame, out: str = "text") -> DataFrame:
    """Distinct, non-null records with their decoded text:
    topic, partition, offset, timestamp and ``out``."""
    decoded = decoded_values(records, out).select(*RECORD_KEYS, "timestamp", out)
    return distinct_records(decoded)
