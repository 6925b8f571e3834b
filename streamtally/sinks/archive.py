"""The long-term archive of topic records, partitioned by topic and day.

Records keep their bytes.  A record's day is the UTC date of its timestamp, so
a late one joins a day that is already written.  Adding records that the
archive holds changes nothing, whether they come from a repeated row, a
replayed micro-batch or a second run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.time import utc_day
from streamtally.operators.records import RECORD_KEYS
from streamtally.sources.tables import read_stored
from streamtally.sources.topics import TOPIC_COLUMNS

ARCHIVE_SCHEMA = ("topic string, day date, partition int, offset long, key binary, value binary,"
                  " timestamp timestamp")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive; a filter on topic and day reads only their files."""
    columns = [c.split()[0] for c in ARCHIVE_SCHEMA.split(",")]
    return read_stored(spark, archive_dir, ARCHIVE_SCHEMA).select(*columns)


def append_to_archive(records: DataFrame, archive_dir: str) -> None:
    """Add the records whose positions the archive does not hold yet.

    Only the topics, the days and the range of offsets that occur among
    ``records`` are looked up, so no other folder of the archive is opened.
    Records usually lie behind all that are archived, and then the files'
    statistics rule every one of them out.  The driver gets one number per day.
    """
    dated = records.select(*TOPIC_COLUMNS, utc_day("timestamp").alias("day"))
    # Days are passed as numbers, as a broken timestamp can lie beyond Python's dates.
    topics, days, low, high = dated.agg(F.collect_set("topic"), F.collect_set(F.unix_date("day")),
                                        F.min("offset"), F.max("offset")).first()
    held = (read_archive(records.sparkSession, archive_dir)
            .where(F.col("topic").isin(topics) & F.unix_date("day").isin(days) & F.col("offset").between(low, high))
            .select("day", *RECORD_KEYS))
    new = dated.dropDuplicates(RECORD_KEYS).join(held, ["day", *RECORD_KEYS], "left_anti")
    # Few and evenly sized files for each day.
    (new.hint("rebalance", "topic", "day").write.mode("append")
     .partitionBy("topic", "day").parquet(archive_dir))
