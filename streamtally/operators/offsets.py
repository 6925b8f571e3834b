"""Consumer-group positions: where a restarted job resumes a topic."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_positions(consumer_offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """The group's committed offset per partition of ``topic``: ``partition, committed_offset``."""
    return (consumer_offsets
            .where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
            .groupBy("partition").agg(F.max("committed_offset").alias("committed_offset")))


def mark_resumed(records: DataFrame, positions: DataFrame, out: str = "resumed") -> DataFrame:
    """Flag the records a restarted consumer reads again.

    Per partition, records at or after the committed offset are resumed.  A
    partition without a commit, or with a commit below its smallest retained
    offset, is read from its start.  The resume points have one row per
    topic partition, a size bounded by the topic's partition count, so they
    are broadcast: a topic has few partitions, and a shuffle join on the
    partition number would put each partition's records in one task.
    """
    first = records.groupBy("partition").agg(F.min("offset").alias("_first"))
    starts = (first.join(positions, "partition", "left")
              .select("partition", F.when(F.col("committed_offset") >= F.col("_first"),
                                          F.col("committed_offset"))
                      .otherwise(F.col("_first")).alias("_resume_at")))
    return (records.join(F.broadcast(starts), "partition", "left")
            .withColumn(out, F.col("offset") >= F.col("_resume_at"))
            .drop("_resume_at"))


def after_commits(records: DataFrame, consumer_offsets: DataFrame, group: str) -> DataFrame:
    """The records, streamed or not, that the group has not committed yet; all
    of a partition without a commit.  One row per partition is broadcast."""
    commits = (consumer_offsets.where(F.col("group_id") == F.lit(group))
               .groupBy("topic", "partition").agg(F.max("committed_offset").alias("_committed")))
    return (records.join(F.broadcast(commits), ["topic", "partition"], "left")
            .where("_committed is null or offset >= _committed").select(*records.columns))


def starting_offsets_json(positions: DataFrame, topic: str, partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` JSON for the committed positions.

    Kafka sources need an offset for every partition: of a topic with
    ``partitions`` of them, those without a commit start at their earliest
    record (-2).

    Collects one row per partition to the driver: the size is the partition
    count of one topic, not the data.
    """
    rows = positions.select("partition", "committed_offset").collect()
    committed = {str(r["partition"]): int(r["committed_offset"]) for r in rows}
    return json.dumps({topic: {str(p): -2 for p in range(partitions)} | committed})
