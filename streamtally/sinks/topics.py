"""Publishing records to a message topic, as Kafka or as a file dump.

A file dump uses the record schema of :mod:`streamtally.sources.topics`, so a
job can read what another job published.  Each Spark partition of the
written data becomes a topic partition whose offsets increase in write order,
which is how a keyless producer spreads records over partitions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from streamtally.sources.tables import read_stored
from streamtally.sources.topics import SOURCE_TIME

log = logging.getLogger(__name__)


def as_records(df: DataFrame, topic: str, value: Column, key: Column | None = None,
               timestamp: Column | None = None, headers: list[str] | None = None,
               ends: DataFrame | None = None) -> DataFrame:
    """Shape rows as topic records: key and value bytes, topic, record time,
    optional header columns, and partition and offset as a file dump assigns
    them.  ``ends`` tells where partitions end that hold records already
    (:func:`partition_ends`); a topic has few partitions, so it is broadcast."""
    records = df.select(
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        # The low bits number the rows of a partition.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        *(headers or []))
    if ends is None:
        return records
    return (records.join(F.broadcast(ends), "partition", "left")
            .withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0))).select(*records.columns))


def partition_ends(records: DataFrame) -> DataFrame:
    """The offset after the last record of every partition: ``partition, end``."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("end"))


def publish(df: DataFrame, topic_dir: str, topic: str, value: Column, key: Column | None = None,
            timestamp: Column | None = None, headers: list[str] | None = None,
            order: list[str] | None = None, cluster: list[str] | None = None,
            behind: DataFrame | None = None) -> int:
    """Append rows as records to a file-dump topic and return how many were published.

    ``cluster`` keeps rows that share these columns in one topic partition and
    ``order`` fixes their order inside it (for example a file's lines in file
    order).  The count is collected with an observation during the write, not
    by a second pass.  Each partition continues after its last record, in the
    dump or in ``behind`` (records of the topic that are stored elsewhere), so
    no offset is used twice.  One program at a time may publish to a dump.
    """
    records = read_stored(df.sparkSession, topic_dir, "partition int, offset long")
    if behind is not None:
        records = records.unionByName(behind.select("partition", "offset"))
    data = df
    if cluster:
        data = data.repartition(*cluster)
    if order:
        data = data.sortWithinPartitions(*order)
    obs = Observation("published")
    added = as_records(data, topic, value, key, timestamp, headers, partition_ends(records))
    added.observe(obs, F.count(F.lit(1)).alias("records")).write.mode("append").parquet(topic_dir)
    published = int(obs.get.get("records", 0))
    log.info("published %d records to %s", published, topic)
    return published


def kafka_rows(df: DataFrame, value: Column, key: Column | None = None, timestamp: Column | None = None) -> DataFrame:
    """Rows as Spark's Kafka sink takes them.  The sink stamps every record with
    the time of writing, so the record's own ``timestamp`` travels as a header."""
    time = F.encode(F.unix_micros(timestamp).cast("string"), "UTF-8") if timestamp is not None else F.lit(None).cast("binary")
    header = F.struct(F.lit(SOURCE_TIME).alias("key"), time.alias("value"))
    return df.select((key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
                     F.encode(value, "UTF-8").alias("value"),
                     F.filter(F.array(header), lambda h: h.value.isNotNull()).alias("headers"))


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str, value: Column,
                  key: Column | None = None, timestamp: Column | None = None,
                  options: dict[str, str] | None = None) -> int:
    """Publish rows to a Kafka topic with acknowledgement from all replicas and
    return how many were published."""
    obs = Observation("published")
    rows = kafka_rows(df, value, key, timestamp).observe(obs, F.count(F.lit(1)).alias("records"))
    (rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("kafka.acks", "all").options(**(options or {})).save())
    published = int(obs.get.get("records", 0))
    log.info("published %d records to %s", published, topic)
    return published
