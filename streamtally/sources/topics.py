"""Message-topic sources.

A topic record has a fixed schema, the subset of Spark's Kafka source columns
the jobs use: ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``.  A topic is either a live Kafka topic
or a file dump of one (Parquet files with the same columns).  Nothing is
inferred: streams need a schema up front, and batch reads project to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
# Header with the time of the record that a record was made from, in epoch microseconds.
SOURCE_TIME = "source-time"
# A dump can hold several records made from one thing, such as the words of a
# line or the lines of a file.  They share an offset and are told apart by their
# position, which is null for all other records.
DUMP_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("position", T.LongType())])


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (Parquet) as a batch DataFrame with the record schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_COLUMNS)


def stream_topic_dump(spark: SparkSession, directory: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of a topic dump directory as a stream.

    Files are picked up as they appear; ``file_glob`` restricts the files read
    (for example ``"loglines*.parquet"``) and ``max_files_per_trigger`` caps
    each micro-batch.  The file source records which files it has read in the
    query checkpoint, so a restarted query only reads new files.  The stream
    has the columns of :data:`DUMP_SCHEMA`.
    """
    reader = spark.readStream.schema(DUMP_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(directory).select(*DUMP_SCHEMA.names)


def _kafka_options(reader, bootstrap_servers: str, topic: str, starting_offsets: str,
                   options: dict[str, str] | None):
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("includeHeaders", "true")
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def with_source_time(records: DataFrame) -> DataFrame:
    """Kafka records with the columns of :data:`TOPIC_SCHEMA`, stamped with the
    time in their :data:`SOURCE_TIME` header, if they have one."""
    header = F.filter("headers", lambda h: h.key == SOURCE_TIME)
    sent = F.timestamp_micros(F.decode(F.get(header, F.lit(0)).value, "UTF-8").cast("long"))
    return records.withColumn("timestamp", F.coalesce(sent, "timestamp")).select(*TOPIC_COLUMNS)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream with the record schema.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or the JSON that
    :func:`streamtally.operators.offsets.starting_offsets_json` builds from
    committed consumer positions.  Needs the Spark Kafka connector on the
    classpath; security settings go in ``options`` as ``kafka.*`` keys.
    """
    reader = _kafka_options(spark.readStream, bootstrap_servers, topic, starting_offsets, options)
    return with_source_time(reader.load())


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read the retained records of a Kafka topic as a batch DataFrame."""
    reader = _kafka_options(spark.read, bootstrap_servers, topic, starting_offsets, options)
    return with_source_time(reader.load())
