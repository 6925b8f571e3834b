"""Named Parquet tables in a folder: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.sources.topics import read_topic_dump

TOPIC_TABLES = ("loglines", "textlines", "words")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table; topic dumps are projected to the record schema."""
    path = table_path(tables_dir, name)
    return read_topic_dump(spark, path) if name in TOPIC_TABLES else spark.read.parquet(path)


def table_bytes(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Size of a named table's files; nothing is read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that earlier runs have written to ``path``; none if it does not exist yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
