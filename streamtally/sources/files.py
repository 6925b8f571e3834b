"""Plain text files as input: whole files for the feeder, or a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _whole_files(reader, paths: str | list[str]) -> DataFrame:
    return reader.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"))


def stream_text_files(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text files that appear in ``directory``, as a stream with the columns
    of :func:`read_text_files`."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _whole_files(reader, directory)


def stream_file_table(spark: SparkSession, directory: str, file_glob: str | None = None) -> DataFrame:
    """Text files stored as rows of Parquet files (``path, content, modified_at``)
    that appear in ``directory``, as a stream."""
    reader = spark.readStream.schema("path string, content string, modified_at timestamp")
    return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(directory)


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text file: ``path, content, modified_at``.

    Each file is read whole (``wholetext``), so a file's lines stay in order
    and together; path and modification time come from the file source's
    ``_metadata`` column.  This is the input of
    :func:`streamtally.plans.feeds.feed_text_files`.
    """
    return _whole_files(spark.read, paths)


def stream_text_lines(spark: SparkSession, directory: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that appear in ``directory``, as a stream:
    ``path, value``.  Lines end at LF; a CR before it stays in the value
    and is removed by stripping."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(directory).select(F.col("_metadata.file_path").alias("path"), "value")
