"""A full-text index of text files, and the search that reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import file_lines, tokens
from streamtally.plans.common import work_dir
from streamtally.sources.tables import read_table


def word_weights(text_files: DataFrame) -> DataFrame:
    """One row per word and file that holds it: ``word, path, count, first_line, weight``.

    ``first_line`` counts lines from 0, blank ones included.  The weight is
    the word's share of the file's words times the logarithm of the number
    of files with words over the number of those with this word, so a word
    that is in every file weighs nothing.  Files without words have no rows.
    """
    counts = (file_lines(text_files)
              .select("path", "line_no", F.explode(tokens("line")).alias("word")).where(F.col("word") != F.lit(""))
              .groupBy("word", "path").agg(F.count(F.lit(1)).alias("count"), F.min("line_no").alias("first_line"))
              # Read three times below; the texts are split once.
              .checkpoint())
    lengths = counts.groupBy("path").agg(F.sum("count").alias("_length"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    rarity = F.ln(F.lit(lengths.count()) / F.col("_files"))
    return (counts.join(lengths, "path").join(holding, "word")
            .select("word", "path", "count", "first_line", (F.col("count") / F.col("_length") * rarity).alias("weight")))


def write_index(weights: DataFrame, index_path: str) -> None:
    """Write the index in order of words.

    Each file then covers a narrow range of words, which its footer states,
    so looking up one word skips all files but a few.  A word that very many
    texts share is spread over several files by path.
    """
    (weights.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
     .write.mode("errorifexists").parquet(index_path))


def look_up(spark: SparkSession, index_path: str, text: str) -> DataFrame:
    """The index rows of the words in ``text``, in any case."""
    found = spark.range(1).select(F.explode(F.array_distinct(tokens(F.lit(text)))).alias("word")).collect()
    return spark.read.parquet(index_path).where(F.col("word").isin([r.word for r in found]))


def search(spark: SparkSession, index_path: str, text: str) -> DataFrame:
    """Files that hold any word of ``text``, those with most of its words first,
    then by weight: ``path, words, weight, first_line``."""
    return (look_up(spark, index_path, text).groupBy("path")
            .agg(F.count(F.lit(1)).alias("words"), F.sum("weight").alias("weight"), F.min("first_line").alias("first_line"))
            .orderBy(F.desc("words"), F.desc("weight"), "path"))


def text_search_index_job(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Index the words of all text files and return the stored index."""
    index_path = index_path or work_dir(spark, "text-index")
    write_index(word_weights(read_table(spark, tables_dir, "text_files")), index_path)
    return spark.read.parquet(index_path)
