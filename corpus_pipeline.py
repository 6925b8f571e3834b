"""Prepare a training corpus: the documents of a folder of tables, stage by stage.

Bad documents go, one document of each group of near copies stays, documents
with benchmark passages go, sources are mixed to their target weights, and
what is left is cut into shards.  Each stage is stored before the next one
reads it.

Null and empty texts fail the quality rules, so later stages only see texts
with words.  Repeated rows are copies of each other, and one stays.  Tables
may be empty, and further columns of the documents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import decontamination, mixing, near_duplicates, quality, sharding
from streamtally.llm.common import load, stored
from streamtally.llm.queries import REPEATS, SHARDS


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labelled ones."""
    return quality.good_documents(docs, load(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources repeated up to a limit."""
    return mixing.mix(docs, repeats=REPEATS).select("row.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``in_shard`` and ``in_slot``, every shard with the mixture
    of the whole; columns that had these names are replaced."""
    placed = sharding.interleave(docs.drop("in_shard", "in_slot"), SHARDS)
    return placed.select("row.*", placed.shard.alias("in_shard"), placed.slot.alias("in_slot"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("source mixture", mix_sources),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), stage.__name__)
    return STAGES[-1][1](spark, docs, sf_dir)
