"""Corpus operators and the pipeline on empty tables, null and repeated rows,
and columns named like those the operators use inside."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm import (
    chat, decontamination, extraction, language, mixing, near_duplicates, quality, secrets, sharding, substrings,
)

SCHEMA = "doc_id long, text string, lang string, source string"
CLASHING = ("row", "result", "set", "label", "text_hash", "n", "h", "s", "slice", "place", "items", "bytes", "id")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: nulls in every column, equal ids, repeated rows, no words, one very long word."""
    rnd = random.Random(9)
    text = " ".join("".join(rnd.choices("abcdef", k=5)) for _ in range(60))
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (1, text + " more", None, None), (2, text, "en", "b"),
            (None, text, "en", "a"), (None, None, None, None), (None, None, None, None), (3, None, "en", "a"),
            (4, "", "en", "a"), (5, " \n\t ", "en", "a"), (6, "...", "de", "b"), (7, "x" * 300_000, "de", "b")]
    data = spark.createDataFrame(rows, SCHEMA)
    return data.select("*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHING)])


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (1, None), (7, 0), (None, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "no such passage"), (None, None)], "item_id long, text string")


def every_operator(docs, labels, benchmark):
    """Each operator that returns one row for every document."""
    return {
        "secrets": secrets.find_secrets(docs),
        "decontamination": decontamination.find_benchmark_passages(docs, benchmark),
        "quality": quality.judge_quality(docs, labels),
        "sharding": sharding.interleave(docs, 3),
        "extraction": extraction.extract_text(docs, html="text"),
        "language": language.guess_language(docs, language.fit(docs)),
        "substrings": substrings.remove_repeats(docs),
        "near duplicates": near_duplicates.link_documents(docs),
        "chat": chat.format_turns(docs.withColumn("parts", chat.text_parts("text")), "doc_id", "n", "source"),
    }


def test_every_row_gets_a_result(odd, labels, benchmark):
    n = odd.count()
    got = {name: found.count() for name, found in every_operator(odd, labels, benchmark).items()}
    assert got == dict.fromkeys(got, n)
    mixed = mixing.mix(odd, repeats=2.0)
    assert mixed.select("row.*").distinct().count() == odd.distinct().count()


def test_empty_tables_give_no_rows(odd, labels, benchmark):
    none = odd.limit(0)
    for name, found in every_operator(none, labels.limit(0), benchmark.limit(0)).items():
        assert found.isEmpty(), name
    assert mixing.mix(none, entropy=0.5).isEmpty()


def test_filters_keep_all_columns(odd, labels, benchmark):
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    # One of the five near copies, and all seven rows without a partner.
    assert kept.count() == 8
    assert decontamination.without_benchmark_passages(odd, benchmark).exceptAll(odd).isEmpty()
    assert quality.good_documents(odd, labels).columns == odd.columns


def test_pipeline_runs_on_tables_without_rows(spark, scratch, odd, labels, benchmark):
    for name, table in (("documents", odd.select("doc_id", "text", "source")), ("labels", labels),
                        ("benchmark", benchmark)):
        table.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()


def test_pipeline_runs_on_odd_rows(spark, scratch, odd, labels, benchmark):
    again = odd.withColumns({"in_shard": F.lit("old"), "in_slot": F.lit("old")})
    for name, table in (("documents", again), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    placed = corpus_pipeline.run(spark, scratch)
    assert sorted(placed.columns) == sorted(again.columns)
    # All texts with enough words are near copies of each other.
    assert placed.select(*odd.columns).distinct().count() == 1
    assert {r.in_slot for r in placed.collect()} <= set(range(odd.count()))


def test_pipeline_takes_each_decision(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    placed = corpus_pipeline.run(spark, tiny_dir)
    assert placed.columns == [*documents.columns, "in_shard", "in_slot"]
    kept = placed.select(*documents.columns).distinct()
    assert kept.exceptAll(documents).isEmpty() and 0 < kept.count() < documents.count()
    benchmark = spark.read.parquet(f"{tiny_dir}/benchmark.parquet")
    assert decontamination.find_benchmark_passages(kept, benchmark).where("n_hit > 0").isEmpty()
    assert near_duplicates.link_documents(kept).where("n_links > 0").isEmpty()
