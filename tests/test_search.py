"""The text index on small files made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from streamtally.plans.search import look_up, search, word_weights, write_index


def text_files(spark, files: dict[str, str]):
    return spark.createDataFrame(list(files.items()), "path string, content string")


def test_weights_and_first_lines(spark):
    files = text_files(spark, {"a": "The cat\n\nThe DOG", "b": "the cat", "c": "the", "d": "\n --- \n", "e": ""})
    rows = {(r.word, r.path): (r["count"], r.first_line, round(r.weight, 12)) for r in word_weights(files).collect()}
    # Two files hold no words, so three count; a word in all of them weighs nothing.
    assert rows == {("the", "a"): (2, 0, 0.0), ("the", "b"): (1, 0, 0.0), ("the", "c"): (1, 0, 0.0),
                    ("cat", "a"): (1, 0, round(math.log(3 / 2) / 4, 12)), ("cat", "b"): (1, 0, round(math.log(3 / 2) / 2, 12)),
                    ("dog", "a"): (1, 2, round(math.log(3) / 4, 12))}


def test_search_finds_words_in_any_case(spark, scratch):
    index = f"{scratch}/index"
    write_index(word_weights(text_files(spark, {
        "a": "GRÖSSE zählt", "b": "Größe zählt nicht", "c": "größe und zählt größe", "d": "nichts"})), index)
    assert {r.path for r in look_up(spark, index, "größe").collect()} == {"b", "c"}
    assert [(r.path, r.words) for r in search(spark, index, "GRÖßE, Zählt!").collect()] == [("c", 2), ("b", 2), ("a", 1)]
    assert search(spark, index, " ... ").count() == 0


def test_one_word_reads_few_files(spark, scratch):
    index = f"{scratch}/index"
    # Small files stay apart, as large ones would.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_index(word_weights(text_files(spark, {str(i): " ".join(f"w{j:04}" for j in range(i, 2000, 7))
                                                    for i in range(20)})), index)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = spark.read.parquet(index)
    assert len(parts.inputFiles()) > 1
    ranges = (parts.groupBy(F.input_file_name()).agg(F.min("word").alias("low"), F.max("word").alias("high"))
              .orderBy("low").collect())
    # Ranges of words follow each other, so footers tell which file holds a word.
    assert all(a.high <= b.low for a, b in zip(ranges, ranges[1:]))
    assert "PushedFilters: [In(word" in look_up(spark, index, "w0007 w0008")._jdf.queryExecution().toString()
