"""The corpus operators applied to the tables in a folder.

Each function takes a session and a folder of Parquet tables and returns one
row per document, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (
    decontamination, discriminant, extraction, infilling, language, mixing, near_duplicates, quality, secrets, sharding,
    substrings,
)
from streamtally.llm.common import load, stored

SHARDS = 8
# Most times a source is repeated while the least repeated one is used once.
REPEATS = 2.0
# Least quality score of a document that counts as good.
GOOD_SCORE = 0.7


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, a digest of
    their places, and the places of all secrets."""
    found = secrets.find_secrets(load(spark, tables_dir, "documents"), keep=["doc_id"])

    def count(kind: str):
        place = secrets.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s.kind == place)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.written("base"), 256).alias("base_sha256"),
                        secrets.written("spans").alias("spans"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark_passages(
        load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    found = quality.judge_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"),
                                  keep=["doc_id"])
    return found.select("row.doc_id", *quality.COUNTS, "base_failed", "kept", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    content = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = load(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return sharding.interleave(rows, SHARDS).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row.source")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extraction.extract_text(load(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed by temperature: which block of its source each use
    of a document belongs to, and its place in there."""
    rows = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(rows, repeats=REPEATS).select(
        "row.doc_id", "row.source", "weight", "block", "place", mixing.token_count("row.text").alias("tokens"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    A document is held out from learning if the CRC-32 of its id as text
    leaves 1 when divided by 3.
    """
    documents = load(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.fit(documents.where(~held_out))
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return language.guess_language(rows, model, keep=["doc_id", "held_out"]).select(
        "row.doc_id", "row.held_out", F.col("lang").alias("lang_pred"), "score", "far")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that occurred before."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return substrings.remove_repeats(load(spark, tables_dir, "documents")).select(
        "doc_id", (F.length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and its number of links."""
    return near_duplicates.link_documents(load(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check figures of the fill-in-the-middle example made of every document,
    and of the text restored from it."""
    found = infilling.fill_in_middle(load(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("example", 256).alias("output_sha256"),
                        F.sha2(infilling.restored("example", "form"), 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labels.

    A document's label is held out from learning if the CRC-32 of its id as
    text leaves 2 when divided by 4.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = load(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    measured = stored(discriminant.measure(documents, keep=["doc_id", "held_out"]), "document-statistics")
    model = discriminant.fit(measured, load(spark, tables_dir, "labels").where(~held_out))
    return discriminant.score_quality(measured, model).select(
        "row.doc_id", "row.held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
