"""Ready jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.llm import (
    lattice,
    leaks,
    main_text,
    near_text,
    packing,
    private_data,
    quality,
    token_files,
    token_lengths,
    toxicity,
    url_rules,
    whitening,
)
from contractlens.session import read_table, ship_package, work_path

#: (host, path, verdict) of the crawl's url policy.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
TOXIC, GOOD = 0.7, 0.3  # least scores for label 1
END_OF_DOCUMENT = 2  # id that ends a document in the token files


def vocabulary(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in a folder of tokenizers, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(parts: int, part: int) -> Column:
    """Documents whose labels are kept for testing, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def training_labels(spark: SparkSession, tables_dir: str, column: str, held: Column) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~held).select("doc_id", F.col(column).alias("label"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the checked spans, and all spans as text."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    said = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [_count("base", kind).alias(f"n_{kind}") for kind in private_data.BASE]
    return found.select("doc_id", *counts, F.sha2(said("base"), 256).alias("base_sha256"), said("spans").alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and number of links, at five-word shingles and similarity 0.8."""
    ship_package(spark)
    return near_text.near_texts(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    ship_package(spark)
    held = held_out(3, 1)
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), training_labels(spark, tables_dir, "toxic", held))
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents, one row for each document and item."""
    ship_package(spark)
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    ship_package(spark)
    return main_text.main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url policy allows or blocks every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its near-duplicate component and number of links, at cosine 0.95."""
    ship_package(spark)
    return lattice.near_vectors(read_table(spark, tables_dir, "embeddings"))


def context_limit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    ship_package(spark)
    return token_lengths.context_limits(token_lengths.length_histogram(read_table(spark, tables_dir, "documents"), vocabulary()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    ship_package(spark)
    held = held_out(5, 0)
    scores = quality.score_quality(read_table(spark, tables_dir, "documents"), training_labels(spark, tables_dir, "quality", held))
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    ship_package(spark)
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary())
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_contents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the word-level ids of all documents to token files, and say what these hold of each document.

    The vocabulary is ``word_bpe_49k.json`` of a folder of tokenizers, by default that of TOKENIZER_DIR.
    """
    ship_package(spark)
    target = work_path(spark, "token-files")
    tokenizer = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, END_OF_DOCUMENT, target)
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector on the four leading components. A ``deviation`` too large for a long is null."""
    ship_package(spark)
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
