"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept; ``run`` writes each result to the shared work folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.llm import leaks, near_text, packing, private_data, queries, toxicity
from contractlens.llm.groups import stored
from contractlens.session import read_table, ship_package


def _apart(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that none has the name of a column that an operator adds."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic. Null and empty texts stay."""
    ship_package(spark)
    labels = queries.training_labels(spark, tables_dir, "toxic", queries.held_out(3, 1))
    teaching = read_table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(_apart(docs), labels, carry=("text", "rest"), learn_from=teaching)
    return _together(scores.where(F.col("score") < queries.TOXIC), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id. Rows without a doc_id stay."""
    ship_package(spark)
    copies = near_text.near_texts(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage. Rows without a doc_id stay."""
    ship_package(spark)
    found = leaks.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters again. Null texts stay null."""
    found = private_data.find_private_data(_apart(docs)).withColumn("text", private_data.redact(F.col("text"), F.col("spans")))
    rows = _together(found, docs.columns)
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    ship_package(spark)
    return packing.pack(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
