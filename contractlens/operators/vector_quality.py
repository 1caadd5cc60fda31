"""Checks of stored and requested vectors before they reach search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.schemas import DIMENSION

# A vector is "unit" when its Euclidean norm is within this of 1.
UNIT_TOLERANCE = 0.001


def _norm(v) -> F.Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _all_zero(v) -> F.Column:
    return F.forall(v, lambda x: x == F.lit(0.0))


def check_query_embeddings(log: DataFrame, collection: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Per logged model: null, wrong-length, zero and non-unit query vectors,
    and whether the collection holds searchable vectors of that model."""
    v = F.col("query_embedding")
    right = v.isNotNull() & (F.size(v) == dimension)
    per_model = log.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(v.isNotNull() & (F.size(v) != dimension), 1)).alias("n_wrong_dimension"),
        F.count(F.when(right & _all_zero(v), 1)).alias("n_zero"),
        F.count(F.when(right & ~_all_zero(v) & (F.abs(_norm(v) - 1.0) > UNIT_TOLERANCE), 1)).alias("n_not_unit"),
    )
    e = F.col("embedding")
    held = (
        collection.where(e.isNotNull() & (F.size(e) == dimension) & ~_all_zero(e) & F.col("model").isNotNull())
        .select("model")
        .distinct()
        .withColumn("in_collection", F.lit(True))
    )
    return per_model.join(held, "model", "left").select(
        "model", "n_requests", "n_null", "n_wrong_dimension", "n_zero", "n_not_unit",
        F.coalesce(F.col("in_collection"), F.lit(False)).alias("in_collection"),
    )


def collection_problems(collection: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Stored chunks that would break or distort search, each with its first problem."""
    e = F.col("embedding")
    nonfinite = F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    problem = (
        F.when(e.isNull(), "embedding_missing")
        .when(F.size(e) != dimension, "embedding_dimension")
        .when(nonfinite, "embedding_nonfinite")
        .when(_all_zero(e), "embedding_zero")
        .when(F.abs(_norm(e) - 1.0) > UNIT_TOLERANCE, "embedding_not_unit")
        .when(F.col("metadata").isNull(), "metadata_missing")
        .when(F.col("metadata.contract_id").isNull(), "contract_missing")
    )
    return collection.select(
        "chunk_id", "model", F.coalesce(F.size(e), F.lit(0)).alias("n_values"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def duplicate_vectors(collection: DataFrame) -> DataFrame:
    """Groups of two or more chunks with the same model and identical vector.

    Vectors are grouped by value (0.0 and -0.0 are made equal first); the
    aggregation is a hash aggregate keyed by (model, vector).
    """
    keyed = collection.where(F.col("embedding").isNotNull()).withColumn(
        "_v", F.transform("embedding", lambda x: x + F.lit(0.0).cast("float"))
    )
    groups = keyed.groupBy("model", "_v").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.min("chunk_id").alias("first_chunk_id"),
        F.array_sort(F.collect_list("chunk_id")).alias("chunk_ids"),
        F.count_distinct("content").alias("n_distinct_content"),
    )
    return groups.where(F.col("n_chunks") >= 2).select(
        "first_chunk_id", "model", "n_chunks", "chunk_ids", "n_distinct_content"
    )
