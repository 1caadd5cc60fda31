"""Schemas shared by the cleaning, indexing and search jobs.

Stages are coupled by column name, so every schema is stated once here and
every job projects to it explicitly.
"""

from pyspark.sql import types as T

# Raw contract as published in a JSON Lines feed: three strings, nothing inferred.
RAW_CONTRACT = T.StructType(
    [
        T.StructField("contract_id", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("raw_content", T.StringType()),
    ]
)

# The raw feed as a table, read with this schema and never inferred.
CONTRACTS_RAW = T.StructType(
    [
        *RAW_CONTRACT.fields,
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Metadata stored beside every chunk and returned with every search hit.
METADATA = T.StructType(
    [
        T.StructField("contract_id", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("estimated_value", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
    ]
)

PROCESSED_COLUMNS = [
    "contract_id",
    "agency_name",
    "estimated_value",
    "risk_level",
    "cleaned_content",
]

COLLECTION_COLUMNS = [
    "chunk_id",
    "chunk_index",
    "content",
    "metadata",
    "embedding",
    "model",
    "indexed_at",
]

HIT = T.StructType(
    [
        T.StructField("chunk_id", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("metadata", METADATA),
    ]
)

# Embedding dimension of the stored collection and of the offline hashing model.
DIMENSION = 64
