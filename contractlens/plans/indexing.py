"""Indexing jobs: documents, chunks, chunk ids, embeddings and collections."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractlens.functions.text import clean_text
from contractlens.operators import chunking, cleaning, embedding, versions
from contractlens.operators.embedding import EmbeddingModel, HashingModel
from contractlens.plans.contracts import processed_contracts
from contractlens.schemas import COLLECTION_COLUMNS, CONTRACTS_RAW
from contractlens.session import read_table, reliable_table, work_root
from contractlens.sources.collection import DEFAULT_COLLECTION, open_collection, publish_collection, update_collection
from contractlens.sources.lake import read_processed
from contractlens.sources.vector_store import embed_once


# What a collection stores of each chunk's contract.
METADATA = ["contract_id", "agency_name", "estimated_value", "risk_level"]


def collections_root(spark: SparkSession) -> str:
    """Default folder of vector collections: ``collections`` in the work folder."""
    return f"{work_root(spark)}/collections"


def _contract_chunks(processed: DataFrame) -> DataFrame:
    docs = processed.where(F.length("cleaned_content") > 0)
    return chunking.chunk_texts(docs, "cleaned_content", ["contract_id"])


def chunk_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks (600 characters, 80 overlap) of every non-empty cleaned contract."""
    return _contract_chunks(processed_contracts(spark, tables_dir)).select("contract_id", "chunk_index", "content")


def assign_chunk_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract chunks with collection-wide ids '{contract_id}_chunk_{n}'."""
    return chunking.assign_chunk_ids(chunk_contracts(spark, tables_dir)).select(
        "chunk_id", "contract_id", "chunk_index", "content"
    )


def chunk_shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of the shared documents table's texts, newlines included."""
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    return chunking.chunk_texts(docs, "text", ["doc_id"]).select("doc_id", "chunk_index", "content")


def index_contracts(
    processed: DataFrame,
    root: str,
    name: str = DEFAULT_COLLECTION,
    model_factory: Callable[[], EmbeddingModel] | None = None,
) -> tuple[str, dict[str, int]]:
    """Processed contracts to a new version of a vector collection.

    documents with metadata -> chunks -> global chunk ids -> embeddings ->
    versioned write. Every row is a contract, repeats included; those with null
    or empty cleaned text are counted and give no document. Returns the path of
    the new version and the counts of contracts, documents, chunks and rows
    without text. The vectors come from the hashing model unless another is given.
    """
    spark = processed.sparkSession
    chunks = chunking.chunk_texts(
        processed.withColumn("metadata", F.struct(*METADATA)), "cleaned_content", ["contract_id", "metadata"], keep_empty=True
    )
    # Counted while the chunks are written, by the tasks whose output counts.
    counts = Observation("ingestion")
    chunks = chunks.observe(
        counts,
        F.count_if(F.coalesce("chunk_index", F.lit(0)) == 0).alias("n_contracts"),
        F.count_if(F.col("chunk_index") == 0).alias("n_documents"),
        F.count("chunk_index").alias("n_chunks"),
        F.count_if(F.col("chunk_index").isNull()).alias("n_empty"),
    )
    chunks = reliable_table(spark, chunks, "contract-chunks")
    numbered = chunking.assign_chunk_ids(
        chunks.where(F.col("chunk_index").isNotNull()), ties=[f"metadata.{field}" for field in METADATA[1:]]
    )
    embedded = _embedded(numbered, model_factory, root)
    return publish_collection(embedded.select(*COLLECTION_COLUMNS), root, name), counts.get


def _embedded(chunks: DataFrame, model_factory: Callable[[], EmbeddingModel] | None, root: str) -> DataFrame:
    """Chunks with vectors. Those of a supplied model are kept in ``root/vectors``, so that no text is sent twice."""
    if model_factory is None:
        chunks = embedding.embed_hashing(chunks, "content")
    else:
        chunks = embed_once(chunks, "content", model_factory, f"{root}/vectors")
    return chunks.withColumn("indexed_at", F.current_timestamp())


def build_index(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    name: str = DEFAULT_COLLECTION,
    model_factory: Callable[[], EmbeddingModel] | None = None,
) -> tuple[str, dict[str, int]]:
    """Clean contracts_raw and index the result; see :func:`index_contracts`."""
    return index_contracts(processed_contracts(spark, tables_dir), root or collections_root(spark), name, model_factory)


def index_processed_table(
    spark: SparkSession,
    path: str,
    root: str | None = None,
    name: str = DEFAULT_COLLECTION,
    model_factory: Callable[[], EmbeddingModel] | None = None,
) -> tuple[str, dict[str, int]]:
    """Index the processed contracts table stored at ``path``; see :func:`index_contracts`.

    Its values are taken as stored. A path without a table is an error.
    """
    return index_contracts(read_processed(spark, path), root or collections_root(spark), name, model_factory)


def build_index_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the collection from contracts_raw and open the version written."""
    root = collections_root(spark)
    build_index(spark, tables_dir, root)
    return open_collection(spark, root)


INGESTION_COUNTS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_contracts", "n_documents", "n_chunks", "n_empty")]
)


def ingestion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: contracts loaded, documents with text, chunks produced, empty."""
    _, counts = build_index(spark, tables_dir)
    row = tuple(int(counts[f.name]) for f in INGESTION_COUNTS.fields)
    return spark.createDataFrame([row], INGESTION_COUNTS)


def embed_chunks_hashing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored chunk re-embedded with the offline hashing model."""
    chunks = read_table(spark, tables_dir, "chunk_vectors").select("chunk_id", "content")
    return embedding.embed_hashing(chunks, "content").select("chunk_id", "embedding", "model")


def embed_queries_hashing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged questions embedded with the hashing model after ASCII cleaning."""
    log = read_table(spark, tables_dir, "search_log").select("query_id", clean_text("query").alias("q"))
    return embedding.embed_hashing(log, "q").select("query_id", "embedding", "model")


def embed_chunks_model(
    spark: SparkSession, tables_dir: str, model_factory: Callable[[], EmbeddingModel] = HashingModel
) -> DataFrame:
    """Every stored chunk embedded with a supplied model in bounded batches; texts embedded before are not sent again."""
    chunks = read_table(spark, tables_dir, "chunk_vectors").select("chunk_id", "content")
    return embed_once(chunks, "content", model_factory, f"{work_root(spark)}/vectors").select("chunk_id", "embedding", "model")


def embed_questions(
    log: DataFrame, collection: DataFrame, model_factory: Callable[[], EmbeddingModel] = HashingModel, text: str = "query"
) -> DataFrame:
    """Add the vectors of questions by the model that embedded a stored collection.

    The model's name and dimension are checked against the collection before any
    question is sent; stored chunks are not embedded again. A collection without
    vectors fits every model.
    """
    if not collection.where(F.col("embedding").isNotNull()).isEmpty():
        embedding.check_model_matches_collection(collection, model_factory())
    return embedding.embed_with_model(log, text, model_factory)


def chunking_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract of the stored collection: chunk count, volume, gapless positions."""
    cv = read_table(spark, tables_dir, "chunk_vectors")
    grouped = cv.groupBy(F.col("metadata.contract_id").alias("contract_id")).agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.count_distinct("chunk_index").alias("n_distinct_index"),
        F.max("chunk_index").alias("max_chunk_index"),
        F.min("chunk_index").alias("_min"),
        F.sum(F.length("content")).cast("long").alias("total_chars"),
        F.count(F.when(F.col("embedding").isNull(), 1)).alias("n_null_embedding"),
    )
    gapless = (
        (F.col("_min") == 0)
        & (F.col("n_distinct_index") == F.col("n_chunks"))
        & (F.col("max_chunk_index") == F.col("n_chunks") - 1)
    )
    return grouped.select(
        "contract_id",
        "n_chunks",
        "n_distinct_index",
        "max_chunk_index",
        "total_chars",
        gapless.alias("gapless"),
        "n_null_embedding",
    )


def update_index(
    contracts: DataFrame,
    root: str,
    name: str = DEFAULT_COLLECTION,
    model_factory: Callable[[], EmbeddingModel] | None = None,
) -> str:
    """Refresh a published collection with new or corrected contracts; return the new version's path.

    ``contracts`` are processed contracts, one row for each contract id. The rows
    of a contract are replaced if its chunks or its metadata differ from the
    stored ones, and go if its text is now empty. All others keep their rows, ids
    and vectors, and files without a changed contract are not written again. Chunks are compared by sums of digests, so that no contract's
    chunks are gathered; new ones are numbered after the largest stored ordinal.
    A collection that holds vectors of another model is refused.
    """
    spark = contracts.sparkSession
    stored = open_collection(spark, root, name)
    model = model_factory().name if model_factory else embedding.MODEL_NAME
    if not stored.where(~F.col("model").eqNullSafe(F.lit(model))).isEmpty():
        raise ValueError(f"collection {name!r} holds vectors of another model than {model!r}")

    incoming = chunking.chunk_texts(
        contracts.where(F.col("contract_id").isNotNull()).withColumn("metadata", F.struct(*METADATA)),
        "cleaned_content", ["contract_id", "metadata"], keep_empty=True,
    )
    incoming = reliable_table(spark, incoming, "incoming-chunks")

    def digest(chunks: DataFrame) -> DataFrame:
        row = ["chunk_index", "content", *[f"metadata.{field}" for field in METADATA]]
        # Nulls do not change a hash, so which values are null is hashed too.
        row += [F.col(f"metadata.{field}").isNull() for field in METADATA]
        return chunks.groupBy(F.col("metadata.contract_id").alias("contract_id")).agg(
            F.count("chunk_index").alias("n"),
            # Reduced modulo two primes so that the sums cannot overflow.
            F.sum(F.pmod(F.xxhash64(*row), F.lit(2_147_483_647))).alias("h1"),
            F.sum(F.pmod(F.hash(*row).cast("long"), F.lit(1_000_000_007))).alias("h2"),
        )

    same = stored.join(incoming.select("contract_id").distinct(), F.col("metadata.contract_id") == F.col("contract_id"), "left_semi")
    changed = digest(incoming).join(digest(same), ["contract_id", "n", "h1", "h2"], "left_anti").select("contract_id")
    changed = reliable_table(spark, changed, "changed-contracts")

    ordinal = F.regexp_extract("chunk_id", r"_chunk_([0-9]+)$", 1).try_cast("long")
    start = stored.select(F.coalesce(F.max(ordinal) + 1, F.lit(0))).first()[0]
    fresh = chunking.assign_chunk_ids(incoming.where(F.col("chunk_index").isNotNull()).join(changed, "contract_id", "left_semi"))
    fresh = fresh.withColumn("chunk_id", F.concat("contract_id", F.lit("_chunk_"), (ordinal + start).cast("string")))
    fresh = _embedded(fresh, model_factory, root).select(*COLLECTION_COLUMNS)

    def replace(rows: DataFrame) -> DataFrame:
        return rows.join(changed, F.col("metadata.contract_id") == changed["contract_id"], "left_anti").unionByName(fresh)

    return update_collection(changed, "metadata.contract_id", replace, root, name)


def current_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every contract in contracts_raw, processed."""
    return cleaning.clean_contracts(versions.latest_versions(read_table(spark, tables_dir, "contracts_raw", CONTRACTS_RAW)))
