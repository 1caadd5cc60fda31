"""Search jobs over the logged requests and the stored chunk collection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.functions.text import clean_text, name_key
from contractlens.operators import ivf, keywords, search, vector_quality
from contractlens.operators.embedding import EmbeddingModel, HashingModel, embed_hashing
from contractlens.operators.knn import is_searchable, knn_join
from contractlens.plans import vector_index
from contractlens.plans.indexing import build_index, chunk_shared_documents, collections_root, embed_questions
from contractlens.session import read_table, reliable_table, work_path
from contractlens.sources.collection import DEFAULT_COLLECTION, open_collection


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def _collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_vectors")


def validate_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request with its effective k and, if rejected, one reason."""
    return search.validate_requests(_log(spark, tables_dir)).select("query_id", "query", "k_effective", "error")


def _checked_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid requests and searchable chunks, both with vectors of the collection's fixed length."""
    return search.valid_requests(_log(spark, tables_dir)), search.searchable_chunks(_collection(spark, tables_dir))


def knn_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact k nearest chunks of every valid request, as flat ranked rows."""
    requests, chunks = _checked_inputs(spark, tables_dir)
    return search.ranked_hits(requests, chunks)


def semantic_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request answered with its nearest chunks nested under the query."""
    requests, chunks = _checked_inputs(spark, tables_dir)
    return search.nest_responses(requests, search.ranked_hits(requests, chunks))


def format_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits rendered as report lines."""
    return search.format_hits(knn_search_batch(spark, tables_dir))


def search_hit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of all valid logged requests profiled by the agency and tier they land on."""
    return search.hit_profile(knn_search_batch(spark, tables_dir))


def search_top_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k contracts whose best chunk is nearest, per valid request."""
    requests, chunks = _checked_inputs(spark, tables_dir)
    return search.top_contracts(requests, chunks)


def search_filtered_by_risk(spark: SparkSession, tables_dir: str, risk: str = "HIGH") -> DataFrame:
    """Search restricted to chunks of contracts at one risk tier (filter before top-k)."""
    requests, chunks = _checked_inputs(spark, tables_dir)
    return search.ranked_hits(requests, chunks.where(F.col("metadata.risk_level") == F.lit(risk)))


def most_common_agency(collection: DataFrame) -> str | None:
    """The agency spelling on most chunks (ties: smallest), a default search scope."""
    row = (
        collection.where(F.col("metadata.agency_name").isNotNull())
        .groupBy(F.col("metadata.agency_name").alias("a"))
        .count()
        .orderBy(F.col("count").desc(), F.col("a").asc())
        .limit(1)
        .collect()
    )
    return row[0]["a"] if row else None


def search_within_agency(spark: SparkSession, tables_dir: str, agency: str | None = None) -> DataFrame:
    """Search restricted to one agency's chunks, whatever its stored spelling.

    The name key is computed once per distinct stored spelling (a small
    aggregate), and matching spellings are semi-joined back to the chunks.
    ``agency`` defaults to the agency on most chunks.
    """
    requests, chunks = _checked_inputs(spark, tables_dir)
    if agency is None:
        agency = most_common_agency(chunks)
    names = chunks.select(F.col("metadata.agency_name").alias("agency_name")).where("agency_name IS NOT NULL").distinct()
    target = spark.createDataFrame([(agency,)], "agency_name string").select(name_key("agency_name").alias("k"))
    matching = names.withColumn("k", name_key("agency_name")).join(target, "k", "left_semi").select("agency_name")
    scoped = chunks.join(matching, chunks["metadata.agency_name"] == matching["agency_name"], "left_semi")
    return search.ranked_hits(requests, scoped)


def semantic_search_hashing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline search by question text: hashing vectors for questions and chunks.

    Both vector sets are written to work tables first, so the kNN join's
    sizing pass and its scoring pass read them instead of re-hashing.
    """
    log = search.answerable(_log(spark, tables_dir))
    queries = embed_hashing(log.withColumn("_q", clean_text("query")), "_q", "qvec").where(F.col("qvec").isNotNull())
    queries = reliable_table(spark, queries.select("query_id", "qvec", "k_effective"), "hashed-queries")
    chunks = embed_hashing(_collection(spark, tables_dir).drop("embedding", "model"), "content")
    chunks = reliable_table(
        spark, chunks.where(F.col("embedding").isNotNull()).select("chunk_id", "embedding", "content", "metadata"),
        "hashed-chunks",
    )
    return search.ranked_hits(queries, chunks, vec="qvec", match_model=False)


def search_by_text(
    log: DataFrame, root: str, name: str = DEFAULT_COLLECTION, model_factory: Callable[[], EmbeddingModel] = HashingModel
) -> DataFrame:
    """Answer questions from their text alone with the chunks of a published collection.

    ``log`` has query_id, query and k. The questions are cleaned as the contracts
    were and embedded with ``model_factory``'s model; the collection must hold
    vectors of that model. Stored vectors are used as they are. A question
    without a vector, such as an empty one, gets no hits.
    """
    spark = log.sparkSession
    chunks = open_collection(spark, root, name).where(F.col("embedding").isNotNull())
    requests = search.answerable(log).select("query_id", "query", "k_effective", clean_text("query").alias("_text"))
    requests = reliable_table(spark, embed_questions(requests, chunks, model_factory, "_text"), "question-vectors")
    requests = requests.withColumnRenamed("embedding", "_vector")
    hits = search.ranked_hits(requests.where(F.col("_vector").isNotNull()), chunks, vec="_vector", match_model=False)
    return search.nest_responses(requests, hits)


def search_contracts_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the raw contracts once, then answer every logged question from its text."""
    root = collections_root(spark)
    build_index(spark, tables_dir, root, "contracts_by_text")
    return search_by_text(_log(spark, tables_dir), root, "contracts_by_text")


def benchmark_search_hashing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark text answered with its nearest chunks of the shared documents."""
    chunks = chunk_shared_documents(spark, tables_dir).withColumn(
        "chunk_id", F.format_string("DOC-%09d_chunk_%d", F.col("doc_id"), F.col("chunk_index"))
    )
    chunks = embed_hashing(chunks.withColumn("_c", clean_text("content")), "_c").where(F.col("embedding").isNotNull())
    chunks = reliable_table(spark, chunks.select("chunk_id", "embedding"), "hashed-doc-chunks")
    bench = read_table(spark, tables_dir, "benchmark").where(F.col("text").isNotNull())
    bench = bench.withColumn("k", (F.lit(1) + F.pmod("item_id", F.lit(10))).cast("int"))
    bench = embed_hashing(bench.withColumn("_q", clean_text("text")), "_q", "qvec").where(F.col("qvec").isNotNull())
    bench = reliable_table(spark, bench.select("item_id", "qvec", "k"), "hashed-benchmark")
    hits = knn_join(
        bench, chunks,
        req_id="item_id", req_vec="qvec", req_k="k", item_id="chunk_id", item_vec="embedding",
    )
    return hits.select("item_id", "rank", "chunk_id", "score")


def similar_chunks_topk(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each searchable chunk's n nearest other chunks of the same model."""
    chunks = _collection(spark, tables_dir).where(is_searchable("embedding") & F.col("model").isNotNull())
    reqs = chunks.select("chunk_id", "embedding", "model")
    items = chunks.select(F.col("chunk_id").alias("neighbor_id"), F.col("embedding").alias("nvec"), "model")
    return knn_join(
        reqs, items, req_id="chunk_id", req_vec="embedding", item_id="neighbor_id", item_vec="nvec",
        k=n, max_k=n, match=["model"], exclude_self=True,
    ).select("chunk_id", "rank", "neighbor_id", "score")


def embeddings_self_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every labelled vector (itself included), with label agreement."""
    emb = read_table(spark, tables_dir, "embeddings")
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    )
    vecs = emb.where(ok).withColumn("n", F.size("embedding"))
    hits = knn_join(
        vecs.select("vec_id", "embedding", "n"),
        vecs.select(F.col("vec_id").alias("neighbor_id"), F.col("embedding").alias("nvec"), "n"),
        req_id="vec_id", req_vec="embedding", item_id="neighbor_id", item_vec="nvec", k=10, match=["n"],
    )
    labels = emb.select("vec_id", "label")
    nlabels = emb.select(F.col("vec_id").alias("neighbor_id"), F.col("label").alias("nlabel"))
    return hits.join(labels, "vec_id", "left").join(nlabels, "neighbor_id", "left").select(
        "vec_id", "rank", "neighbor_id", "score", (F.col("label") == F.col("nlabel")).alias("same_label")
    )


def search_one_query(
    collection: DataFrame, vector: list[float], k: int = search.DEFAULT_K, model: str = "vec-64-a"
) -> DataFrame:
    """The k nearest chunks of one query vector, nearest first.

    A single request is a one-row request table; the vector must have the
    collection's dimension and not be all 0, and k must lie in 1..10.
    """
    spark = collection.sparkSession
    if not (search.MIN_K <= k <= search.MAX_K):
        raise ValueError(f"k must lie in {search.MIN_K}..{search.MAX_K}, got {k}")
    if vector is None or len(vector) != 64 or not any(v != 0 for v in vector):
        raise ValueError("the query vector must have 64 values, not all 0")
    req = spark.createDataFrame(
        [(0, [float(v) for v in vector], int(k), model)],
        "query_id long, query_embedding array<float>, k_effective int, model string",
    )
    hits = search.ranked_hits(req, search.searchable_chunks(collection))
    return hits.select("rank", "chunk_id", "content", "score", "metadata")


def check_query_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: query vector problems and whether the collection holds the model."""
    return vector_quality.check_query_embeddings(_log(spark, tables_dir), _collection(spark, tables_dir))


def validate_collection_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored chunks with a problem, written to a quarantine table with the first problem found."""
    return reliable_table(spark, vector_quality.collection_problems(_collection(spark, tables_dir)), "vector-quarantine")


def duplicate_chunk_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored chunks sharing one exact vector."""
    return vector_quality.duplicate_vectors(_collection(spark, tables_dir))


def _ivf_points(chunks: DataFrame, model: str) -> DataFrame:
    return chunks.where(is_searchable("embedding") & (F.col("model") == F.lit(model)))


def train_ivf_centroids(spark: SparkSession, tables_dir: str, cells: int = 256, model: str = "vec-64-a") -> DataFrame:
    """Cell centroids of the stored vectors of one model (Lloyd's k-means)."""
    return ivf.train_centroids(_ivf_points(_collection(spark, tables_dir), model), cells)


def assign_ivf_cells(spark: SparkSession, tables_dir: str, centroids: DataFrame | None = None) -> DataFrame:
    """Every searchable stored vector's nearest cell (the centroids default to
    those trained on the collection)."""
    chunks = _collection(spark, tables_dir)
    centroids = centroids if centroids is not None else train_ivf_centroids(spark, tables_dir)
    return ivf.assign_cells(chunks.where(is_searchable("embedding")), centroids)


def publish_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the approximate index of the collection, reopen it, and return the chunks that it reaches."""
    root = collections_root(spark)
    vector_index.publish_index(_collection(spark, tables_dir), root)
    return vector_index.reachable_chunks(vector_index.open_index(spark, root))


def knn_search_ivf(
    spark: SparkSession, tables_dir: str, cells: int = 256, probes: int = 16, spill: int = 8
) -> DataFrame:
    """Index the collection, then answer all valid requests with their approximate k nearest chunks.

    To search an index again without building it, open it and use :func:`vector_index.search_index`.
    """
    root = work_path(spark, "search-index")
    vector_index.publish_index(_collection(spark, tables_dir), root, cells=cells, spill=spill)
    return vector_index.search_index(vector_index.open_index(spark, root), search.valid_requests(_log(spark, tables_dir)), probes)


def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answerable question's stored chunks that share the most telling words with it."""
    return keywords.keyword_hits(search.answerable(_log(spark, tables_dir)), _collection(spark, tables_dir))


def ann_recall_report(spark: SparkSession, tables_dir: str, cells: int = 256, probes: int = 16) -> DataFrame:
    """Per valid request: exact hits, how many the IVF search returned, recall."""
    exact = knn_search_batch(spark, tables_dir).select("query_id", "chunk_id")
    approx = knn_search_ivf(spark, tables_dir, cells, probes).select("query_id", "chunk_id", F.lit(1).alias("_f"))
    joined = exact.join(approx, ["query_id", "chunk_id"], "left")
    return joined.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_exact"), F.count("_f").alias("n_found")
    ).withColumn("recall", F.col("n_found") / F.col("n_exact")).withColumn("cells", F.lit(cells)).withColumn(
        "probes", F.lit(probes)
    )
