"""Search requests, eligible vectors, ranked hits and nested responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators.knn import few_requests, is_searchable, knn_join, knn_scan
from contractlens.schemas import DIMENSION

# Hits per request: the service default, and the accepted range.
DEFAULT_K = 2
MIN_K = 1
MAX_K = 10


def validate_requests(log: DataFrame, dimension: int = DIMENSION, vec: str = "query_embedding") -> DataFrame:
    """Every request with ``k_effective`` (k, or 2 when null; never clamped) and
    ``error``: null when valid, else the first failing check."""
    k_eff = F.coalesce(F.col("k"), F.lit(DEFAULT_K))
    v = F.col(vec)
    error = (
        F.when(F.col("query").isNull(), "query_missing")
        .when((k_eff < MIN_K) | (k_eff > MAX_K), "k_out_of_range")
        .when(F.col("model").isNull(), "model_missing")
        .when(v.isNull(), "embedding_missing")
        .when(F.size(v) != F.lit(dimension), "embedding_dimension")
        .when(~F.exists(v, lambda x: x != F.lit(0.0)), "embedding_zero")
    )
    return log.withColumn("k_effective", k_eff.cast("int")).withColumn("error", error)


def valid_requests(log: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Requests that pass validation, with ``k_effective``."""
    return validate_requests(log, dimension).where(F.col("error").isNull())


def answerable(log: DataFrame) -> DataFrame:
    """Requests with a question and an accepted number of hits, whatever their vector and model; with ``k_effective``."""
    k = F.coalesce("k", F.lit(DEFAULT_K)).cast("int")
    return log.withColumn("k_effective", k).where(F.col("query").isNotNull() & F.col("k_effective").between(MIN_K, MAX_K))


def searchable_chunks(collection: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Chunks whose vector has the collection's dimension and is not all 0."""
    return collection.where(is_searchable("embedding", dimension))


def ranked_hits(
    requests: DataFrame,
    chunks: DataFrame,
    *,
    vec: str = "query_embedding",
    match_model: bool = True,
    k_col: str = "k_effective",
) -> DataFrame:
    """Each request's nearest chunks: query_id, rank, chunk_id, content, score, metadata.

    Few requests are sent to the tasks that read the chunks, and their hits are
    broadcast to fetch the chunks' texts, so no chunk is shuffled. A large batch goes
    through the blocked kNN join, on ids and vectors only. Results are the same.
    """
    match = ["model"] if match_model else []
    reqs = requests.select("query_id", vec, k_col, *match)
    items = chunks.select("chunk_id", "embedding", *match)
    names = {"req_id": "query_id", "req_vec": vec, "req_k": k_col, "item_id": "chunk_id", "item_vec": "embedding", "match": match}
    few = few_requests(reqs, vec)
    # At most ten hits for each of few requests.
    hits = knn_join(reqs, items, max_k=MAX_K, **names) if few is None else F.broadcast(knn_scan(few, items, **names))
    payload = chunks.select("chunk_id", "content", "metadata")
    return hits.join(payload, "chunk_id").select("query_id", "rank", "chunk_id", "content", "score", "metadata")


def nest_responses(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per request: query_id, query, results (hits nearest first, [] if none)."""
    grouped = hits.groupBy("query_id").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "chunk_id", "content", "score", "metadata"))
        ).alias("_hits")
    )
    results = F.transform(
        F.coalesce(F.col("_hits"), F.array().cast(grouped.schema["_hits"].dataType)),
        lambda h: F.struct(h["chunk_id"].alias("chunk_id"), h["content"].alias("content"),
                           h["score"].alias("score"), h["metadata"].alias("metadata")),
    )
    return requests.select("query_id", "query").join(grouped, "query_id", "left").select(
        "query_id", "query", results.alias("results")
    )


def format_hits(hits: DataFrame) -> DataFrame:
    """Report lines: score to 4 decimals, 200-character snippet plus '...', metadata JSON."""
    meta = F.struct(
        F.col("metadata.contract_id").alias("contract_id"),
        F.col("metadata.agency_name").alias("agency_name"),
        F.col("metadata.estimated_value").alias("estimated_value"),
        F.col("metadata.risk_level").alias("risk_level"),
    )
    return hits.select(
        "query_id",
        "rank",
        F.format_string("%.4f", F.round("score", 4)).alias("score_text"),
        F.concat(F.substring("content", 1, 200), F.lit("...")).alias("snippet"),
        F.to_json(meta, {"ignoreNullFields": "false"}).alias("metadata_json"),
    )


def hit_profile(hits: DataFrame) -> DataFrame:
    """Where search results land: hits per (agency, risk tier) of the hit chunks.

    n_hits counts result rows, n_requests the requests with at least one hit
    there, n_contracts the distinct contracts hit, n_first the requests whose
    nearest hit is there, and best_score the lowest distance reached. Exact
    distinct counts are aggregated by (group, id) first, so a group holding
    most hits is still spread over many tasks.
    """
    return (
        hits.select(
            F.col("metadata.agency_name").alias("agency_name"),
            F.col("metadata.risk_level").alias("risk_level"),
            F.col("metadata.contract_id").alias("contract_id"),
            "query_id",
            "rank",
            "score",
        )
        .groupBy("agency_name", "risk_level")
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.count_distinct("query_id").alias("n_requests"),
            F.count_distinct("contract_id").alias("n_contracts"),
            F.count(F.when(F.col("rank") == 1, 1)).alias("n_first"),
            F.min("score").alias("best_score"),
        )
    )


def top_contracts(requests: DataFrame, chunks: DataFrame, vec: str = "query_embedding") -> DataFrame:
    """Per request the k contracts whose best chunk is nearest.

    Ranked on each contract's best rounded score, then contract id; also the
    smallest chunk id reaching that score and the contract's eligible chunks.
    """
    items = chunks.where(F.col("metadata.contract_id").isNotNull()).select(
        "chunk_id", "embedding", "model", F.col("metadata.contract_id").alias("contract_id")
    )
    best = knn_join(
        requests.select("query_id", vec, "k_effective", "model"),
        items,
        req_id="query_id", req_vec=vec, req_k="k_effective", item_id="chunk_id", item_vec="embedding",
        match=["model"], group_col="contract_id", max_k=MAX_K,
    )
    counts = items.groupBy("model", "contract_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    with_model = best.join(requests.select("query_id", "model"), "query_id")
    return with_model.join(counts, ["model", "contract_id"]).select(
        "query_id", "rank", "contract_id", F.col("score").alias("best_score"),
        F.col("chunk_id").alias("best_chunk_id"), "n_chunks",
    )
