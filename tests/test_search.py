"""Search semantics on a hand-built collection and against brute force."""

import random

import numpy as np
import pytest

from contractlens.operators import knn, search
from contractlens.operators.knn import knn_join, nearest
from contractlens.plans.search import search_one_query

META = "struct<contract_id:string,agency_name:string,estimated_value:double,risk_level:string>"


def _collection(spark, vectors):
    rows = [(cid, 0, f"text {cid}", (cid.upper(), "ag", 0.0, "LOW"), [float(x) for x in v], "m") for cid, v in vectors]
    schema = f"chunk_id string, chunk_index int, content string, metadata {META}, embedding array<float>, model string"
    return spark.createDataFrame(rows, schema)


def _pad(v):
    return list(v) + [0.0] * (64 - len(v))


FIVE = [("a", _pad([1, 0])), ("b", _pad([0.6, 0.8])), ("c", _pad([0, 1])), ("d", _pad([0, -1])), ("e", _pad([-1, 0]))]


@pytest.mark.parametrize("k, want", [(2, ["a", "b"]), (3, ["a", "b", "c"]), (10, ["a", "b", "c", "d", "e"])])
def test_hits_in_order(spark, k, want):
    hits = search_one_query(_collection(spark, FIVE), _pad([1, 0]), k=k, model="m").orderBy("rank").collect()
    assert [h["chunk_id"] for h in hits] == want
    assert [round(h["score"], 6) for h in hits] == [0.0, 0.8, 2.0, 2.0, 4.0][: len(want)]


@pytest.mark.parametrize("k", [0, 11])
def test_out_of_range_k_raises(spark, k):
    with pytest.raises(ValueError):
        search_one_query(_collection(spark, FIVE), _pad([1, 0]), k=k, model="m")


def test_wrong_dimension_raises(spark):
    with pytest.raises(ValueError):
        search_one_query(_collection(spark, FIVE), [1.0, 0.0, 0.0], k=2, model="m")


def test_validation_reasons(spark):
    vec = _pad([1.0])
    rows = [
        (1, None, None, "m", vec),
        (2, "q", 0, "m", vec),
        (3, "q", 11, "m", vec),
        (4, "", None, "m", vec),
        (5, "q", 3, None, vec),
        (6, "q", 3, "m", None),
        (7, "q", 3, "m", [1.0, 0.0, 0.0]),
        (8, "q", 3, "m", [0.0] * 64),
    ]
    log = spark.createDataFrame(rows, "query_id long, query string, k int, model string, query_embedding array<float>")
    got = {r["query_id"]: (r["k_effective"], r["error"]) for r in search.validate_requests(log).collect()}
    assert got == {
        1: (2, "query_missing"), 2: (0, "k_out_of_range"), 3: (11, "k_out_of_range"), 4: (2, None),
        5: (3, "model_missing"), 6: (3, "embedding_missing"), 7: (3, "embedding_dimension"), 8: (3, "embedding_zero"),
    }


def test_empty_collection_gives_empty_results(spark):
    log = spark.createDataFrame([(1, "q", None, "m", _pad([1.0]))], "query_id long, query string, k int, model string, query_embedding array<float>")
    requests = search.valid_requests(log)
    empty = _collection(spark, FIVE).where("false")
    out = search.nest_responses(requests, search.ranked_hits(requests, empty)).collect()
    assert len(out) == 1 and out[0]["results"] == []


def test_knn_join_matches_brute_force_with_ties(spark):
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(300, 8))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    base[10] = base[11]  # an exact duplicate gives a tie broken by id
    items = [(f"i{j:03d}", [float(x) for x in base[j]]) for j in range(300)]
    queries = [(q, [float(x) for x in base[q * 7] + rnd.normal(scale=0.1, size=8)], random.Random(q).randint(1, 10)) for q in range(40)]
    it = spark.createDataFrame(items, "chunk_id string, embedding array<float>")
    qs = spark.createDataFrame(queries, "query_id long, qvec array<float>, k int")
    got = knn_join(qs, it, req_id="query_id", req_vec="qvec", req_k="k", item_id="chunk_id", item_vec="embedding",
                   query_block=7, item_block=50).collect()
    got = sorted((r["query_id"], r["rank"], r["chunk_id"]) for r in got)
    f32 = np.array([v for _, v in items], dtype=np.float32).astype(np.float64)
    want = []
    for qid, qv, k in queries:
        q = np.array(qv, dtype=np.float32).astype(np.float64)
        s = ((f32 - q) ** 2).sum(axis=1)
        order = sorted(range(len(items)), key=lambda j: (round(s[j], 6), items[j][0]))[:k]
        want += [(qid, r + 1, items[j][0]) for r, j in enumerate(order)]
    assert got == sorted(want)


def test_scanning_gives_the_hits_of_the_blocked_join(spark, small, monkeypatch):
    log = spark.read.parquet(f"{small}/search_log.parquet")
    requests, chunks = search.valid_requests(log), search.searchable_chunks(spark.read.parquet(f"{small}/chunk_vectors.parquet"))
    scanned = search.ranked_hits(requests, chunks.repartition(7)).collect()
    monkeypatch.setattr(knn, "MOST_SENT_VALUES", 0)
    joined = search.ranked_hits(requests, chunks).collect()
    key = lambda r: (r["query_id"], r["rank"])
    assert sorted(scanned, key=key) == sorted(joined, key=key) and len(joined) > 0


def test_self_exclusion(spark):
    vecs = [(f"c{i}", _pad([1.0, i / 10])) for i in range(6)]
    df = spark.createDataFrame(vecs, "chunk_id string, embedding array<float>")
    items = df.selectExpr("chunk_id AS nid", "embedding AS nvec")
    got = knn_join(df, items, req_id="chunk_id", req_vec="embedding", item_id="nid", item_vec="nvec", k=2, max_k=2,
                   exclude_self=True).collect()
    assert all(r["chunk_id"] != r["nid"] for r in got)
    assert len(got) == 12


def test_only_the_best_of_a_block_leave_it_whatever_their_order():
    rng = np.random.default_rng(3)
    items = rng.normal(size=(5000, 8)).astype(np.float32)
    items[100:4000] = items[50]  # many copies tie, and the first ids win
    requests = np.concatenate([items[50:51], rng.normal(size=(600, 8)).astype(np.float32)])
    ks = np.full(len(requests), 5, np.int32)
    rows, found, scores = nearest(requests, ks, items)
    assert np.bincount(rows).tolist() == [5] * len(requests)
    for row in (0, 1, 300, 600):
        exact = ((requests[row].astype(float) - items) ** 2).sum(axis=1)
        assert found[rows == row].tolist() == np.lexsort((np.arange(5000), exact.round(6)))[:5].tolist()
        assert np.allclose(scores[rows == row], np.sort(exact)[:5])


def test_estimates_at_once_fit_a_cores_own_cache():
    assert knn._REQUESTS * knn._ITEMS * 4 <= 1 << 20


def test_comparing_a_large_collection_with_itself_copies_each_vector_few_times():
    for cores in (8, 12):
        requests, items = knn._blocks(1_800_000, 1_800_000, 8, 8, 4 * cores)
        assert requests == items == 8
    assert knn._blocks(200, 4_000_000, 1, 16, 48)[0] == 1  # few requests: no item is copied


def test_only_the_best_groups_of_a_block_leave_it():
    rng = np.random.default_rng(4)
    items, requests = rng.normal(size=(3000, 8)).astype(np.float32), rng.normal(size=(40, 8)).astype(np.float32)
    groups = rng.integers(0, 200, 3000)
    rows, found, _ = nearest(requests, np.full(40, 3, np.int32), items, groups)
    for row, request in enumerate(requests):
        exact = ((request.astype(float) - items) ** 2).sum(axis=1)
        best = sorted((exact[groups == g].min().round(6), g) for g in range(200))[:3]
        assert groups[found[rows == row]].tolist() == [g for _, g in best]
