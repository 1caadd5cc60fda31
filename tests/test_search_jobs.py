"""Search jobs on small built tables whose right answers are plain to see."""

import datetime as dt

import numpy as np
import pytest
from contractlens.plans import search

DAY = dt.datetime(2026, 3, 1, 12)
LOG = "query_id long, requested_at timestamp, query string, k int, model string, query_embedding array<float>"
CHUNKS = (
    "chunk_id string, chunk_index int, content string, metadata struct<contract_id:string,agency_name:string,"
    "estimated_value:double,risk_level:string>, embedding array<float>, model string, indexed_at timestamp"
)


def _vector(*places):
    return [float(i in places) for i in range(64)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    log = [(1, DAY, "merenda escolar", 2, "m", _vector(0)), (2, DAY, "obra", None, "m", _vector(9)), (3, DAY, None, 1, "m", _vector(1))]
    spark.createDataFrame(log, LOG).write.parquet(f"{folder}/search_log.parquet")
    said = [("São Tomé", "merenda", (0,)), ("SAO  TOME", "obra " * 60, (0, 1)), ("Outra", "merenda escolar", (0, 1, 2)), (None, "ruas", (9,))]
    chunks = [(f"c{i}", 0, text, (f"k{i}", agency, 1.5, "LOW"), _vector(*at), "m", DAY) for i, (agency, text, at) in enumerate(said)]
    spark.createDataFrame(chunks, CHUNKS).write.parquet(f"{folder}/chunk_vectors.parquet")
    return folder


def _hits(df, key="query_id"):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r[key], r["rank"])):
        found.setdefault(r[key], []).append(r["chunk_id"])
    return found


def test_agency_scope_covers_all_spellings(spark, tables):
    assert _hits(search.search_within_agency(spark, tables, "sao tomé ")) == {1: ["c0", "c1"], 2: ["c0", "c1"]}


def test_report_lines(spark, tables):
    lines = {(r["query_id"], r["rank"]): r for r in search.format_search_report(spark, tables).collect()}
    second = lines[1, 2]
    assert second["score_text"] == "1.0000" and second["snippet"] == ("obra " * 60)[:200] + "..."
    assert second["metadata_json"] == '{"contract_id":"k1","agency_name":"SAO  TOME","estimated_value":1.5,"risk_level":"LOW"}'
    assert '"agency_name":null' in lines[2, 1]["metadata_json"]


def test_search_by_hashed_text(spark, tables):
    hits = _hits(search.semantic_search_hashing(spark, tables))
    assert {query: found[0] for query, found in hits.items()} == {1: "c2", 2: "c1"}


def test_full_probing_has_full_recall(spark, tables):
    report = search.ann_recall_report(spark, tables, cells=2, probes=2).collect()
    assert {(r["query_id"], r["n_exact"], r["n_found"], r["recall"]) for r in report} == {(1, 2, 2, 1.0), (2, 2, 2, 1.0)}


def test_benchmark_items_find_their_documents(spark, tmp_path):
    spark.createDataFrame([(5, "the quick brown fox"), (6, "other words here"), (7, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, "Quick brown fox, the"), (20, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    hits = search.benchmark_search_hashing(spark, str(tmp_path)).collect()
    assert [(r["item_id"], r["rank"], r["chunk_id"], round(r["score"], 6)) for r in hits] == [(10, 1, "DOC-000000005_chunk_0", 0.0)]
