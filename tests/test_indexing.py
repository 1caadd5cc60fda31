"""Indexing a processed table, refreshing a collection, and searching it by text."""

import datetime as dt

import numpy as np
import pytest
from contractlens.plans import indexing, search

PROCESSED = "contract_id string, agency_name string, estimated_value double, risk_level string, cleaned_content string"
LONG = " ".join(f"palavra{i}" for i in range(150))


def _contracts(spark, *rows):
    return spark.createDataFrame([(c, agency, 1.0, "LOW", text) for c, agency, text in rows], PROCESSED)


def _rows(df):
    return {r["chunk_id"]: r for r in df.collect()}


def test_question_finds_the_published_text(spark, tmp_path):
    rows = [("a", "x", "merenda escolar para creches"), ("b", "x", "pavimentacao de ruas"), ("c", "x", "merenda")]
    indexing.index_contracts(_contracts(spark, *rows), str(tmp_path))
    questions = [(1, "PAVIMENTACAO de Ruas", 1), (2, "merenda", None), (3, "", 3), (4, None, 3), (5, "ruas", 11), (6, "ruas", 10)]
    log = spark.createDataFrame(questions, "query_id long, query string, k int")
    got = {r["query_id"]: [h["metadata"]["contract_id"] for h in r["results"]] for r in search.search_by_text(log, str(tmp_path)).collect()}
    assert got[1] == ["b"] and got[2] == ["c", "a"] and got[3] == [] and len(got[6]) == 3 and set(got) == {1, 2, 3, 6}
    with pytest.raises(FileNotFoundError):
        search.search_by_text(log, str(tmp_path), "never")


def test_raw_contracts_are_indexed_in_full(spark, tmp_path):
    now = dt.datetime(2026, 1, 1)
    raw = [("a", "x", "OBJETO: Obra. VALOR: R$ 2.000.000,00", now, now, "f"), ("a", "x", "ç", now, now, "f"), (None, None, None, None, now, "f")]
    schema = "contract_id string, agency_name string, raw_content string, published_at timestamp, received_at timestamp, source_file string"
    spark.createDataFrame(raw, schema).write.parquet(str(tmp_path / "contracts_raw.parquet"))
    assert tuple(indexing.ingestion_counts(spark, str(tmp_path)).first()) == (3, 1, 1, 2)
    only = indexing.build_index_collection(spark, str(tmp_path)).first()
    assert (only["chunk_id"], only["metadata"]["risk_level"]) == ("a_chunk_0", "HIGH")
