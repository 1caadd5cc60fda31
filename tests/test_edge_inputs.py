"""Results on input that is rare in practice: odd vectors, other time zones, old files."""

import datetime as dt
import os

import numpy as np
import pytest

from contractlens.operators import reports, search, versions
from contractlens.operators.knn import knn_join
from contractlens.sources import jsonlines

UTC = dt.timezone.utc
RAW = "contract_id string, agency_name string, raw_content string, published_at timestamp, received_at timestamp, source_file string"


def _hits(spark, chunks, k, **more):
    requests = spark.createDataFrame([(1, [1.0, 0.0])], "q long, v array<double>")
    items = spark.createDataFrame(chunks, "c string, g string, w array<double>")
    found = knn_join(requests, items, req_id="q", req_vec="v", item_id="c", item_vec="w", k=k, **more)
    return [r["c"] for r in found.orderBy("rank").collect()]


def test_nan_vector_ranks_last_and_hides_none(spark):
    nan = float("nan")
    chunks = [("a", "x", [1.0, 0.1]), ("b", "x", [nan, 0.0]), ("c", "y", [0.0, 1.0])]
    assert _hits(spark, chunks, 3) == ["a", "c", "b"]
    assert _hits(spark, chunks, 1) == ["a"]
    assert _hits(spark, chunks, 2, group_col="g") == ["a", "c"]


def test_any_k_is_answered_in_full(spark):
    chunks = [(f"{i:02}", "x", [1.0, i / 10]) for i in range(25)]
    assert _hits(spark, chunks, 20) == [f"{i:02}" for i in range(20)]


def test_empty_collection_answers_with_no_hits(spark, small):
    log = spark.read.parquet(os.path.join(small, "search_log.parquet")).limit(20)
    chunks = search.searchable_chunks(spark.read.parquet(os.path.join(small, "chunk_vectors.parquet")).limit(0))
    requests = search.valid_requests(log)
    answers = search.nest_responses(requests, search.ranked_hits(requests, chunks)).collect()
    assert answers and all(r["results"] == [] for r in answers)


def test_rows_a_microsecond_apart_are_distinct(spark):
    time = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    rows = [("c", "a", "t", time, time + dt.timedelta(microseconds=i), "f") for i in (0, 0, 1)]
    report = versions.duplicate_contract_report(spark.createDataFrame(rows, RAW)).first()
    assert (report["n_rows"], report["n_distinct_rows"], report["n_exact_repeats"]) == (3, 2, 1)


def test_days_are_utc_in_any_session_time_zone(spark):
    time = dt.datetime(2026, 3, 1, 0, 30, tzinfo=UTC)
    raw = spark.createDataFrame([("c", "a", "R$ 10,00", time, time, "f")], RAW)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            current = versions.current_contracts(raw)
            assert reports.daily_contract_counts(current).first()["day"] == dt.date(2026, 3, 1)
            assert reports.monthly_value_by_tier(current).first()["month"] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_deeply_nested_line_is_malformed(spark):
    lines = spark.createDataFrame([("[" * 200_000,), ('{"contract_id": "c"}',)], "line string")
    assert sorted(r["shape"]["is_object"] for r in jsonlines.classify_lines(lines).select("shape").collect()) == [False, True]
