"""Approximate aggregates checked against exact answers within their promised error."""

import pytest
from pyspark.sql import functions as F

from contractlens.plans import contracts


@pytest.fixture(scope="module")
def processed(spark, small):
    return contracts.processed_contracts(spark, small).where(F.col("agency_name").isNotNull()).cache()


def test_quantiles_within_rank_band(spark, small, processed):
    approx = {r["agency_name"]: r for r in contracts.approx_value_quantiles(spark, small).collect()}
    exact = processed.groupBy("agency_name").agg(F.sort_array(F.collect_list("estimated_value")).alias("v")).collect()
    for r in exact:
        vals, a = r["v"], approx[r["agency_name"]]
        n = len(vals)
        assert a["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == a[col]]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, small):
    raw = spark.read.parquet(f"{small}/contracts_raw.parquet").where(F.col("agency_name").isNotNull())
    n = raw.count()
    exact = {r["agency_name"]: r["count"] for r in raw.groupBy("agency_name").count().collect()}
    got = {r["agency_name"]: r["est_count"] for r in contracts.approx_agency_heavy_hitters(spark, small).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n


def test_distinct_within_tolerance(spark, small):
    raw = spark.read.parquet(f"{small}/contracts_raw.parquet").where("agency_name IS NOT NULL AND contract_id IS NOT NULL")
    exact = {r[0]: r[1] for r in raw.groupBy("agency_name").agg(F.count_distinct("contract_id")).collect()}
    got = {r[0]: r[1] for r in contracts.approx_distinct_contracts_per_agency(spark, small).collect()}
    assert set(got) == set(exact)
    for name, e in exact.items():
        assert abs(got[name] - e) <= max(0.05 * e, 2)
