"""Physical plan shapes the jobs rely on at scale."""

import re

from contractlens.operators import knn
from contractlens.plans import contracts, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_agency_limits_before_the_shuffle(spark, tiny):
    plan = _plan(contracts.top_contracts_per_agency(spark, tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_combine_map_side(spark, tiny):
    plan = _plan(contracts.agency_risk_summary(spark, tiny))
    assert "partial_count" in plan and "partial_sum" in plan


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(contracts.late_contract_arrivals(spark, tiny))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "raw_content" not in scan and "source_file" not in scan


def test_large_batches_are_searched_in_blocks(spark, tiny, monkeypatch):
    monkeypatch.setattr(knn, "MOST_SENT_VALUES", 0)
    plan = _plan(search.knn_search_batch(spark, tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "FlatMapCoGroupsInPandas" in plan and "WindowGroupLimit" in plan


def _shuffled_columns(df) -> list[str]:
    """What each shuffle of a plan carries."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_few_requests_shuffle_no_chunk(spark, tiny):
    chunks = spark.read.parquet(f"{tiny}/chunk_vectors.parquet")
    one = search.search_one_query(chunks, [1.0] + [0.0] * 63, 3)
    for hits in (one, search.knn_search_batch(spark, tiny)):
        shuffled = _shuffled_columns(hits)
        assert shuffled and all("score" in columns for columns in shuffled)
        assert not any(re.search("embedding|content|metadata", columns) for columns in shuffled)
        assert "SortMergeJoin" not in _plan(hits) and "WindowGroupLimit" in _plan(hits)
