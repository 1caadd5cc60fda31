"""Monthly agency value shares and the search hit profile, on small built rows."""

import datetime as dt

import pytest

from contractlens.operators.reports import agency_value_share_by_month, amount_format_profile
from contractlens.operators.versions import current_contracts

SCHEMA = "contract_id string, agency_name string, raw_content string, published_at timestamp, received_at timestamp"


def _t(day, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


@pytest.fixture(scope="module")
def shares(spark):
    rows = [
        # January: A has two contracts (one re-sent with a newer version), B ties A, null agency.
        ("c1", "A", "VALOR: R$ 100,00", _t(0), _t(0)),
        ("c1", "A", "VALOR: R$ 300,00", _t(1), _t(2)),
        ("c2", "A", "R$ 100,00", _t(3), _t(3)),
        ("c3", "B", "R$ 400,00", _t(4), _t(4)),
        ("c4", None, "R$ 200,00", _t(5), _t(5)),
        # February: only contracts without an amount, so the month totals 0.
        ("c5", "A", "sem valor", _t(40), _t(40)),
        ("c6", "C", None, _t(41), _t(41)),
        # No publication time: left out.
        ("c7", "B", "R$ 999,00", None, _t(6)),
        # No contract id: left out.
        (None, "B", "R$ 999,00", _t(7), _t(7)),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    got = agency_value_share_by_month(current_contracts(raw)).collect()
    return {(r["month"].month, r["agency_name"]): r for r in got}


def test_month_shares_and_ties(shares):
    assert set(shares) == {(1, "A"), (1, "B"), (1, None), (2, "A"), (2, "C")}
    a, b, n = shares[(1, "A")], shares[(1, "B")], shares[(1, None)]
    assert (a["n_contracts"], a["total_value"]) == (2, 400.0)
    assert a["month_total"] == b["month_total"] == n["month_total"] == 1000.0
    assert a["share"] == pytest.approx(0.4) and b["share"] == pytest.approx(0.4) and n["share"] == pytest.approx(0.2)
    assert (a["rank"], b["rank"], n["rank"]) == (1, 1, 3)


def test_zero_month_has_no_share(shares):
    for key in [(2, "A"), (2, "C")]:
        r = shares[key]
        assert r["month_total"] == 0.0 and r["share"] is None and r["rank"] == 1


def test_hit_profile_counts(spark):
    from contractlens.operators.search import hit_profile

    schema = (
        "query_id bigint, rank int, chunk_id string, content string, score double, "
        "metadata struct<contract_id:string, agency_name:string, estimated_value:double, risk_level:string>"
    )
    rows = [
        (1, 1, "a_chunk_0", "x", 0.5, ("a", "A", 10.0, "LOW")),
        (1, 2, "a_chunk_1", "x", 0.7, ("a", "A", 10.0, "LOW")),
        (2, 1, "b_chunk_2", "x", 0.2, ("b", "A", 20.0, "LOW")),
        (2, 2, "c_chunk_3", "x", 0.9, ("c", None, 2e6, "HIGH")),
        (3, 1, "c_chunk_3", "x", 1.1, ("c", None, 2e6, "HIGH")),
    ]
    got = {(r["agency_name"], r["risk_level"]): r for r in hit_profile(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {("A", "LOW"), (None, "HIGH")}
    a, c = got[("A", "LOW")], got[(None, "HIGH")]
    assert (a["n_hits"], a["n_requests"], a["n_contracts"], a["n_first"], a["best_score"]) == (3, 2, 2, 2, 0.2)
    assert (c["n_hits"], c["n_requests"], c["n_contracts"], c["n_first"], c["best_score"]) == (2, 2, 1, 1, 0.9)


def test_us_amounts_are_told_from_brazilian_ones(spark):
    texts = ["R$ 7,250.00", "R$ 7.250,00.", "R$ 1,234,567.89 total", "R$ 10,00, e 5.000", None]
    rows = spark.createDataFrame([(t,) for t in texts], "raw_content string")
    found = {r["form"]: (r["n_rows"], r["n_us_format"]) for r in amount_format_profile(rows).collect()}
    assert found == {"extracted": (4, 2), "null_text": (1, 0)}
