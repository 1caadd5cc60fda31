"""Name folding jobs against a plain Python version."""

import unicodedata
from collections import Counter, defaultdict

from contractlens.plans import contracts


def fold(s, upper=True):
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if unicodedata.category(c) != "Mn")
    return " ".join((s.upper() if upper else s.lower()).split())


def test_agency_name_variants(spark, small):
    names = [r[0] for r in spark.read.parquet(f"{small}/contracts_raw.parquet").select("agency_name").collect() if r[0] is not None]
    groups = defaultdict(Counter)
    for n in names:
        groups[fold(n)][n] += 1
    got = {r["name_key"]: r for r in contracts.agency_name_variants(spark, small).collect()}
    assert set(got) == set(groups)
    for key, counts in groups.items():
        r = got[key]
        assert r["n_rows"] == sum(counts.values()) and r["n_variants"] == len(counts)
        assert r["variants"] == sorted(counts)
        assert r["canonical"] == min(counts, key=lambda v: (-counts[v], v))


def test_top_search_queries(spark, small):
    qs = [r[0] for r in spark.read.parquet(f"{small}/search_log.parquet").select("query").collect() if r[0] is not None]
    per_key = defaultdict(list)
    for q in qs:
        if fold(q, upper=False):
            per_key[fold(q, upper=False)].append(q)
    want = sorted(per_key, key=lambda k: (-len(per_key[k]), k))[:20]
    got = contracts.top_search_queries(spark, small).orderBy("rank").collect()
    assert [r["query_key"] for r in got] == want
    assert [r["n_requests"] for r in got] == [len(per_key[k]) for k in want]
    assert [r["n_spellings"] for r in got] == [len(set(per_key[k])) for k in want]


def test_normalized_summary_merges_spellings(spark):
    from contractlens.operators.reports import agency_summary_normalized

    # Made-up agencies: three spellings of one name and one other agency.
    rows = [("Prefeitura de São José", 10.0, "LOW"), (" prefeitura de sao  jose", 2000000.0, "HIGH"),
            ("PREFEITURA DE SÃO JOSÉ", 5.0, "LOW"), ("Câmara", 1.0, "LOW")]
    cur = spark.createDataFrame(rows, "agency_name string, estimated_value double, risk_level string")
    got = {r["name_key"]: r for r in agency_summary_normalized(cur).collect()}
    assert got["PREFEITURA DE SAO JOSE"]["n_contracts"] == 3
    assert got["PREFEITURA DE SAO JOSE"]["n_high"] == 1
    assert abs(got["PREFEITURA DE SAO JOSE"]["high_share"] - 1 / 3) < 1e-12
