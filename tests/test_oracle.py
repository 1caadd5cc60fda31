"""Jobs against their DuckDB statements, on the smallest and the odd tables."""

import os

import duckdb
import pytest

from contractlens.compare import diff, duckdb_rows, spark_rows
from contractlens.plans import contracts, feeds, indexing, search
from contractlens.plans.oracle import oracle_queries

MODULES = [contracts, indexing, search, feeds]
SQL = oracle_queries()


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def tiny_duck(tiny):
    return _duck(tiny)


@pytest.fixture(scope="module")
def odd_duck(data_root):
    return _duck(os.path.join(data_root, "odd"))


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, tiny, tiny_duck, name):
    assert diff(spark_rows(_job(name)(spark, tiny)), duckdb_rows(tiny_duck, SQL[name])) == ""


ODD = [n for n in sorted(SQL) if n not in ("clean_order_contracts", "embeddings_self_knn", "similar_chunks_topk")]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, data_root, odd_duck, name):
    folder = os.path.join(data_root, "odd")
    assert diff(spark_rows(_job(name)(spark, folder)), duckdb_rows(odd_duck, SQL[name])) == ""
