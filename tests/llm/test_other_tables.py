"""Vectors and urls, against brute force."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from contractlens.llm import lattice, packing, queries, tokens, url_rules
from contractlens.llm.groups import stored


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.1, np.repeat(base[:1], 20, axis=0), base[5:6] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    n = len(rows)
    nan = float("nan")
    odd = [None, [], [0.0] * 16, [nan] * 16, [None] * 16, [float("inf")] * 16, near[0][:8].tolist()]
    rows += [(n + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in lattice.near_vectors(spark.createDataFrame(rows + rows[:2], "vec_id long, embedding array<double>")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    assert [found[i]["n_links"] for i in range(n)] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i]["component_id"] == found[int(j)]["component_id"] for i in range(n) for j in np.flatnonzero(links[i]))
    assert all(found[n + i]["n_links"] == 0 and found[n + i]["kept"] for i in range(len(odd)))
    assert lattice.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_urls_get_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x/", "block"), ("org", "/fr/", "allow"), ("a.net", "/", "allow"), (None, "/", "block")]
    urls = [None, "", "a.net/en/", "http://A.NET/en/1", "http://b.a.net/en/x/?q", "http://ba.net/en/", "x://net", "x://net/", "http://a.org/fr", "http://a.org/fr/#x", "http://a.net-b/x", "http://a.org://net/", "http:///en/"]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        fit = [h + p for h, p, _ in rules if h and (row["host"] == h or row["host"].endswith("." + h)) and row["path"].startswith(p)]
        assert row["rule"] == max(fit, key=len, default=None)
    by_id = {r["page_id"]: (r["host"], r["path"], r["verdict"]) for r in found}
    assert by_id[3] == ("a.net", "/en/1", "allow") and by_id[4] == ("b.a.net", "/en/x/", "block") and by_id[0] == by_id[2] == ("", "", "allow")


def test_pipeline_stages_keep_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns and before / 2 < kept.count() <= before
        assert stage(spark, docs.limit(0), tiny).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, tiny):
    names = ["score", "passages", "base", "spans", "kept", "rest", "links", "row", "id", "class", "ids", "length"]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns
        assert all(r[name] == f"{name}{r['doc_id']}" for r in kept.collect() for name in names)
    assert not corpus_pipeline.STAGES[-1][1](spark, docs, tiny).isEmpty()


def test_pipeline_packs_what_its_stages_keep(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tiny), "kept")
    encode = tokens.subword_encoder(queries.vocabulary())
    expected = {r["doc_id"]: [*tokens.subword_ids(encode, r["text"] or "").tolist(), packing.END] for r in docs.collect()}
    found: dict[int, list] = {}
    for piece in sorted(corpus_pipeline.run(spark, tiny).collect(), key=lambda p: (p["doc_id"], p["start"])):
        found.setdefault(piece["doc_id"], []).extend(np.frombuffer(piece["ids"], "<u4").tolist())
    assert found == expected
