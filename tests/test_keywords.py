"""Keyword search against a plain computation of the same scores."""

import math
import re
from collections import Counter

import pytest

from contractlens.operators import keywords, search

CHUNK = "chunk_id string, content string, metadata struct<contract_id:string>"


def _plain(questions, chunks):
    docs = {c: re.findall("[a-z0-9]+", (text or "").lower()) for c, text in chunks}
    docs = {c: words for c, words in docs.items() if words}
    mean = sum(map(len, docs.values())) / len(docs)
    holds = Counter(w for words in docs.values() for w in set(words))
    hits = set()
    for q, text, k in questions:
        scores = {}
        for c, words in docs.items():
            shared = set(re.findall("[a-z0-9]+", text.lower())) & set(words)
            scores[c] = sum(
                math.log(1 + (len(docs) - holds[w] + 0.5) / (holds[w] + 0.5)) * 2.2 * words.count(w)
                / (words.count(w) + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w in shared
            )
        best = sorted((-round(s, 6), c) for c, s in scores.items() if s > 0)[:k]
        hits |= {(q, rank, c, -s) for rank, (s, c) in enumerate(best, 1)}
    return hits


@pytest.mark.parametrize("block", [10_000, 7])
def test_hits_equal_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(keywords, "CHUNK_BLOCK", block)
    monkeypatch.setattr(keywords, "QUESTION_BLOCK", 2)
    texts = ["Merenda escolar", "merenda merenda creche", "obra 64597/2026", "obra", "", None, "...", "a b c d e f merenda"]
    chunks = [(f"c{i:02}", texts[i % len(texts)]) for i in range(40)]
    questions = [(1, "MERENDA creche?", 10), (2, "merenda creche", 3), (3, "processo 64597/2026", 10), (4, "nada", 5), (5, "", 5), (6, "obra obra", 2)]
    log = spark.createDataFrame([*questions, (7, None, 1), (8, "obra", 11)], "query_id long, query string, k int")
    table = spark.createDataFrame([(c, t, (c,)) for c, t in chunks], CHUNK)
    got = keywords.keyword_hits(search.answerable(log), table).collect()
    assert {(r["query_id"], r["rank"], r["chunk_id"], round(r["score"], 6)) for r in got} == _plain(questions, chunks)
    assert all(r["metadata"]["contract_id"] == r["chunk_id"] and r["content"] == dict(chunks)[r["chunk_id"]] for r in got)


def test_no_chunks_no_hits(spark):
    log = spark.createDataFrame([(1, "obra", 1)], "query_id long, query string, k int")
    assert keywords.keyword_hits(search.answerable(log), spark.createDataFrame([], CHUNK)).count() == 0
