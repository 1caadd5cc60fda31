"""Keyword search: chunks ranked by the words they share with a question (BM25).

Vector search misses exact terms such as process numbers and company names. Equal
questions are answered once. Questions and chunks meet in blocks of bounded size;
a task scores its block with NumPy and passes on each question's best chunks only,
so neither a frequent word nor a frequent question gathers its rows in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions.hashing import tokens
from contractlens.functions.text import clean_text
from contractlens.operators.search import MAX_K
from contractlens.session import reliable_table, ship_package

# The usual BM25 constants: how fast repeats of a word saturate, and how much length counts.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

CHUNK_BLOCK = 10_000
QUESTION_BLOCK = 10_000


def _scorer(mean_length: float, best: int):
    def score(questions: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk_id", ignore_index=True)  # so that position breaks ties
        n = len(chunks)
        found: list[pd.DataFrame] = []
        if n and len(questions):
            lengths = chunks["words"].map(len).to_numpy()
            vocabulary = pd.Index(pd.unique(np.concatenate(questions["words"].tolist())))
            word = vocabulary.get_indexer(np.concatenate(chunks["words"].tolist()))
            pairs, times = np.unique((word * n + np.repeat(np.arange(n), lengths))[word >= 0], return_counts=True)
            chunk = pairs % n
            relative = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[chunk] / mean_length
            weight = (SATURATION + 1) * times / (times + SATURATION * relative)
            starts = np.searchsorted(pairs, np.arange(len(vocabulary) + 1) * n)
            for question, words, rarity in zip(questions["question"], questions["words"], questions["rarity"]):
                scores = np.zeros(n)
                for w, r in zip(vocabulary.get_indexer(words), rarity):
                    at = slice(starts[w], starts[w + 1])
                    scores[chunk[at]] += r * weight[at]
                hits = np.flatnonzero(scores)
                hits = hits[np.argsort(-np.round(scores[hits], 6), kind="stable")[:best]]
                found.append(pd.DataFrame({"question": question, "chunk_id": chunks["chunk_id"].to_numpy()[hits], "score": scores[hits]}))
        return pd.concat(found) if found else pd.DataFrame({"question": [], "chunk_id": [], "score": []})

    return score


def keyword_hits(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each request's best chunks: query_id, rank, chunk_id, content, score, metadata.

    ``requests`` has query_id, query and k_effective (at most ``MAX_K``). Words are
    runs of ASCII letters and digits in any case, in questions after the cleaning
    that the chunks received. Chunks that share no word with a question are no
    hits. Order: score to 6 decimals, greatest first, then chunk_id.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    texts = chunks.select("chunk_id", tokens("content").alias("words")).where(F.size("words") > 0)
    n_chunks, mean_length = texts.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()

    asked = requests.select("query_id", "k_effective", F.array_sort(F.array_distinct(tokens(clean_text("query")))).alias("words"))
    asked = asked.where(F.size("words") > 0).withColumn("question", F.array_join("words", " "))
    wanted = asked.select("question", "words").distinct().select("question", F.explode("words").alias("word"))
    known = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_chunks) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    questions = (
        wanted.join(known, "word")
        .groupBy("question")
        .agg(F.sort_array(F.collect_list(F.struct("word", rarity.alias("rarity")))).alias("w"))
        .select("question", F.col("w.word").alias("words"), F.col("w.rarity").alias("rarity"))
    )
    questions = reliable_table(spark, questions, "keyword-questions")

    question_blocks = max(1, math.ceil(questions.count() / QUESTION_BLOCK))
    tasks = 2 * spark.sparkContext.defaultParallelism
    chunk_blocks = max(1, math.ceil(n_chunks / CHUNK_BLOCK), min(tasks, n_chunks // 64))

    def block(column: str, blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = questions.withColumn("qb", block("question", question_blocks)).withColumn("cb", every(chunk_blocks))
    right = texts.withColumn("cb", block("chunk_id", chunk_blocks)).withColumn("qb", every(question_blocks))
    scored = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInPandas(
        _scorer(mean_length, MAX_K), "question string, chunk_id string, score double"
    )
    order = Window.partitionBy("question").orderBy(F.round("score", 6).desc(), "chunk_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MAX_K)
    hits = asked.drop("words").join(ranked, "question").where(F.col("rank") <= F.col("k_effective"))
    return hits.join(chunks.select("chunk_id", "content", "metadata"), "chunk_id").select(
        "query_id", "rank", "chunk_id", "content", "score", "metadata"
    )
