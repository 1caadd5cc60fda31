"""Fitting small text models on a bounded sample of labelled documents."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm import tokens

#: Most labelled documents that a model is fitted on; one task reads them.
SAMPLE = 8_000


def fitted(documents: DataFrame, labels: DataFrame, fit: Callable[[Iterator[tuple[pa.RecordBatch, np.ndarray]]], dict[str, np.ndarray]], sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Fit a model, a few named arrays, on labelled documents.

    ``labels`` has (doc_id, label), label 0 or 1; rows with a null count as
    unlabelled. At most ``sample`` labelled documents are used, chosen and ordered
    by a hash of doc_id. ``fit`` gets batches (text, label) and, for each row,
    whether it is new: near copies of an earlier document are not, so that a page
    copied a thousand times teaches once.
    """
    chosen = labels.select("doc_id", F.col("label").cast("int")).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.savez(model := io.BytesIO(), **fit(_new_rows(batches)))
        yield pa.RecordBatch.from_arrays([pa.array([model.getvalue()], pa.binary())], ["model"])

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = ordered.select("text", "label").mapInArrow(work, "model binary").first()
    # Without any labelled row Spark may run no task at all.
    return dict(np.load(io.BytesIO(found["model"]))) if found else fit(iter(()))


def _new_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    seen: set[int] = set()
    for batch in batches:
        for part in tokens.batches_of(batch, "text"):
            sets, rows = tokens.shingles(tokens.hashed_words(*tokens.text_bytes(part["text"], lower=True)), 5)
            new = np.ones(part.num_rows, bool)
            for i, (lo, hi) in enumerate(zip(rows, rows[1:], strict=False)):
                if hi > lo:  # copies mostly share their smallest shingle
                    new[i] = int(sets[lo]) not in seen
                    seen.add(int(sets[lo]))
            yield part, new


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
