"""Document quality: logistic regression on hashed word n-grams.

Features are the distinct single words and word pairs of a text, hashed to a fixed
number of weights. Words are runs of letters and digits, or runs of symbols, with
their case kept. Words said over and over share features that tell only how often. Training
follows the regularised leader (FTRL-proximal), which keeps weights of uninformative
features at zero; a score is the sparse dot product of a text's features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contractlens.llm import learning, tokens

BUCKETS = 1 << 20
RATE, SMOOTH, SPARSE, SHRINK = 0.3, 1.0, 0.5, 1.0  # the learner's alpha, beta, L1 and L2
PASSES = 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of all rows end to end, and the rows' offsets. The last bucket is every row's."""
    words = tokens.hashed_words(*tokens.text_bytes(texts), tokens.WORDS_AND_SYMBOLS)
    h, n = words.hashes, np.diff(words.rows)
    row = np.repeat(np.arange(len(n)), n)
    same_row = row[1:] == row[:-1]
    pair = tokens.mixed(h[:-1] * np.uint64(31) + h[1:])
    bucket, rows = [h % np.uint64(BUCKETS - 1), pair[same_row] % np.uint64(BUCKETS - 1), np.full(len(n), BUCKETS - 1, np.uint64)], [row, row[1:][same_row], np.arange(len(n))]
    for gap in (1, 2):  # runs of three equal words, side by side or with a symbol between
        again = (h[2 * gap :] == h[gap:-gap]) & (h[gap:-gap] == h[: -2 * gap]) & (row[2 * gap :] == row[: -2 * gap])
        often = np.bincount(row[2 * gap :][again], minlength=len(n))
        for step in range(6):
            these = np.flatnonzero(often >= 2**step)
            rows.append(these)
            bucket.append(np.full(len(these), 10 * gap + step, np.uint64))
    bucket, row = np.concatenate(bucket), np.concatenate(rows)
    once = np.unique(row.astype(np.int64) * BUCKETS + bucket.astype(np.int64))
    return once % BUCKETS, np.searchsorted(once, np.arange(len(n) + 1) * BUCKETS)


def fit(rows: Iterator[tuple[pa.RecordBatch, np.ndarray]]) -> dict[str, np.ndarray]:
    """Weights of all buckets."""
    examples = []
    for batch, new in rows:
        batch = batch.filter(pa.array(new))
        bucket, at = features(batch["text"])
        bucket = bucket.astype(np.int32)
        examples += [(bucket[lo:hi], y) for lo, hi, y in zip(at, at[1:], batch["label"].to_pylist(), strict=False)]
    lead, square = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - SPARSE, 0) / ((SMOOTH + np.sqrt(n)) / RATE + SHRINK)

    for _ in range(PASSES):
        for bucket, label in examples:
            z, n = lead[bucket], square[bucket]
            w = weight(z, n)
            slope = float(learning.sigmoid(w.sum())) - label
            lead[bucket] = z + slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / RATE * w
            square[bucket] = n + slope**2
    return {"weights": weight(lead, square).astype(np.float32)}


def score_quality(documents: DataFrame, labels: DataFrame, sample: int = learning.SAMPLE) -> DataFrame:
    """Score every whole text (doc_id, text) after learning from ``labels`` (doc_id, label).

    Returns (doc_id, score): the probability of label 1. Null and empty texts get
    the score of a text without features. Each row is scored by itself.
    """
    weights = learning.fitted(documents, labels, fit, sample)["weights"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.batches_of(batch, "text"):
                bucket, at = features(part["text"])
                score = np.add.reduceat(weights[bucket].astype(np.float64), at[:-1])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(learning.sigmoid(score))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")
