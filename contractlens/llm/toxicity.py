"""Toxic passages: maximum-scoring segments over the log-odds of words.

Every word has a weight: the log-odds that a document with it is toxic, against the
base rate. Counts are smoothed by Dirichlet priors in a chain, where the prior of a
stem is its shorter stem and that of a word its longest stem, so an unseen inflection
of an insult still counts. One linear scan then finds all maximal segments of a
text whose weights add up. Scores of the best segment in clean texts follow an
extreme-value distribution that grows with the logarithm of the length; what a
segment scores beyond it becomes the probability that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from contractlens.llm import learning, tokens

STEMS = (3, 4, 5, 6, 8)
PRIOR = 10.0  # how many sightings a prior weighs as much as
LEAST = 3  # sightings without which a word has the weight of its stem
DRIFT = 1.0  # taken off every word, so that neutral text ends a segment
SIGNIFICANT = 4.0  # least -log chance in clean text of a passage that is reported
PASSAGES = "array<struct<start:int,end:int,score:double>>"


def _units(texts: pa.Array) -> tuple[tokens.Words, np.ndarray]:
    """Words, and the hashes of each word's stems, shortest first, then of the word itself."""
    words = tokens.hashed_words(*tokens.text_bytes(texts, lower=True), stems=STEMS)
    return words, np.stack([h + np.uint64(k) for k, h in enumerate([*words.stems, words.hashes])])


class Weights:
    """Weights by the exact hash of a unit."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.uint64(2**64 - 1)), np.append(values[order], np.float32(0))
        self.slots = np.searchsorted(self.keys[:-1], np.arange(1 << 21, dtype=np.uint64) << np.uint64(43)).astype(np.int32)  # the first key of each

    def __call__(self, units: np.ndarray) -> np.ndarray:
        """Weight of each word, that of its longest known unit, less the drift. A word said again at once adds nothing."""
        weight = np.zeros(units.shape[1], np.float32)
        for level in units:
            at = self.slots[level >> np.uint64(43)]
            np.copyto(weight, self.values[at], where=self.keys[at] == level)
            more = np.flatnonzero(self.keys[at] < level)
            while len(more):  # later keys of the same slot
                at[more] += 1
                same = more[self.keys[at[more]] == level[more]]
                weight[same] = self.values[at[same]]
                more = more[self.keys[at[more]] < level[more]]
        weight[1:][units[-1][1:] == units[-1][:-1]] = 0
        return weight - np.float32(DRIFT)


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), none overlapping, in one pass.

    Each positive weight begins a candidate. A candidate joins the last earlier one
    that starts from a lower running total, if its own end is higher still.
    """
    total = np.cumsum(weights, dtype=np.float64)
    found: list[tuple[int, int, float, float]] = []  # start, end, running total before and after
    for i in np.flatnonzero(weights > 0).tolist():
        start, end, low, high = i, i + 1, float(total[i] - weights[i]), float(total[i])
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k -= 1
            elif found[k][3] >= high:
                break
            else:
                start, low = found[k][0], found[k][2]
                del found[k:]
                k -= 1
        found.append((start, end, low, high))
    return [(start, end, high - low) for start, end, low, high in found]


def _best(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Highest segment score of each row."""
    best = np.zeros(len(rows) - 1)
    for i in range(len(best)):
        own = weights[rows[i] : rows[i + 1]]
        if len(own):
            total = np.concatenate([[0], np.cumsum(own, dtype=np.float64)])
            best[i] = (total - np.minimum.accumulate(total)).max()
    return best


def _surprise(score: np.ndarray, words: np.ndarray, place: float, width: float) -> np.ndarray:
    """-log of the chance that a clean text of so many words has a segment of this score."""
    t = np.clip((score - place) / width - np.log(np.maximum(words, 1)), -3, 25)
    return np.where(t > 20, t, -np.log(-np.expm1(-np.exp(-np.minimum(t, 20)))))


def fit(rows: Iterator[tuple[pa.RecordBatch, np.ndarray]]) -> dict[str, np.ndarray]:
    """Weights of words and stems, and the four numbers that turn a segment's score into a probability.

    Every fourth document is kept back to fit those four.
    """
    found, toxic, kept, number, docs = [], [], [], 0, np.zeros(2)
    for batch, new in rows:
        turn = (np.arange(batch.num_rows) + number) % 4 == 0
        number += batch.num_rows
        kept.append(batch.filter(pa.array(turn & new)))
        batch = batch.filter(pa.array(~turn & new))
        label = batch["label"].to_numpy()
        docs += np.bincount(label, minlength=2)[:2]
        words, units = _units(batch["text"])
        row = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(words.rows))
        once = np.unique(tokens.mixed(words.hashes + row), return_index=True)[1]  # a word counts once in a text
        found.append(units[:, once])
        toxic.append(label[row[once].astype(np.int64)])
    base = (docs[1] + 0.5) / (docs.sum() + 1)
    units = np.concatenate([*found, np.zeros((len(STEMS) + 1, 0), np.uint64)], axis=1)
    label = np.concatenate([*toxic, np.zeros(0)])
    rate, keys, values = np.full(len(label), base), [], []
    for level in units:
        key, first, use, seen = np.unique(level, return_index=True, return_inverse=True, return_counts=True)
        smooth = (np.bincount(use, label, len(key)) + PRIOR * rate[first]) / (seen + PRIOR)
        keys.append(key[seen >= LEAST])
        values.append((np.log(smooth / (1 - smooth)) - np.log(base / (1 - base)))[seen >= LEAST])
        rate = smooth[use]
    model = {"keys": np.concatenate(keys), "values": np.concatenate(values).astype(np.float32)}
    weights = Weights(**model)
    scores, sizes, labels = [np.zeros(0)], [np.zeros(0)], [np.zeros(0)]
    for batch in kept:
        words, units = _units(batch["text"])
        scores.append(_best(weights(units), words.rows))
        sizes.append(np.diff(words.rows))
        labels.append(batch["label"].to_numpy())
    return model | {"scale": np.array(_calibrated(*map(np.concatenate, (scores, sizes, labels)), base))}


def _calibrated(score: np.ndarray, words: np.ndarray, label: np.ndarray, base: float) -> tuple[float, float, float, float]:
    """Fit the extreme-value distribution on clean texts, then the probability on all."""
    clean = label == 0
    place, width = 0.0, 1.0
    if clean.any():
        size = np.log(np.maximum(words[clean], 1))
        for _ in range(20):  # the length's part depends on the width
            middle, upper = np.quantile(score[clean] - width * size, [0.5, 0.75])
            width = 0.5 * width + 0.5 * max(0.1, (upper - middle) / 0.8794)  # of the standard distribution
        place = float(middle - 0.3665 * width)
    x = np.stack([_surprise(score, words, place, width), np.ones(len(score))])
    fit = np.array([1.0, np.log(base / (1 - base)) - 1])
    start = fit.copy()
    for _ in range(30):
        p = learning.sigmoid(fit @ x)
        step = np.linalg.solve((x * p * (1 - p)) @ x.T + np.eye(2), x @ (p - label) + fit - start)
        fit = fit - step / max(1.0, np.abs(step).max())
    return place, width, max(0.0, float(fit[0])), float(fit[1])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, sample: int = learning.SAMPLE, carry: tuple[str, ...] = ("doc_id",), learn_from: DataFrame | None = None
) -> DataFrame:
    """Score every whole text (doc_id, text) after learning from ``labels`` (doc_id, label).

    Returns the columns named in ``carry``, then ``score``, the probability of
    label 1, and ``passages``, the significant toxic passages with their places in
    code points. ``learn_from`` has the labelled texts if ``documents`` lacks some. Null and empty
    texts have no passages and the score of a clean text. Each row is scored by
    itself, repeated rows too.
    """
    model = learning.fitted(documents if learn_from is None else learn_from, labels, fit, sample)
    weights = Weights(model["keys"], model["values"])
    place, width, slope, offset = map(float, model["scale"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens.batches_of(batch, "text"):
                data, ends = tokens.text_bytes(part["text"])
                words, units = _units(part["text"])
                weight = weights(units)
                size = np.diff(words.rows)
                surprise = _surprise(_best(weight, words.rows), size, place, width)
                passages: list[list[dict]] = [[] for _ in size]
                for i in np.flatnonzero(surprise >= SIGNIFICANT):
                    lo, hi = words.rows[i], words.rows[i + 1]
                    found = maximal_segments(weight[lo:hi])
                    far = _surprise(np.array([x[2] for x in found]), size[i], place, width)
                    points = np.concatenate([[0], np.cumsum((data[ends[i] : ends[i + 1]] & 0xC0) != 0x80)])
                    passages[i] = [
                        {"start": int(points[words.starts[lo + a] - ends[i]]), "end": int(points[words.ends[lo + b - 1] - ends[i]]), "score": s}
                        for (a, b, s), z in zip(found, far, strict=True)
                        if z >= SIGNIFICANT
                    ]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in carry), pa.array(learning.sigmoid(slope * surprise + offset)), pa.array(passages, kind)], [*carry, "score", "passages"]
                )

    schema = StructType([*documents.select(*carry).schema.fields, *StructType.fromDDL(f"score double, passages {PASSAGES}").fields])
    return documents.select(*dict.fromkeys([*carry, "text"])).mapInArrow(work, schema)
