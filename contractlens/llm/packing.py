"""Packing documents into token sequences of a fixed size, in their order.

The tokens of a partition's documents form one stream. Dynamic programming chooses
where to cut it into windows: at ends of documents for free, at ends of sentences
for a small price, and inside a very long sentence for a larger one. The price of a
window is its padding. The best cut before each place is the minimum of a sliding
window, kept in a monotone queue, so the work is linear in the number of places.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from contractlens.llm import tokens

END = 1  # the id that closes every document
SENTENCE, INSIDE = 2, 64  # prices of cuts, in tokens of padding
SEQUENCE = 8  # price of one more sequence
SPACING = 12  # least tokens between two places to cut in a document
CHUNK = 1 << 20  # tokens that are planned at once
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_places(closes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and their prices.

    ``closes`` marks tokens that close a sentence; ``ends`` are the ends of documents.
    """
    after = np.flatnonzero(closes) + 1
    if len(after):  # the first sentence end in each stretch will do
        after = after[np.append(True, after[1:] // SPACING != after[:-1] // SPACING)]
    price = np.full(len(closes) + 1, INSIDE, np.int64)
    price[after] = SENTENCE
    price[ends] = 0
    places = np.unique(np.concatenate([after, ends]))
    gap = np.diff(places, prepend=0)
    wide = np.flatnonzero(gap > size // 4)
    if len(wide):
        more = [np.arange(places[i] - gap[i] + size // 4, places[i], size // 4) for i in wide]
        places = np.unique(np.concatenate([places, *more]))
    return places, price[places]


def cut(places: np.ndarray, prices: np.ndarray, size: int) -> list[int]:
    """The cheapest cuts of a stream that ends at the last place, into windows of at most ``size``.

    A window is padded to ``size``; one of exactly half or a quarter of it is not.
    """
    at, price = [0, *places.tolist()], [0, *prices.tolist()]
    where = np.array(at)
    exact: dict[int, list[int]] = {}
    for part in (size // 2, size // 4):
        before = np.searchsorted(where, where - part)
        for j in np.flatnonzero((where >= part) & (where[before] == where - part)).tolist():
            exact.setdefault(j, []).append(int(before[j]))
    cost, come = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, index), rising
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > size:
            queue.popleft()
        best, i = queue[0]
        best += size - here
        if j in exact:
            for k in exact[j]:
                if cost[k] < best:
                    best, i = cost[k], k
        cost[j] = best = best + price[j] + SEQUENCE
        come[j] = i
        best += here
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = come[j]
    return cuts[::-1]


@dataclass
class Stream:
    """Tokens that wait to be packed. Per document: id, tokens already packed, tokens in all, and its end here."""

    ids: np.ndarray
    docs: np.ndarray
    done: np.ndarray
    total: np.ndarray
    ends: np.ndarray


def _packed(stream: Stream, closing: np.ndarray, size: int, last: bool) -> tuple[list[tuple[int, int, int]], np.ndarray, Stream]:
    """Pieces (document, start, end in the stream), their windows' starts, and what is left for later."""
    cuts = np.array([0, *cut(*cut_places(closing[stream.ids], stream.ends, size), size)])
    if not last:
        cuts = cuts[: max(1, len(cuts) - 3)]  # the last windows may still change
    edges = np.unique(np.concatenate([cuts, stream.ends[stream.ends < cuts[-1]]]))
    doc = np.searchsorted(stream.ends, edges[:-1], side="right")
    pieces = list(zip(doc.tolist(), edges[:-1].tolist(), edges[1:].tolist(), strict=True))
    rest = np.searchsorted(stream.ends, cuts[-1], side="right")
    done = stream.done[rest:].copy()
    if len(done):
        done[0] += cuts[-1] - max(0, stream.ends[rest - 1] if rest else 0)
    return pieces, cuts, Stream(stream.ids[cuts[-1] :], stream.docs[rest:], done, stream.total[rest:], stream.ends[rest:] - cuts[-1])


def pack(documents: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``size`` tokens.

    Returns the pieces: ``ids`` (little-endian unsigned 32-bit), the piece's
    ``start`` in its document, the document's length ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there. Every id lies in exactly one piece; a
    document ends with the id 1, and a null or empty text has only that. Repeated
    rows are packed each. Sequences never span partitions, so a lost task is
    repeated alone. ``vocabulary`` is the path of a .tiktoken rank file.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.subword_encoder(vocabulary)
        closing = tokens.sentence_closers(vocabulary)
        sequence = TaskContext.get().partitionId() << 32
        none = np.zeros(0, np.int64)
        stream = Stream(np.zeros(0, np.uint32), none, none, none, none)

        def packed(new: list[np.ndarray], docs: list[int | None], last: bool) -> pa.RecordBatch:
            nonlocal stream, sequence
            total = np.fromiter(map(len, new), np.int64, len(new))
            stream = Stream(
                np.concatenate([stream.ids, *new]),
                np.concatenate([stream.docs, np.array(docs, object)]),
                np.concatenate([stream.done, np.zeros(len(new), np.int64)]),
                np.concatenate([stream.total, total]),
                np.concatenate([stream.ends, len(stream.ids) + np.cumsum(total)]),
            )
            before = stream
            pieces, cuts, stream = _packed(before, closing, size, last)
            doc, start, end = np.array(pieces, np.int64).reshape(-1, 3).T
            window = np.searchsorted(cuts, start, side="right") - 1
            begin = np.concatenate([[0], before.ends])[doc]
            columns = [
                pa.array(before.docs[doc].tolist(), pa.int64()),
                pa.array(start - begin + before.done[doc]),
                pa.array([before.ids[a:b].tobytes() for _, a, b in pieces], pa.binary()),
                pa.array(before.total[doc]),
                pa.array(sequence + window),
                pa.array(start - cuts[window]),
            ]
            sequence += len(cuts) - 1
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        new, docs, waiting = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                new.append(np.append(tokens.subword_ids(encode, text.as_py() or ""), np.uint32(END)))
                docs.append(doc)
                waiting += len(new[-1])
                if waiting >= CHUNK:
                    yield packed(new, docs, last=False)
                    new, docs, waiting = [], [], 0
        if new or len(stream.ids):
            yield packed(new, docs, last=True)

    return documents.select("doc_id", "text").mapInArrow(work, PIECES)
