"""Benchmark passages inside documents, by the q-gram lemma and furthest-reaching alignment.

A stretch of text that holds a passage with few edits shares many of its character
q-grams, all on nearby diagonals. Shared q-grams are counted in overlapping diagonal
bands. Where there are as many as the edit budget implies, each exact match is grown to
both sides as far as every number of edits allows, and the best passage is kept.

Texts are compared as lower-case letters and digits with one space between words, so
changed case, punctuation or spacing costs no edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm import tokens
from contractlens.llm.groups import stored

GRAM = 12
LEAST = 64  # bytes of a passage that make a leak; shorter items must be there whole
SHORTEST = 24  # shorter items are too common to tell
RATE = 0.05  # edits for each byte
WORTH = 4  # bytes that an edit must add to a passage that is long enough without it
PAIRS = 1 << 21  # equal q-grams that are looked at together
BLOCK = 2_000_000  # benchmark characters that are searched for at once
LEAKS = "doc_id long, item_id long, start int, end int, edits int, item_share double"


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable bytes of all rows, the rows' offsets, and each byte's place in the original bytes."""
    data, offsets = tokens.text_bytes(texts, lower=True)
    word = tokens.WORDS[data] == 1
    keep = word.copy()
    keep[1:] |= word[:-1]  # the first byte after a word stands for all up to the next
    keep[offsets[:-1][np.diff(offsets) > 0]] &= word[offsets[:-1][np.diff(offsets) > 0]]
    place = np.flatnonzero(keep)
    return np.where(word[place], data[place], 32).astype(np.uint8), np.searchsorted(place, offsets), place


def grams(plain: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that starts at each byte but the last few."""
    x = plain.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return tokens.mixed(x[: 8 - GRAM] * np.uint64(31) + x[GRAM - 8 :]) if len(x) > GRAM - 8 else np.zeros(0, np.uint64)


def edits(a: bytes, b: bytes, most: int) -> int:
    """Edit distance of two strings inside the band of ``most`` diagonals; over ``most``: most + 1."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > most:
        return most + 1
    far = most + 1
    row = {j: j for j in range(min(len(b), most) + 1)}
    for i, x in enumerate(a, 1):
        new: dict[int, int] = {}
        for j in range(max(0, i - most), min(len(b), i + most) + 1):
            best = min(row.get(j, far), new.get(j - 1, far)) + 1
            if j:
                best = min(best, row.get(j - 1, far) + (x != b[j - 1]))
            new[j] = best
        row = new
        if min(row.values()) > most:
            return far
    return min(row.get(len(b), far), far)


def reach(a: bytes, b: bytes, more: int) -> np.ndarray:
    """For 0, 1, ... edits: how far a start of ``a`` can match a start of ``b``, as bytes of both.

    Ends where even ``more`` bytes without edits would not make up for the edits.
    """
    far, found = {0: 0}, []  # by diagonal, the place in a
    for wrong in range(len(a) + 1):
        if wrong:
            far = {k: max(far.get(k, -1) + 1, far.get(k - 1, 0), far.get(k + 1, -1) + 1) for k in range(-wrong, wrong + 1)}
        for k, i in far.items():
            i = min(i, len(a), len(b) - k)
            while a[i : i + 16] == b[i + k : i + k + 16] and i + 16 <= len(a) and i + k + 16 <= len(b):
                i += 16
            while i < len(a) and i + k < len(b) and a[i] == b[i + k]:
                i += 1
            far[k] = i
        k = max(far, key=lambda k: (far[k], -abs(k)))
        if wrong > np.ceil(RATE * (more + far[k])):
            break
        found.append((far[k], far[k] + k))
        if far[k] == len(a):
            break
    return np.array(found)


class Passages:
    """The q-grams of benchmark items, to look documents up in."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.plain, self.rows, _ = plain_bytes(pa.array(texts, pa.large_string()))
        self.ids = np.array(ids, np.int64)
        gram = grams(self.plain)
        at = np.arange(len(gram))
        at = at[at + GRAM <= self.rows[np.searchsorted(self.rows, at, side="right")]]  # not across two items
        self.at = at[np.argsort(gram[at], kind="stable")]
        self.item = np.searchsorted(self.rows, self.at, side="right") - 1
        self.keys, self.first, self.count = np.unique(gram[self.at], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 24, bool)
        self.known[self.keys >> np.uint64(40)] = True

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int, float]]:
        """(row, item, start, end, edits, share of the item) of every leak; start and end in code points."""
        plain, rows, place = plain_bytes(texts)
        gram = grams(plain)
        at = np.flatnonzero(self.known[gram >> np.uint64(40)])
        if not len(self.keys) or not len(at):
            return []
        key = np.minimum(np.searchsorted(self.keys, gram[at]), len(self.keys) - 1)
        same = self.keys[key] == gram[at]
        at, key = at[same], key[same]
        found: dict[tuple[int, int], tuple] = {}
        lo, ends = 0, np.cumsum(self.count[key])
        while True:
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + PAIRS, side="right")))
            self._search(plain, rows, at[lo:hi], key[lo:hi], found)
            if hi >= len(at):
                break
            # Repetitive text has more equal q-grams than memory holds. Portions overlap by more than a passage needs.
            lo = max(lo + 1, int(np.searchsorted(at, at[hi - 1] - 2 * LEAST)))
            at, key = self._open(rows, at[lo:], key[lo:], found)
            lo, ends = 0, np.cumsum(self.count[key])
            if not len(at):
                break
        if not found:
            return []
        data, ends = tokens.text_bytes(texts)
        points = np.cumsum((data & 0xC0) != 0x80)
        return [
            (r, int(self.ids[i]), *(int(points[place[x]] - points[ends[r]]) for x in (lo, hi - 1)), wrong, share) for (r, i), (lo, hi, wrong, share) in sorted(found.items())
        ]

    def _open(self, rows: np.ndarray, at: np.ndarray, key: np.ndarray, found: dict[tuple[int, int], tuple]) -> tuple[np.ndarray, np.ndarray]:
        """What is left to look at, without the next row's q-grams that occur only in items found whole in it."""
        row = int(np.searchsorted(rows, at[0], side="right")) - 1
        whole = np.zeros(len(self.ids), bool)
        whole[[i for (r, i), leak in found.items() if r == row and leak[3] == 1]] = True
        keep = (at >= rows[row + 1]) | ~np.logical_and.reduceat(whole[self.item], self.first)[key]
        return at[keep], key[keep]

    def _search(self, plain: np.ndarray, rows: np.ndarray, at: np.ndarray, key: np.ndarray, found: dict[tuple[int, int], tuple]) -> None:
        """Add to ``found``, for each row and item, the best passage around the q-grams at these places."""
        n = self.count[key]
        there = self.at[np.repeat(self.first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        row, item = np.searchsorted(rows, at, side="right") - 1, np.searchsorted(self.rows, there, side="right") - 1
        size = np.diff(self.rows)[item]
        budget = np.ceil(RATE * np.minimum(size, LEAST)).astype(np.int64)
        width = 32
        for shift in (0, width // 2):  # every edit path lies inside some band
            band = (at - there + len(self.plain) + shift) // width
            order = np.lexsort((at, band, item, row))
            a, t, r, i, b = (x[order] for x in (at, there, row, item, band))
            new = np.ones(len(a), bool)
            new[1:] = (r[1:] != r[:-1]) | (i[1:] != i[:-1]) | (b[1:] != b[:-1]) | (a[1:] - a[:-1] > LEAST)
            start = np.flatnonzero(new)
            end = np.append(start[1:], len(a))
            need = np.maximum(1, np.minimum(size[order][start], LEAST) - GRAM + 1 - GRAM * budget[order][start])
            for lo, hi in zip(start[end - start >= need], end[end - start >= need], strict=True):
                pair = int(r[lo]), int(i[lo])
                if leak := self._grown(plain, rows[r[lo] : r[lo] + 2], a[lo:hi], t[lo:hi], pair[1], found.get(pair)):
                    found[pair] = leak

    def _grown(self, plain: np.ndarray, row: np.ndarray, at: np.ndarray, there: np.ndarray, item: int, best: tuple | None) -> tuple[int, int, int, float] | None:
        """The longest passage around any exact match of some shared q-grams, or ``best`` if none is longer."""
        if best and best[3] == 1:
            return best
        first, last = int(self.rows[item]), int(self.rows[item + 1])
        size = last - first - int(last > first and self.plain[last - 1] == 32)  # closing punctuation may be missing
        if size < SHORTEST:
            return best
        low, high = max(first, int(there.min()) - LEAST), min(last, int(there.max()) + GRAM + LEAST)
        most = int(np.ceil(RATE * (high - low)))
        order = np.lexsort((there, at - there))
        at, there = at[order], there[order]
        start = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(there) != 1)))
        end = np.append(start[1:], len(at)) - 1
        for k in np.argsort(start - end, kind="stable"):  # longest first
            a, b, lo, hi = int(at[start[k]]), int(at[end[k]]) + GRAM, int(there[start[k]]), min(last, int(there[end[k]]) + GRAM)
            if best and best[0] <= a and b <= best[1]:
                continue
            b = a + hi - lo
            left = reach(self.plain[low:lo].tobytes()[::-1], plain[max(int(row[0]), a - (lo - low) - most) : a].tobytes()[::-1], high - lo)
            right = reach(self.plain[hi:high].tobytes(), plain[b : min(int(row[1]), b + high - hi + most)].tobytes(), hi - lo + int(left[-1, 0]))
            length = hi - lo + left[:, :1] + right[:, 0]
            wrong = np.arange(len(left))[:, None] + np.arange(len(right))
            fits = (length >= min(LEAST, size)) & (wrong <= np.ceil(RATE * length))
            if not fits.any():
                continue
            x, y = np.unravel_index(np.where(fits, length - WORTH * wrong, -len(self.plain) * WORTH).argmax(), fits.shape)
            share = min(1.0, int(length[x, y]) / size)
            if not best or share > best[3]:
                a, b, lo, hi = a - int(left[x, 1]), b + int(right[y, 1]), lo - int(left[x, 0]), hi + int(right[y, 0])
                best = a, b, edits(self.plain[lo:hi].tobytes(), plain[a:b].tobytes(), int(wrong[x, y])), share
            if share == 1:
                break
        return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find passages of benchmark items (item_id, text) in whole documents (doc_id, text).

    Returns one row for each document and item: where the passage lies in the
    document (code points), its edits and its share of the item. A passage is at
    least 64 comparable bytes long, or a whole shorter item of at least 24, with at
    most one edit in 20 bytes. Null and empty texts have none; repeated rows give
    repeated results. Items are searched for in blocks of bounded size, one pass
    over the documents for each, so the benchmark may have any size.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK) + 1
    if blocks > 1:
        items = stored(items, "benchmark")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()  # about BLOCK characters
        found.append(_searched(documents, [x["item_id"] for x in rows], [x["text"] for x in rows]))
    return reduce(DataFrame.unionByName, found)


def _searched(documents: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(ids, texts)
        names = [x.split()[0] for x in LEAKS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
        for batch in batches:
            for part in tokens.batches_of(batch, "text", 1 << 20):
                docs = part["doc_id"].to_pylist()
                leaks = [(docs[r], i, a, b + 1, *rest) for r, i, a, b, *rest in passages.find(part["text"])]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in leaks], kind) for k, kind in enumerate(kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(work, LEAKS)
