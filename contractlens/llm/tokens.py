"""Fast text units for corpus jobs: hashed words, shingles and subword token ids.

Everything here works on whole Arrow columns inside a task. Texts are never cut
short; long columns are handled in windows so that working memory stays small.
A null text counts as an empty one.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; working arrays take about 50 bytes for each.
WINDOW = 1 << 19

_ASCII_WORD = [i for i in range(128) if chr(i).isalnum()]


def word_classes(symbols: bool) -> np.ndarray:
    """Class of each byte: 0 parts words, 1 belongs to words, 2 to runs of symbols.

    All bytes of non-ASCII characters count as word bytes.
    """
    classes = np.full(256, 2 if symbols else 0, np.uint8)
    classes[:33] = 0
    classes[127] = 0
    classes[_ASCII_WORD] = 1
    classes[128:] = 1
    return classes


WORDS = word_classes(symbols=False)
WORDS_AND_SYMBOLS = word_classes(symbols=True)

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of the hash's step and of its inverse, modulo 2**64."""
    out = []
    for base in (_STEP, _BACK):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and the n + 1 offsets of its rows.

    ``lower`` keeps every text's length in bytes: one whose length would change has only its ASCII letters lowered.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        low = pc.utf8_lower(column)
        column = pc.if_else(pc.equal(pc.binary_length(low), pc.binary_length(column)), low, pc.ascii_lower(column))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a column: hash, start and end byte of each, and the rows' n + 1 offsets into them.

    ``stems`` holds, for each asked length, the hash of the word's first so many bytes.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    stems: list[np.ndarray]


def hashed_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS, stems: tuple[int, ...] = ()) -> Words:
    """Split bytes into runs of one class and hash each run by its content alone."""
    found: list[list[np.ndarray]] = []
    lo, total = 0, len(data)
    while lo < total:
        hi = min(lo + WINDOW, total)
        while hi < total:  # end the window at a gap between words
            gaps = np.flatnonzero(classes[data[lo:hi]] == 0)
            if len(gaps):
                hi = lo + int(gaps[-1]) + 1
                break
            hi = min(hi + WINDOW, total)
        part = data[lo:hi]
        kind = classes[part]
        edge = np.empty(len(part), bool)
        edge[0] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        rows = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        edge[rows] = True
        start = np.flatnonzero(edge)
        end = np.append(start[1:], len(part))
        word = kind[start] > 0
        start, end = start[word], end[word]
        up, down = _powers(WINDOW if len(part) <= WINDOW else len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        found.append([mixed((sums[to] - sums[start]) * down[start]) for to in (end, *(np.minimum(start + k, end) for k in stems))] + [start + lo, end + lo])
        lo = hi
    if not found:
        found = [[np.zeros(0, np.uint64)] * (1 + len(stems)) + [np.zeros(0, np.int64)] * 2]
    hashes, *rest, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), rest)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of hashed runs of ``size`` words: all sets end to end, each sorted, and the rows' offsets.

    A row of fewer words (but at least one) has one shingle of all its words.
    """
    h, rows = words.hashes, words.rows
    n = np.diff(rows)
    runs = np.zeros(len(h), np.uint64)
    left = np.repeat(rows[1:], n) - np.arange(len(h))  # words from here to the end of the row
    for k in range(size):
        more = np.zeros(len(h), np.uint64)
        more[: len(h) - k] = h[k:]
        more[left <= k] = 0
        runs = runs * np.uint64(0xBF58476D1CE4E5B9) + more
    whole = (left >= size) | ((np.repeat(n, n) < size) & (np.arange(len(h)) == np.repeat(rows[:-1], n)))
    runs, row = mixed(runs)[whole], np.repeat(np.arange(len(n)), n)[whole]
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    runs, row = runs[new], row[new]
    return runs, np.searchsorted(row, np.arange(len(n) + 1))


#: How byte-level BPE vocabularies part a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _added(path: str) -> dict[str, int]:
    """Ids of the tokens that a vocabulary has beside its ranks, from the tokenizer file (.json) next to it, if there is one."""
    path = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(maxsize=1)
def subword_encoder(path: str) -> Callable[[str], list[int]]:
    """Byte-level BPE ids of a text, from a vocabulary file of ranks (.tiktoken).

    Where a text holds the string of an added token, such as <|endoftext|>, it has that token's id.
    """
    import tiktoken

    encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=_ranks(path), special_tokens=_added(path))
    return partial(encoding.encode, allowed_special="all") if _added(path) else encoding.encode_ordinary


def sentence_closers(path: str) -> np.ndarray:
    """For each id, whether its text ends with a full stop, question or exclamation mark, or has a line break."""
    closes = np.zeros(max([*_ranks(path).values(), *_added(path).values()]) + 1, bool)
    for piece, rank in _ranks(path).items():
        closes[rank] = piece[-1:] in (b".", b"!", b"?") or b"\n" in piece
    return closes


#: A space before a visible ASCII character begins a new piece, so a text may be cut there. Not before "<", which may begin an added token.
_CUT = re.compile(r" (?=[!-;=-~])")


#: White space too long for the splitting pattern. But for the last character, if a word follows, it is one piece.
_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def subword_ids(encode: Callable[[str], list[int]], text: str, size: int = 1 << 18) -> np.ndarray:
    """Ids of a whole text, encoded in stretches of about ``size`` characters to bound memory."""
    found, lo = [], 0
    gaps = [(gap.start(), gap.end() - (gap.end() < len(text))) for gap in _GAP.finditer(text)]
    for start, end in [*gaps, (len(text), len(text))]:
        while lo < start:
            cut = _CUT.search(text, lo + size, start) if start > lo + size else None
            hi = cut.start() if cut else start
            found.append(np.array(encode(text[lo:hi]), np.uint32))
            lo = hi
        if end > start:
            found.append(np.array(_piece(encode)(text[start:end].encode()), np.uint32))
            lo = end
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _piece(encode: Callable[[str], list[int]]) -> Callable[[bytes], list[int]]:
    """The encoder's merges alone, for text that is one piece."""
    return getattr(encode, "func", encode).__self__._encode_single_piece


def batches_of(table: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts take about ``size`` bytes each (a longer single text makes its own)."""
    _, offsets = text_bytes(table.column(column))
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size)))
        hi = min(hi, len(offsets) - 1)
        yield table.slice(lo, hi - lo)
        lo = hi
