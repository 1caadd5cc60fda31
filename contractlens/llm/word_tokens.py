"""Token ids of text columns, for tokenizers that drop the white space between words.

Such a tokenizer treats every stretch between white space alone, and parts words from
punctuation. So texts are cut at such places, each distinct stretch is encoded once,
and its ids are copied to wherever it stands. The ids are those that the tokenizer
gives for the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from contractlens.llm.tokens import text_bytes

_MARKS = r"""!"#$%&()*+,-./:;=?@[\]^_`{}~"""  # no apostrophe, which may belong to the letters after it, nor what added tokens are written with
_LATIN = "".join(chr(c) for c in (*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)))
_PLAIN = re.compile(rf"[A-Za-z{_LATIN}]+|[{re.escape(_MARKS)}]+")
_SPACE, _LETTER, _MARK, _DIGIT, _OTHER = range(5)

_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[[*b"\t\n\v\f\r "]] = _SPACE
_CLASSES[[i for i in range(128) if chr(i).isalpha()]] = _LETTER
_CLASSES[[*b"0123456789"]] = _DIGIT
_CLASSES[[*_MARKS.encode()]] = _MARK

#: Whether a text is cut between bytes of two classes. White space stays with what follows.
_CUT = np.zeros((5, 5), bool)
_CUT[1:, _SPACE] = True
_CUT[_LETTER : _DIGIT + 1, _LETTER : _DIGIT + 1] = ~np.eye(3, dtype=bool)

#: Makes white space a space and ASCII letters small.
_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_FOLDED[[*b"\t\n\v\f\r"]] = ord(" ")

#: Bytes of stretches whose ids are kept from one column to the next. Common words come early.
_KEPT = 1 << 24

_PROBE = "Ça, “naïve”  words (don't) a1b-2.\n\tend <|x|> 12."


class WordEncoder:
    """Encodes text columns with the tokenizer file (.json) at ``path``.

    Plain words go straight to the tokenizer's merges, anything else through the
    whole tokenizer. A tokenizer for which that makes a difference is refused.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)  # how the merges spell letters beyond ASCII
        self._spelling = str.maketrans({c: spelled.pre_tokenize_str(c)[0][0] for c in _LATIN})
        self._known = pa.array([], pa.large_string())
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # of all known stretches
        if self.column(pa.array([_PROBE]))[0].tolist() != self._tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path} does not encode words alone as it does within a text")

    def _encode(self, stretch: str) -> list[int]:
        stretch = stretch.lstrip(" \t\n\v\f\r")
        if not _PLAIN.fullmatch(stretch):
            return self._tokenizer.encode(stretch, add_special_tokens=False).ids
        stretch = stretch.lower()
        return [token.id for token in self._merge(stretch if stretch.isascii() else stretch.translate(self._spelling))]

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 offsets of the texts. Null texts have none."""
        data, rows = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        kind = _CLASSES[data]
        lead = np.flatnonzero(data == 0xC3)  # begins a Latin letter, but for two signs
        lead = lead[(data[lead + 1] & 0xDF) != 0x97]
        kind[lead] = kind[lead + 1] = _LETTER
        if b"<|" not in data.tobytes():  # added tokens are only found as they are written
            data = _FOLDED[data]
            data[lead[data[lead + 1] < 0x9F] + 1] += 0x20
        edge = np.append(True, _CUT[kind[:-1], kind[1:]])
        edge[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(edge)
        stretches = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        known = pc.index_in(stretches.dictionary, self._known)
        fresh = stretches.dictionary.filter(pc.is_null(known))
        found = [self._encode(stretch) for stretch in fresh.to_pylist()]
        all_ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), np.uint32))
        all_ends = np.append(self._ends, self._ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))
        where = pc.fill_null(known, 0).to_numpy().astype(np.int64)
        where[pc.is_null(known).to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(fresh))
        if self._known.nbytes + fresh.nbytes <= _KEPT:
            self._known = pa.concat_arrays([self._known, fresh])
            self._ids, self._ends = all_ids, all_ends
        place = where[stretches.indices.to_numpy()]
        sizes = np.diff(all_ends)[place]
        ends = np.append(0, np.cumsum(sizes))
        ids = all_ids[np.arange(ends[-1]) + np.repeat(all_ends[place] - ends[:-1], sizes)]
        return ids, ends[np.searchsorted(starts, rows)]


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, made once for each Python worker."""
    return WordEncoder(path)
