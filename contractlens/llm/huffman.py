"""Canonical length-limited Huffman codes over arrays of ids.

A code is known by the bit length of each id alone: shorter codes come first, and ids
in ascending order within a length. Rows of ids are packed each from a byte boundary.
After every ``BLOCK`` ids the length in bits is noted, so that all blocks of many rows
are decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
LIMIT = 24  # bits; a code's place and length in the table for decoding must fit into 32


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur, by package merging.

    No code is longer than ``limit`` bits, or than the fewest that can tell all ids apart.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    if limit > LIMIT:
        raise ValueError(f"{len(used)} ids need codes of over {LIMIT} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    pairs, single = np.zeros(0), []
    for _ in range(limit):
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        single.append(rank < len(order))
        merged = merged[rank][: len(merged) // 2 * 2]
        pairs = merged[::2] + merged[1::2]
    taken = 2 * len(order) - 2
    for is_single in reversed(single):  # each list's cheapest entries; a pair takes two of the list before
        ids = int(is_single[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class Code:
    """Packs and unpacks ids by the code that ``lengths`` (bits of each id) defines."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint32)
        self.limit = max(1, int(lengths.max(initial=1)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = 1 << (self.limit - lengths[order])  # how many words of ``limit`` bits begin with the code
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = (np.cumsum(room) - room) >> (self.limit - lengths[order])
        self.table = np.zeros(1 << self.limit, np.uint32)  # id and, in the last five bits, length of the code that each word begins with
        self.table[: room.sum()] = np.repeat(order << 5 | lengths[order], room)

    def pack(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pack rows of ids, given end to end with their n + 1 offsets.

        Returns the bytes with the rows' offsets into them, and the bits of each
        block with the rows' offsets into those.
        """
        size = self.lengths[ids].astype(np.int64)
        ends = np.append(0, np.cumsum(size))
        count = np.diff(rows)
        offsets = np.append(0, np.cumsum((np.diff(ends[rows]) + 7) // 8))
        place = ends[:-1] + np.repeat(offsets[:-1] * 8 - ends[rows[:-1]], count)
        codes, word, shift = self.words[ids], place >> 6, 64 - size - (place & 63)
        over = np.flatnonzero(shift < 0)  # codes that go on in the next word of 64 bits
        packed = np.zeros(int(offsets[-1]) // 8 + 2, np.uint64)
        value = codes << np.maximum(shift, 0).astype(np.uint64)
        value[over] = codes[over] >> (-shift[over]).astype(np.uint64)
        if len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            packed[word[first]] = np.bitwise_or.reduceat(value, first)
            packed[word[over] + 1] |= codes[over] << (64 + shift[over]).astype(np.uint64)
        blocks = np.append(0, np.cumsum((count + BLOCK - 1) // BLOCK))
        nth = np.arange(blocks[-1]) - np.repeat(blocks[:-1], np.diff(blocks))
        first = np.repeat(rows[:-1], np.diff(blocks)) + nth * BLOCK
        bits = np.diff(np.append(ends[first], ends[-1])).astype(np.uint16)
        return packed.astype(">u8").view(np.uint8)[: offsets[-1]], offsets, bits, blocks

    def unpack(self, packed: np.ndarray, offsets: np.ndarray, bits: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The ids of all rows end to end; ``count`` says how many each row has."""
        blocks = (count + BLOCK - 1) // BLOCK
        first = np.cumsum(blocks) - blocks
        row = np.repeat(np.arange(len(count)), blocks)
        nth = np.arange(len(row)) - first[row]
        before = np.cumsum(bits, dtype=np.int64) - bits
        place = offsets[:-1][row] * 8 + before - before[first[row]]
        to = (np.cumsum(count) - count)[row] + nth * BLOCK
        size = np.minimum(count[row] - nth * BLOCK, BLOCK)
        order = np.argsort(-size, kind="stable")
        place, to, size = place[order], to[order], size[order]
        going = np.searchsorted(-size, -np.arange(BLOCK), side="left")  # blocks with an id at each step
        data = np.append(packed, np.zeros(8, np.uint8)).astype(np.uint64)
        window = np.zeros(len(packed) + 1, np.uint64)  # the 64 bits from each byte on
        for byte in range(8):
            window |= data[byte : byte + len(window)] << np.uint64(56 - 8 * byte)
        ids, rest, last = np.empty(int(count.sum()), np.uint32), np.uint64(64 - self.limit), np.uint32(31)
        together = (64 - 7) // self.limit  # ids that a window is sure to hold
        for step, k in enumerate(going):
            if not k:
                break
            if step % together == 0:
                bits_left = window[place[:k] >> 3] << (place[:k] & 7).astype(np.uint64)
            found = self.table[bits_left[:k] >> rest]
            ids[to[:k] + step] = found >> np.uint32(5)
            size = found & last
            bits_left = bits_left[:k] << size
            place[:k] += size
        return ids
