"""The tree of beginnings that conversations share, and what storing them once saves.

A conversation's key is the row of its turns' ids, each a digest of 16 bytes. Equal keys
are joined first; then keys are dealt out in order, so that a task has one stretch of the
tree, and builds an adaptive radix tree of it. Beginnings that reach over the edge of a
stretch are counted in parts, which are added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.llm.groups import partitions, stored
from contractlens.session import reliable_checkpoint

WIDTH = 16  # bytes of a turn's id
STRETCH = 50_000  # keys that one task holds as a tree
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class RadixNode:
    """A node with its compressed path and, if a key ends here, that key's row.

    Up to 16 children are found by searching their first bytes, up to 48 through
    an index of 256 bytes, more by their first byte itself.
    """

    __slots__ = ("below", "labels", "path", "row")

    def __init__(self, path: bytes, row: int | None = None) -> None:
        self.path, self.row = path, row
        self.labels: bytearray | None = bytearray()
        self.below: list[RadixNode | None] = []

    def _slot(self, label: int) -> int:
        """Where the child with this first byte is or would be; -1 if it has no place yet."""
        if self.labels is None:
            return label
        return self.labels[label] - 1 if len(self.labels) == 256 else self.labels.find(label)

    def child(self, label: int) -> RadixNode | None:
        slot = self._slot(label)
        return None if slot < 0 else self.below[slot]

    def put(self, node: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        label = node.path[0]
        slot = self._slot(label)
        if slot >= 0:
            self.below[slot] = node
            return
        if len(self.labels) < 256 and len(self.below) == 16:
            index = bytearray(256)
            for place, known in enumerate(self.labels, 1):
                index[known] = place
            self.labels = index
        if len(self.labels) < 256:
            self.labels.append(label)
            self.below.append(node)
        elif len(self.below) < 48:
            self.below.append(node)
            self.labels[label] = len(self.below)
        else:
            self.below = [self.below[place - 1] if place else None for place in self.labels]
            self.labels = None
            self.below[label] = node

    def insert(self, key: bytes, row: int) -> None:
        node, at = self, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                node.put(RadixNode(key[at:], row))
                return
            same = _common(child.path, key[at : at + len(child.path)])
            if same < len(child.path):  # part the path where the keys do
                upper = RadixNode(child.path[:same])
                child.path = child.path[same:]
                upper.put(child)
                node.put(upper)
                child = upper
            node, at = child, at + same
        node.row = row


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two keys begin with alike."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


class _Below(NamedTuple):
    """What is known of the keys under a place of the tree."""

    row: int  # one of them
    n: int
    least: int
    children: int
    leaves: int
    saved: int
    open: list[int]  # nodes written whose parent is still to come


def _prefixes(key: bytes, turns: int) -> set[bytes]:
    return {md5(key[: WIDTH * d]).digest() for d in range(turns + 1)}


def tree_nodes(rows: list[tuple[bytes, list[int], int, int]], before: set[bytes], after: set[bytes]) -> list[list]:
    """Nodes of the tree over distinct keys: (node, depth, conv_id, parent, parent_conv_id, counts, shared).

    ``rows`` holds key, words of each turn, number of conversations and the least
    conv_id of each. ``before`` and ``after`` are the nodes that the stretches before
    and after this one have too. A node is counted as a child, and as stored once,
    where it comes first, and as a leaf where it comes last. Only depths at which a
    turn ends give nodes.
    """
    root = RadixNode(b"")
    for i, row in enumerate(rows):
        root.insert(row[0], i)
    out: list[list] = []

    def close(node: RadixNode, end: int, parts: list[_Below]) -> _Below:
        if node.row is not None:
            parts.append(_Below(node.row, rows[node.row][2], rows[node.row][3], 0, 0, 0, []))
        row, n, least = parts[0].row, sum(p.n for p in parts), min(p.least for p in parts)
        children, leaves, saved = sum(p.children for p in parts), sum(p.leaves for p in parts), sum(p.saved for p in parts)
        waiting = [i for p in parts for i in p.open] if len(parts) > 1 else parts[0].open
        key, words = rows[row][:2]
        first = (end - len(node.path)) // WIDTH + 1 if node.path else 0
        digest, names = md5(key[: WIDTH * max(first - 1, 0)]), []
        for depth in range(first, end // WIDTH + 1):
            digest.update(key[WIDTH * (depth - 1) : WIDTH * depth] if depth else b"")
            names.append(digest.digest())
        for depth in range(end // WIDTH, first - 1, -1):
            name = names[depth - first]
            new, shared = name not in before, name in before or name in after
            if not waiting:
                leaves = int(name not in after)
            saved += words[depth - 1] * (n - new) if depth else 0
            for i in waiting:
                out[i][3:5] = (name, None) if shared else (None, least)
            out.append([name, depth, least, None, None, n, children, leaves, saved, shared])
            waiting, children = [len(out) - 1], int(new)
        return _Below(row, n, least, children, leaves, saved, waiting)

    # From the bottom up, without recursion: one conversation may begin another ten thousand times over.
    stack: list[tuple[RadixNode, int, list[_Below], Iterator]] = [(root, 0, [], iter([c for c in root.below if c]))]
    while stack:
        node, end, parts, rest = stack[-1]
        child = next(rest, None)
        if child is not None:
            stack.append((child, end + len(child.path), [], iter([c for c in child.below if c])))
            continue
        stack.pop()
        below = close(node, end, parts)
        if stack:
            stack[-1][2].append(below)
    return out


class PrefixTree(NamedTuple):
    """``nodes`` of the tree, and ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """Build the tree of shared beginnings of conversations (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, those of one number by their content.
    A null role or text counts as empty. ``conversations`` (conv_id) names those that
    may have no turn at all; they end at the root. Rows without a conv_id are left
    out. No conversation at all gives no node.

    ``nodes`` has a row for each distinct beginning: ``node``, a digest of it;
    ``conv_id``, the least of the conversations that begin so; ``depth`` in turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``;
    ``n_children``, beginnings one turn longer; ``n_leaves``, beginnings from here on
    (this one too) that no conversation continues; ``saved_tokens``, the words that
    need not be stored again, from here on. ``ends`` has conv_id and node.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    keys = (
        turns.where(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long"), F.struct("turn", name.alias("name"), _word_count(text).alias("words")).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("conv_id", F.unhex(F.array_join("t.name", "")).alias("key"), F.col("t.words").alias("words"))
    )
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        none = named.join(keys, "conv_id", "left_anti").select("conv_id", F.lit(b"").alias("key"), F.array().cast("array<int>").alias("words"))
        keys = keys.unionByName(none)
    keys = stored(keys, "conversation-keys")
    ends = keys.select("conv_id", F.unhex(F.md5("key")).alias("node"))

    distinct = keys.groupBy("key", "words").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    parts = max(partitions(keys), keys.count() // STRETCH + 1)
    stretches = reliable_checkpoint(distinct.repartitionByRange(parts, "key").sortWithinPartitions("key")).withColumn("part", F.spark_partition_id())
    edges = stretches.select("part", "key").mapInArrow(_first_and_last, "part int, first binary, last binary").orderBy("part").collect()  # two keys of each partition
    before, after = {}, {}
    for left, right in zip(edges, edges[1:], strict=False):
        before[right["part"]] = after[left["part"]] = _common(bytes(left["last"]), bytes(right["first"])) // WIDTH

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        part = table["part"][0].as_py()
        rows = list(zip(*(table[c].to_pylist() for c in ("key", "words", "n", "least")), strict=True))
        found = tree_nodes(rows, _prefixes(rows[0][0], before.get(part, -1)), _prefixes(rows[-1][0], after.get(part, -1)))
        fields = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*found, strict=True), fields, strict=True)], names)

    names = ["node", "depth", "conv_id", "parent", "parent_conv_id", *_COUNTS, "shared"]
    schema = f"node binary, depth long, conv_id long, parent binary, parent_conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, shared boolean"
    nodes = stored(stretches.mapInArrow(work, schema), "tree-nodes")

    # Nodes on the edges of stretches: a few for each partition.
    joined = nodes.where("shared").groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", *_COUNTS]
    whole, under = nodes.where(~F.col("shared")), F.col("parent").isNotNull()
    open_ones = whole.where(under).drop("parent_conv_id", "shared").unionByName(joined.where(under))
    top = joined.where(~under).withColumn("parent_conv_id", F.lit(None).cast("long"))
    result = whole.where(~under).select(*columns).unionByName(top.select(*columns)).unionByName(open_ones.join(above, "parent").select(*columns))
    return PrefixTree(result, ends)


def _first_and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = part = None
    for batch in batches:
        if batch.num_rows:
            first = batch["key"][0].as_py() if first is None else first
            last, part = batch["key"][-1].as_py(), batch["part"][0].as_py()
    if part is not None:
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first]), pa.array([last])], ["part", "first", "last"])
