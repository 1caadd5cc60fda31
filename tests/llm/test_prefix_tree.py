"""Shared beginnings of conversations, against a plain version. All turns are made up for the test."""

import random
import re
from collections import defaultdict

import pytest

from contractlens.llm import prefix_tree as tree


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    leaves, saved = {}, {}
    for beginning in sorted(members, key=len, reverse=True):
        below = children[beginning]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", beginning[-1][1])) if beginning else 0
        leaves[beginning] = sum(leaves[b] for b in below) or 1
        saved[beginning] = sum(saved[b] for b in below) + words * (len(members[beginning]) - 1)
    return {
        (min(m), len(b), min(members[b[:-1]]) if b else None, len(m), len(children[b]), leaves[b], saved[b]) for b, m in members.items()
    }


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


@pytest.mark.parametrize("stretch", [50_000, 7])
def test_tree_matches_a_plain_version(spark, monkeypatch, stretch):
    monkeypatch.setattr(tree, "STRETCH", stretch)  # with 7 keys a task, most beginnings reach over edges
    rng = random.Random(stretch)
    texts = ["", "a b", "a  b\tc", " ", "one", "two three four"]
    conversations = {i: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for i in range(300)}
    conversations |= {i: conversations[7] for i in range(300, 450)}  # a third are copies
    conversations |= {500 + i: [("u", "on")] * i for i in range(40)}  # each begins the next
    conversations |= {600 + i: [("u", f"{i}")] for i in range(300)}  # more first turns than the smaller layouts hold
    rows = [(c, n if n else None, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = tree.prefix_tree(turns, ids)
    found = nodes.collect()
    expected = plain_nodes(conversations)
    assert {tuple(r[c] for c in COLUMNS) for r in found} == expected
    assert len(found) == len({tuple(t[:d]) for t in conversations.values() for d in range(len(t) + 1)})
    depth = {r["node"]: r["depth"] for r in found}
    assert {r["conv_id"]: depth[r["node"]] for r in ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_nothing_and_no_ids(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert tree.prefix_tree(spark.createDataFrame([], schema)).nodes.count() == 0
    assert tree.prefix_tree(spark.createDataFrame([(None, 1, "u", "x")], schema)).nodes.count() == 0
    (root,) = tree.prefix_tree(spark.createDataFrame([], schema), spark.createDataFrame([(4,), (4,), (2,), (None,)], "conv_id long")).nodes.collect()
    assert tuple(root[c] for c in COLUMNS) == (2, 0, None, 2, 0, 1, 0)


def test_node_layouts_grow():
    root = tree.RadixNode(b"")
    keys = [bytes([i * 37 % 256, 1]) for i in range(256)]
    for i, key in enumerate(keys):
        root.insert(key, i)
        assert all(root.child(k[0]).row == j for j, k in enumerate(keys[: i + 1]))
        assert i == 255 or root.child(keys[i + 1][0]) is None
