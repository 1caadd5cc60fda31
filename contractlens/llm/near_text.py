"""Joining documents whose sets of word runs overlap, by a forest of MinHash signatures.

Each document's set of five-word shingles gets a signature, whose stretches are its
labels in the trees of the forest. Sorted, the labels of a tree are a prefix trie:
how much neighbours have in common tells how many documents meet at every prefix
length. Prefixes start whole and are shortened, always in the tree where that brings
the fewest new meetings, until pairs at the asked similarity meet in some tree with
the asked recall. Signatures tell which of those that meet are alike at all, so that
chance meetings do not chain a growing corpus into one large group. What is left is
compared exactly, on the sets themselves.

Documents with equal sets form a class that is compared once. Words are runs of
letters and digits, in lower case; a text of fewer than five words has one shingle
of all its words; null, empty and wordless texts link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.llm import groups, tokens

TREES, LONGEST = 24, 8  # trees of the forest, and minima in a label
BLOCK, SHINGLES = 1024, 1 << 20  # most texts, and about the most shingles, in a block that is compared at once
WIDTH = 512  # shingles hashed at once, few enough for the cache
NOISE = 0.15  # how far the similarity of two signatures may be off, about four standard deviations


def prefix_lengths(meetings: np.ndarray, similarity: float, recall: float) -> list[int]:
    """How much of its labels each tree compares, so that pairs of this similarity meet with at least this recall.

    ``meetings`` has a row for each tree: how many documents meet an earlier one at
    prefixes of 0, 1, ... minima. A prefix of n minima is shared with a chance of
    similarity to the power of n. If even single minima do not reach the recall, all
    trees compare one.
    """
    trees, longest = meetings.shape[0], meetings.shape[1] - 1
    lengths = [longest] * trees
    missed = [np.log1p(-min(similarity**n, 1 - 1e-12)) for n in range(1, longest + 1)]  # logarithm of the chance not to meet
    while sum(missed[n - 1] for n in lengths) > np.log1p(-recall) and max(lengths) > 1:
        more = lambda t: (meetings[t, lengths[t] - 1] - meetings[t, lengths[t]]) / (missed[lengths[t] - 1] - missed[lengths[t] - 2])
        lengths[min((t for t in range(trees) if lengths[t] > 1), key=lambda t: (more(t), -lengths[t], t))] -= 1
    return lengths


def _label(tree: int, length: int = LONGEST) -> Column:
    return F.substring("signature", tree * LONGEST + 1, length)


def count_meetings(signed: DataFrame) -> np.ndarray:
    """For each tree, how many documents share a prefix of 0, 1, ... minima with an earlier one in the sorted labels.

    Labels are sorted over all tasks. Each task returns its counts and its two outer
    labels, which tell what its rows have in common with those of the next task.
    """

    def shared(labels: np.ndarray) -> np.ndarray:
        """Counts (tree, minima) of what labels have in common with the one before."""
        same = np.cumprod(labels[1:] == labels[:-1], axis=1)
        tree, minima = labels[1:, 0][same[:, 0] == 1], same.sum(axis=1)[same[:, 0] == 1] - 1
        return np.bincount(tree * np.int64(LONGEST + 1) + minima, minlength=TREES * (LONGEST + 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, counts = None, None, np.zeros(TREES * (LONGEST + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                labels = _signed(batch["label"])
                first = labels[:1] if first is None else first
                counts += shared(labels if last is None else np.concatenate([last, labels]))
                last = labels[-1:]
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"first": first.tobytes(), "last": last.tobytes(), "counts": counts.tolist()}])

    labels = signed.select("id", F.explode(F.array(*[F.concat(F.lit(bytes([t])), _label(t)) for t in range(TREES)])).alias("label"))
    ordered = labels.repartitionByRange(groups.partitions(signed), "label", "id").select("label").sortWithinPartitions("label")
    parts = sorted(ordered.mapInArrow(work, "first binary, last binary, counts array<long>").collect(), key=lambda x: (x["first"], x["last"]))
    counts = sum((np.array(x["counts"]) for x in parts), np.zeros(TREES * (LONGEST + 1), np.int64))
    for a, b in zip(parts, parts[1:], strict=False):
        counts += shared(np.frombuffer(bytes(a["last"]) + bytes(b["first"]), np.uint8).reshape(2, -1))
    return counts.reshape(TREES, -1)[:, ::-1].cumsum(axis=1)[:, ::-1]


def with_prefixes(signed: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Add ``prefixes``: for each tree, a digest of as much of the label as is compared."""
    lengths = prefix_lengths(count_meetings(signed), similarity, recall)
    return signed.withColumn("prefixes", F.array(*[F.xxhash64(F.lit(t), _label(t, n)) for t, n in enumerate(lengths)]))


def _sets(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    return tokens.shingles(tokens.hashed_words(*tokens.text_bytes(texts, lower=True)), words)


def signatures(documents: DataFrame, words: int = 5) -> DataFrame:
    """Rows (id, class, size, signature) of the documents that have words.

    ``class`` digests the set of shingles, ``size`` counts them. ``signature`` keeps one
    byte of each minimum; a label is a stretch of it.
    """
    minima = TREES * LONGEST
    factors = np.random.default_rng(5).integers(1, 2**32, minima, dtype=np.uint32) | np.uint32(1)
    shifts = np.random.default_rng(6).integers(0, 2**32, minima, dtype=np.uint32)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = np.empty(minima * WIDTH, np.uint32)
        for batch in batches:
            for part in tokens.batches_of(batch, "text"):
                sets, rows = _sets(part["text"], words)
                full = np.flatnonzero(np.diff(rows))
                low = np.empty((len(full), minima), np.uint32)
                short = (sets >> np.uint64(16)).astype(np.uint32)
                for i, row in enumerate(full):
                    low[i] = np.iinfo(np.uint32).max
                    for at in range(rows[row], rows[row + 1], WIDTH):
                        h = short[at : min(at + WIDTH, rows[row + 1])]
                        hashed = room[: minima * len(h)].reshape(minima, len(h))
                        np.multiply(factors[:, None], h, out=hashed)
                        np.add(hashed, shifts[:, None], out=hashed)
                        np.minimum(low[i], hashed.min(axis=1), out=low[i])
                digest = np.add.reduceat(tokens.mixed(sets), rows[:-1][full]) if len(full) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(full)),
                        pa.array(digest.view(np.int64)),
                        pa.array(np.diff(rows)[full].astype(np.int64)),
                        pa.array([x.tobytes() for x in low.astype(np.uint8)], pa.binary()),
                    ],
                    ["id", "class", "size", "signature"],
                )

    return documents.select("doc_id", "text").mapInArrow(work, "id long, class long, size long, signature binary")


def _signed(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Signatures as a matrix of bytes, a row for each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def resembles(similarity: float) -> Callable[[pa.Table], Callable[[slice], np.ndarray]]:
    """For groups.compare: which signatures agree in at least this share of their places."""

    def prepare(table: pa.Table) -> Callable[[slice], np.ndarray]:
        signed = _signed(table["signature"])

        def linked(part: slice) -> np.ndarray:
            places = np.ascontiguousarray(signed[part].T)
            agree = np.zeros((places.shape[1],) * 2, np.uint16)
            for place in places:
                agree += place[:, None] == place[None, :]
            return agree >= similarity * len(places)

        return linked

    return prepare


def candidate_groups(signed: DataFrame, similarity: float) -> DataFrame:
    """Rows (id, component): documents that may be this similar, joined into groups.

    Those that share a prefix are measured against the first of them, ``low``. Two
    documents of the asked similarity differ little in how near they are to it. So
    both are near enough to be joined to it, or neither is close to it; only the ones
    that are not close need comparing with each other, and large groups of near
    copies take one comparison for each member.
    """
    far = max(0.0, similarity - 0.3)
    close = far + (1 - similarity) + NOISE
    met = signed.select("id", F.posexplode("prefixes").alias("tree", "prefix"))
    least = met.groupBy("tree", "prefix").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = met.join(least, ["tree", "prefix"]).where("id != low").select("id", "low").distinct()
    own = signed.select("id", "signature")
    both = pairs.join(own, "id").join(own.select(F.col("id").alias("low"), F.col("signature").alias("other")), "low")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                share = (_signed(batch["signature"]) == _signed(batch["other"])).mean(axis=1)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["low"], pa.array(share)], ["id", "low", "share"])

    measured = groups.stored(both.select("id", "low", "signature", "other").mapInArrow(work, "id long, low long, share double"), "measured")
    loose = groups.in_blocks(measured.where(F.col("share") < close).select("id", "low"), ["low"], 256).join(own, "id").withColumn("weight", F.lit(1))
    links = groups.compare(loose, resembles(similarity - NOISE)).select(F.col("id").alias("a"), F.col("root").alias("b"))
    return groups.components(measured.where(F.col("share") >= far).select(F.col("id").alias("a"), F.col("low").alias("b")).unionByName(links))


def overlaps(similarity: float, words: int) -> Callable[[pa.Table], Callable[[slice], np.ndarray]]:
    """For groups.compare: which texts have sets of shingles with at least this Jaccard similarity."""

    def prepare(table: pa.Table) -> Callable[[slice], np.ndarray]:
        sets, rows = _sets(table["text"], words)

        def linked(part: slice) -> np.ndarray:
            at = rows[part.start : part.stop + 1]
            size, n = np.diff(at), part.stop - part.start
            if n == 2:
                a, b = sets[at[0] : at[1]], sets[at[1] : at[2]]
                shared = len(np.intersect1d(a, b, assume_unique=True)) if min(size) >= similarity * max(size) else 0
                common = np.array([[size[0], shared], [shared, size[1]]])
            else:
                _, column, uses = np.unique(sets[at[0] : at[-1]], return_inverse=True, return_counts=True)
                row = np.repeat(np.arange(n), size)
                often = uses > 1  # what one text alone has adds nothing to an overlap
                place = np.cumsum(often) - 1
                row, column = row[often[column]], place[column[often[column]]]
                common, width = np.zeros((n, n), np.float32), max(1, (1 << 22) // n)
                order = np.argsort(column, kind="stable")
                row, column = row[order], column[order]
                for lo in range(0, int(often.sum()), width):
                    these = slice(*np.searchsorted(column, [lo, lo + width]))
                    has = np.zeros((n, min(width, int(often.sum()) - lo)), np.float32)
                    has[row[these], column[these] - lo] = 1
                    common += has @ has.T
            return common >= similarity * (size[:, None] + size[None, :] - common) - 1e-6

        return linked

    return prepare


def near_texts(documents: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.997) -> DataFrame:
    """Find the near copies of every document (doc_id, text): one row for each.

    * ``copy_of``: smallest doc_id with the same set of shingles;
    * ``n_links``: how many other documents are at least this similar;
    * ``group_id``: smallest doc_id that can be reached over links, itself included;
    * ``kept``: whether the document stands for its group.

    Rows that share a doc_id count as one document, and rows without one are left
    out. Other columns are ignored.
    """
    documents = documents.where("doc_id is not null")
    signed = groups.stored(signatures(documents, words).dropDuplicates(["id"]), "signatures")
    copies = groups.with_least(signed.select("class", "id"), "class", "id").select("id", F.col("low").alias("copy_of"), F.col("n").alias("weight"))
    copies = groups.stored(copies, "copies")
    firsts = copies.where("id = copy_of").join(signed.select("id", "size", "signature"), "id")
    firsts = groups.stored(firsts.select("id", "weight", "size", "signature"), "firsts")
    candidates = groups.stored(candidate_groups(with_prefixes(firsts, similarity, recall), similarity), "candidates")
    sized = candidates.join(firsts.select("id", "weight", "size"), "id")
    blocks = groups.in_blocks(sized.select("id", "component", "size"), ["component"], BLOCK, "size", SHINGLES).join(sized.select("id", "weight"), "id")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    links = groups.stored(groups.compare(blocks.join(texts, "id"), overlaps(similarity, words)), "links")
    groups_found = groups.components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (
        firsts.select("id")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id")
        .join(groups_found, "id")
        .select(F.col("id").alias("copy_of"), "links", "component")
    )
    alone = documents.select(F.col("doc_id").alias("id")).distinct()
    return (
        alone.join(copies, "id", "left")
        .withColumn("copy_of", F.coalesce("copy_of", "id"))
        .join(found, "copy_of", "left")
        .select(
            F.col("id").alias("doc_id"),
            "copy_of",
            (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "copy_of").alias("group_id"),
            (F.col("id") == F.coalesce("component", "copy_of")).alias("kept"),
        )
    )
