"""Comparing the members of groups with each other, and joining links to components.

A group may hold any share of all rows. It is dealt out in blocks of bounded size,
and each pair of blocks is one unit of work, so no task ever holds a whole large
group and no pair of rows is ever written: a unit returns, for each row, how many
others it links with and one row it is connected to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.session import work_path

LINKS = "id long, links long, root long"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def partitions(df: DataFrame) -> int:
    """How many partitions keyed work is dealt over."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_least(rows: DataFrame, key: str, value: str, parts: int = 256) -> DataFrame:
    """Add to each row the smallest ``value`` of its key, ``low``, and how many rows the key has, ``n``.

    The rows of a key are dealt over up to ``parts`` shares, and what is found for the
    key goes to the shares that it has. So no task gets all rows of a frequent key.
    """
    rows = rows.withColumn("share", F.pmod(F.xxhash64(value), F.lit(parts)).cast("int"))
    shares = rows.groupBy(key, "share").agg(F.min(value).alias("low"), F.count(F.lit(1)).alias("n"))
    whole = shares.groupBy(key).agg(F.min("low").alias("low"), F.sum("n").alias("n"), F.collect_list("share").alias("shares"))
    return rows.join(whole.select(key, "low", "n", F.explode("shares").alias("share")), [key, "share"]).drop("share")


def in_blocks(members: DataFrame, keys: list[str], size: int, volume: str | None = None, most: int = 0) -> DataFrame:
    """Deal groups of at least two members (``keys`` and ``id``) out in pairs of blocks.

    A block has about ``size`` members; fewer where their ``volume``, a column, would
    add up to more than about ``most``. Returns a row (id, block, side) for each pair
    of blocks that a member takes part in. ``side`` is 0 where a block meets itself,
    else 1 or 2.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(volume or F.lit(0)).alias("total")).where("n > 1")
    parts = F.least("n", F.greatest(F.ceil(F.col("n") / F.lit(size)), F.ceil(F.col("total") / F.lit(max(1, most))))).cast("int")
    return (
        members.join(sizes, keys)
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "id",
            F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")).alias("block"),
            F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``block`` into tables of whole blocks, of ``rows`` rows or one block each."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) < rows:
            continue
        table = pa.Table.from_batches(kept).combine_chunks()
        block = table["block"].to_numpy()
        last = int(np.searchsorted(block, block[-1]))
        if last:
            yield table.slice(0, last)
        kept = table.slice(last).to_batches()
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def compare(rows: DataFrame, alike: Callable[[pa.Table], Callable[[slice], np.ndarray]]) -> DataFrame:
    """Link the members of each block: rows (id, block, side, weight and what ``alike`` reads).

    ``alike`` prepares a table of rows and returns a function that gives, for a
    range of its rows, the square matrix of which rows link. ``weight`` counts the
    documents that a row stands for. Returns (id, links, root) for the rows that
    link with any other, once for each block; ``root`` is the smallest id connected
    with the row inside the block. Of rows with the same id and block one counts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 2000):
            block, ids = table["block"].to_numpy(), table["id"].to_numpy()
            again = (block[1:] == block[:-1]) & (ids[1:] == ids[:-1])
            table = table.filter(pa.array(np.append(True, ~again)[: len(ids)])).combine_chunks()
            block, side = table["block"].to_numpy(), table["side"].to_numpy()
            ids, weight = table["id"].to_numpy(), table["weight"].to_numpy()
            edges = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            linked, out = alike(table), []
            for lo, hi in zip(edges, np.append(edges[1:], len(block)), strict=True):
                if hi - lo < 2:
                    continue
                links = linked(slice(lo, hi))
                if side[lo]:
                    links = links & (side[lo:hi, None] != side[None, lo:hi])
                np.fill_diagonal(links, False)
                some = links.any(axis=1)
                if some.any():
                    links = links[np.ix_(some, some)]
                    out.append((ids[lo:hi][some], links @ weight[lo:hi][some], _roots(ids[lo:hi][some], links)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], ["id", "links", "root"])

    return rows.repartition(partitions(rows), "block").sortWithinPartitions("block", "id").mapInArrow(work, LINKS)


def _roots(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over links."""
    root = ids.copy()
    none = np.iinfo(np.int64).max
    while True:
        least = np.minimum(root, np.where(links, root[None, :], none).min(axis=1))
        if (least == root).all():
            return root
        root = least


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): rows (id, component), the smallest id of each.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Each
    step is a grouped minimum and a join, so a node with any number of
    neighbours is spread over tasks. Only nodes with an edge are returned.
    """

    def to_least(pairs: DataFrame) -> DataFrame:  # (node, near) -> with the least of node and its neighbours
        least = pairs.groupBy("node").agg(F.min("near").alias("low"))
        return pairs.join(least, "node").withColumn("low", F.least("low", "node"))

    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node != near").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = to_least(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        small = to_least(large)
        small = small.select("node", "low").unionByName(small.select(F.col("near").alias("node"), "low"))
        pairs = stored(small.where("node != low").select("node", F.col("low").alias("near")).distinct(), "links")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if now == before:
            return pairs.select(F.col("node").alias("id"), F.col("near").alias("component")).unionByName(
                pairs.select(F.col("near").alias("id"), F.col("near").alias("component")).distinct()
            )
        before = now
