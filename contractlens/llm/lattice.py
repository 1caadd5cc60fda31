"""Near-duplicate vectors, by hashing random projections to points of the E8 lattice.

Each of several tables projects a vector to a few groups of eight coordinates and
takes the nearest E8 lattice point of each group as its cell. A vector also visits
the cells just beyond the nearest border. Vectors that share a cell are compared by
their exact cosine. How many groups and tables are needed follows from the number
of vectors, the cosine and the recall that are asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.llm import groups
from contractlens.llm.tokens import mixed

#: Length of a unit vector's projections, against the lattice's shortest distance of 1.41.
SCALE = 1.5


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points of rows of eight numbers, and the nearest of the other half of the lattice.

    Returns doubled coordinates (all even or all odd) of shape (2, n, 8), nearest first.
    """
    halves = []
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        off = y - point
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        point[odd, worst[odd]] += np.where(off[odd, worst[odd]] < 0, -1, 1)
        halves.append(point + shift)
    a, b = halves
    swap = ((x - a) ** 2).sum(axis=1) > ((x - b) ** 2).sum(axis=1)
    return np.rint(2 * np.where(swap[None, :, None], np.stack([b, a]), np.stack([a, b]))).astype(np.int64)


def cells(vectors: np.ndarray, tables: int, parts: int) -> np.ndarray:
    """Cells of unit vectors, shape (n, tables, parts + 1): the own cell first, then one neighbour for each part."""
    n, size = vectors.shape
    lines = np.random.default_rng(size).normal(0, SCALE / np.sqrt(8), (size, tables * parts * 8))
    codes = nearest_points((vectors @ lines).reshape(-1, 8)).reshape(2, n, tables, parts, 8).astype(np.uint64)
    factors = np.random.default_rng(1).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
    codes = mixed((codes * factors).sum(axis=-1, dtype=np.uint64))
    salt = mixed(np.arange(1, tables + 1, dtype=np.uint64) * np.uint64(size + 1))
    out = np.empty((n, tables, parts + 1), np.uint64)
    for probe in range(parts + 1):
        cell = np.broadcast_to(salt, (n, tables))
        for part in range(parts):
            cell = mixed(cell * np.uint64(31) + codes[int(part == probe - 1), :, :, part])
        out[:, :, probe] = cell
    return out


def plan(rows: int, cosine: float, recall: float, size: int = 64, crowd: int = 20) -> tuple[int, int]:
    """Tables and parts: unrelated vectors share a cell with about ``crowd`` others at most, and
    pairs at the cosine meet with the recall. Both chances are measured on random vectors."""
    random = np.random.default_rng(3)
    a, b = random.normal(size=(2, 2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for parts in range(1, 9):
        near, far = cells(a, 4, parts), cells(b, 4, parts)
        alone = cells(a, 1, 1)[:, 0, 0]
        same = (np.unique(alone, return_counts=True)[1] ** 2).sum() - len(alone)
        chance = same / (len(alone) * (len(alone) - 1))
        meet = (near[:, :, :, None] == far[:, :, None, :]).any(axis=(2, 3)).mean()
        if rows * (parts + 1) ** 2 * chance**parts <= crowd or parts == 8:
            return int(np.ceil(np.log(1 - recall) / np.log(1 - meet))), parts


def _matrix(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)


def alike(cosine: float) -> Callable[[pa.Table], Callable[[slice], np.ndarray]]:
    """For groups.compare: which vectors have at least this cosine, in double precision."""

    def prepare(table: pa.Table) -> Callable[[slice], np.ndarray]:
        values, rows = _matrix(table["vector"])

        def linked(part: slice) -> np.ndarray:
            x = values[rows[part.start] : rows[part.stop]].reshape(part.stop - part.start, -1)
            norm = np.sqrt((x * x).sum(axis=1))
            return x @ x.T >= cosine * (norm[:, None] * norm[None, :])

        return linked

    return prepare


def usable(vector: str) -> Column:
    """Vectors that have a direction: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Find the near copies of every vector (vec_id, embedding): one row for each.

    * ``n_links``: how many other vectors have at least this cosine with it;
    * ``component_id``: smallest vec_id that can be reached over links, itself included;
    * ``kept``: whether the vector stands for its component.

    Vectors without a direction link with nothing, and vectors of different
    lengths never link. Equal vectors are compared once. Rows that share a vec_id
    count as one vector, and rows without one are left out. Other columns are ignored.
    """
    ids = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).where("id is not null").dropDuplicates(["id"])
    classes = ids.where(usable("vector")).select("id", F.xxhash64("vector").alias("h"), F.hash("vector").alias("g"))
    copies = groups.stored(classes.join(classes.groupBy("h", "g").agg(F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("weight")), ["h", "g"]), "copies")
    firsts = copies.where("id = copy_of").select("id", "weight")
    firsts = groups.stored(firsts.join(ids, "id"), "vectors")
    tables, parts = plan(firsts.count(), cosine, recall)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                values, rows = _matrix(some["vector"])
                size, vec = np.diff(rows), some["id"].to_numpy()
                for length in np.unique(size):
                    these = np.flatnonzero(size == length)
                    x = values[rows[these][:, None] + np.arange(length)]
                    found = cells(x / np.sqrt((x * x).sum(axis=1, keepdims=True)), tables, parts).reshape(len(these), -1)
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(vec[these], found.shape[1])), pa.array(found.view(np.int64).ravel())], ["id", "cell"])

    def links(members: DataFrame, key: str) -> DataFrame:
        return groups.compare(groups.in_blocks(members, [key], 256).join(firsts, "id"), alike(cosine))

    met = groups.stored(firsts.select("id", "vector").mapInArrow(work, "id long, cell long"), "cells")
    near = links(met, "cell").select(F.col("id").alias("a"), F.col("root").alias("b"))
    component = groups.stored(groups.components(near), "components")
    counts = links(component, "component").groupBy("id").agg(F.sum("links").alias("links"))
    found = firsts.select("id").join(counts, "id").join(component, "id").withColumnRenamed("id", "copy_of")
    return (
        ids.select("id")
        .join(copies.select("id", "copy_of", "weight"), "id", "left")
        .withColumn("copy_of", F.coalesce("copy_of", "id"))
        .join(found, "copy_of", "left")
        .select(
            F.col("id").alias("vec_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "copy_of").alias("component_id"),
            (F.col("id") == F.coalesce("component", "copy_of")).alias("kept"),
        )
    )
