"""Whitening of vectors: leading principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.eigen import leading_eigenpairs
from contractlens.llm.groups import stored

STEPS = 256  # a vector's entries are rounded down to this part of one
_MOST = 2**23  # entries beyond this are as unusable as infinite ones
_RESULT = "vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sum(points: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``values(rows)``, an array of fixed length, over all rows of ``points``: added up in tasks first.

    Sums of whole numbers below 2**53 are exact, so they do not depend on how rows are dealt out.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + values(_matrix(batch["x"]).astype(np.float64))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = points.mapInArrow(work, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.toPandas().sort_values("place")["value"].to_numpy()


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Project vectors (vec_id, embedding) on their leading components, scaled to unit variance.

    Entries are rounded down to multiples of 1/256 and counted in these. Mean and
    covariance are those of the distinct vectors, so copies carry no weight. Rows
    whose vector is null or empty, holds a null or non-finite entry or one of over
    2**23, or has another length than most (of equally common ones, the longest) are
    left out; all others, copies too, get a row for each component.

    ``n`` counts the distinct vectors. ``deviation`` is the squared distance of the
    vector from the mean times n squared, exactly. ``whitened`` is the scaled
    projection and ``explained`` the component's share of all variance.
    ``identity_error`` is the largest difference between the covariance of the
    results and the identity, measured on the results. Directions without variance
    give no component, so a table of equal vectors gives no rows.
    """
    spark = embeddings.sparkSession
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= _MOST))
    rows = embeddings.where(F.col("embedding").isNotNull()).where(usable)
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("int")).alias("x"))
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], _RESULT.format(kind))
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    points = stored(rows.select("x").distinct(), "distinct-vectors")

    sums = _sum(points, lambda x: np.append(x.sum(axis=0), len(x)))
    n, total = int(sums[-1]), [int(s) for s in sums[:-1]]
    # Centred on whole numbers next to the mean: products stay small and exact. The rest of the mean is taken off exactly too.
    centre = np.array([round(s / n) for s in total])
    rest = np.array([s - n * int(c) for s, c in zip(total, centre, strict=True)], dtype=object)
    products = _sum(points, lambda x: ((x - centre).T @ (x - centre)).ravel())
    products = np.array([int(p) for p in products], dtype=object).reshape(size, size)
    variance = ((n * products - np.outer(rest, rest)) / n**2).astype(np.float64)

    values, axes = leading_eigenpairs(variance, components)
    real = values > size * np.finfo(float).eps * np.trace(variance)
    if not real.any():
        return spark.createDataFrame([], _RESULT.format(kind))
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    k, offset = len(values), (rest / n).astype(np.float64)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - offset) @ axes

    moments = _sum(points, lambda x: np.append(project(x).sum(axis=0), project(x).T @ project(x))) / n
    found = moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k])
    error = float(np.abs(found - np.eye(k)).max())
    share = values / np.trace(variance)
    sums_of_all = np.array(total)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"]).astype(np.int64)
                again = np.repeat(np.arange(len(x)), k)
                columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), (x * x).sum(axis=1)[again], (x @ sums_of_all)[again], project(x).ravel(), np.tile(share, len(x))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(again)), *map(pa.array, columns)], ["vec_id", "component", "own", "along", "whitened", "explained"])

    out = rows.mapInArrow(work, f"vec_id {kind}, component int, own long, along long, whitened double, explained double")
    whole = lambda number: F.lit(Decimal(number))
    deviation = F.col("own") * whole(n * n) - F.col("along") * whole(2 * n) + whole(sum(s * s for s in total))
    return out.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error")
    )
