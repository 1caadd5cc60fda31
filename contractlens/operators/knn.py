"""Exact k-nearest-neighbour join by squared Euclidean distance.

Spark has no vector-distance join, and scoring every (request, vector) pair
as rows would emit queries x vectors rows. Instead both sides are hashed into
blocks of bounded size: requests into R blocks, vectors into C blocks (per
match key, e.g. the model). Each request block meets each vector block in one
``cogroup`` group, so a request row is copied C times and a vector row R times,
never paired row by row. Inside a group, :func:`nearest` scores the block, and
only each request's best k leave the task. A final window ranks the
union per request; its rank bound is a literal, so Spark applies it as a
partial ``WindowGroupLimit`` before that shuffle.

A batch of few requests needs no blocks: :func:`knn_scan` sends the requests to the
tasks that read the vectors. Each task keeps its best items for each request, so no
vector is shuffled.

Ordering is by the score rounded to 6 decimals, then the item id, which makes
ties (duplicate vectors) deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractlens.schemas import DIMENSION
from contractlens.session import reliable_checkpoint, ship_package

# Requests and items whose distances are estimated at once: the products (1 MB) stay in a core's own cache.
_REQUESTS, _ITEMS = 512, 512
# Items whose estimates give the first limits.
_FIRST = 2048
# Pairs that are measured exactly at once, and pairs that may wait for it.
_PAIRS, _WAITING = 1 << 16, 1 << 20
# Greatest squared length at which single precision serves for estimates.
_LONGEST = 1e30
# Items that a scanning task gathers before it scores them.
_GATHERED = 50_000
# Requests that may travel with each task: 10,000 vectors of 64 values take 5 MB.
MOST_SENT_VALUES = 640_000


def is_searchable(vec: Column | str, dimension: int = DIMENSION) -> Column:
    """True for a vector of exactly ``dimension`` values that are not all 0."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return v.isNotNull() & (F.size(v) == F.lit(dimension)) & F.exists(v, lambda x: x != F.lit(0.0))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared differences of two vectors, in double and in order of position."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y)), F.lit(0.0), lambda total, x: total + x)


def vector_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix; missing values are NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _exact(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    # Sequential (position-order) sum of squared differences, row by row.
    d = q.astype(np.float64) - c
    return np.cumsum(d * d, axis=1)[:, -1] if d.shape[1] else np.zeros(len(d))


def _rounded(scores: np.ndarray) -> np.ndarray:
    """Scores rounded half up to 6 decimals, as Spark rounds them; infinite ones come after all others, and NaN last."""
    out = np.round(scores, 6)
    with np.errstate(invalid="ignore"):
        shifted = scores * 1e6
        half = np.abs(shifted - np.floor(shifted) - 0.5) < np.maximum(1e-6, shifted * 1e-15)
    for i in np.flatnonzero(half & (scores < 1e9)):
        out[i] = float(Decimal(repr(float(scores[i]))).quantize(Decimal("0.000001"), ROUND_HALF_UP))
    return np.nan_to_num(out, nan=np.inf)


def places(*keys: np.ndarray) -> np.ndarray:
    """The place of each row among the equal rows before it; rows must be in order of the keys."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    starts = np.flatnonzero(new)
    return np.arange(len(new)) - np.repeat(starts, np.diff(np.append(starts, len(new))))


def _copies_left_out(items: np.ndarray, groups: np.ndarray | None, most: int) -> np.ndarray:
    """Positions without those copies of a vector that can't be among the best: all after the first ``most``, or after the first of a group."""
    rows = np.ascontiguousarray(items)
    _, kind = np.unique(rows.view(np.dtype((np.void, rows.shape[1] * rows.itemsize))).ravel(), return_inverse=True)
    if groups is None:
        order = np.argsort(kind, kind="stable")
        return np.sort(order[places(kind[order]) < most])
    order = np.lexsort((groups, kind))
    return np.sort(order[places(kind[order], groups[order]) == 0])


class _Best:
    """The best items found so far for a few requests: rows, positions, scores and rounded scores."""

    def __init__(self, requests, ks, items, groups, names, own, limits):
        self.requests, self.ks, self.items, self.groups, self.names, self.own = requests, ks, items, groups, names, own
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
        self.limits = limits.copy()

    def add(self, rows: np.ndarray, at: np.ndarray) -> None:
        """Measure the pairs exactly, keep the best, and lower the limits to what a further item has to reach."""
        if self.own is not None:
            other = self.names[at] != self.own[rows]
            rows, at = rows[other], at[other]
        for lo in range(0, len(rows), _PAIRS):
            r, p = rows[lo : lo + _PAIRS], at[lo : lo + _PAIRS]
            score = _exact(self.requests[r], self.items[p])
            self._keep(*(np.concatenate(both) for both in zip(self.found, (r, p, score, _rounded(score)), strict=True)))

    def _keep(self, row, at, score, value) -> None:
        good = value <= self.limits[row]
        row, at, score, value = row[good], at[good], score[good], value[good]
        if self.groups is None:
            order = np.lexsort((at, value, row))
        else:
            group = self.groups[at]
            order = np.lexsort((at, value, group, row))
            order = order[places(row[order], group[order]) == 0]
            order = order[np.lexsort((group[order], value[order], row[order]))]
        place = places(row[order]) if len(order) else order
        order, place = order[place < self.ks[row[order]]], place[place < self.ks[row[order]]]
        self.found = row[order], at[order], score[order], value[order]
        last = order[place == self.ks[row[order]] - 1]
        self.limits[row[last]] = value[last]


def nearest(
    requests: np.ndarray,
    ks: np.ndarray,
    items: np.ndarray,
    groups: np.ndarray | None = None,
    names: np.ndarray | None = None,
    own: np.ndarray | None = None,
    limits: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``ks`` nearest items of each request: request rows, item positions and exact scores.

    Items must be in order of their ids, which decides between equal rounded scores.
    With ``groups``, numbers in order of the groups' ids, only the best item of each
    group counts. Items whose ``names`` entry is a request's ``own`` are left out for it.
    ``limits`` holds the greatest rounded score of use to each request; it is lowered.

    Distances are first estimated by matrix products in single precision. Only pairs
    that may be among the best, whatever the estimate's error, are measured exactly.
    """
    limits = np.full(len(requests), np.inf) if limits is None else limits
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    if not len(requests) or not len(items):
        return nothing
    kept = _copies_left_out(items, groups, int(ks.max()) + (own is not None))
    with np.errstate(all="ignore"):
        size = np.einsum("ij,ij->i", items, items, dtype=np.float64)
        length = np.einsum("ij,ij->i", requests, requests, dtype=np.float64)
    plain = kept[size[kept] < _LONGEST]
    odd = kept[~(size[kept] < _LONGEST)]
    if groups is None:  # a vector with NaN is as far from everything as any other: the first ids win
        blank = np.isnan(items[odd]).any(axis=1)
        odd = np.append(odd[~blank], odd[blank][: int(ks.max()) + (own is not None)])
    table = np.empty((len(plain), items.shape[1] + 1), np.float32)
    table[:, :-1], table[:, -1] = items[plain], size[plain]
    longest = math.sqrt(size[plain].max()) if len(plain) else 0.0
    out = []
    usual = length < _LONGEST
    for some in (np.flatnonzero(usual), np.flatnonzero(~usual)):
        for lo in range(0, len(some), _REQUESTS):
            rows = some[lo : lo + _REQUESTS]
            best = _Best(requests[rows], ks[rows], items, groups, names, None if own is None else own[rows], limits[rows])
            if usual[rows[0]]:
                _search(best, table, plain, length[rows], longest)
            else:
                _measure_all(best, plain)
            _measure_all(best, odd)
            limits[rows] = best.limits
            out.append((rows[best.found[0]], best.found[1], best.found[2]))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _measure_all(best: _Best, at: np.ndarray) -> None:
    n = len(best.requests)
    for lo in range(0, len(at), step := max(1, _PAIRS // n)):
        some = at[lo : lo + step]
        best.add(np.repeat(np.arange(n), len(some)), np.tile(some, n))


def _search(best: _Best, table: np.ndarray, positions: np.ndarray, length: np.ndarray, longest: float) -> None:
    """Find the best among the items in ``table``, whose last column holds their squared lengths."""
    asked = np.ones((len(length), table.shape[1]), np.float32)
    asked[:, :-1] = -2.0 * best.requests
    # Rounding error of a product of up to some hundred values in single precision, and of the rounded limit.
    error = (table.shape[1] + 16) * 2.0**-24 * (np.sqrt(length) + longest) ** 2 + 1e-6
    space = np.empty(len(asked) * _FIRST, np.float32)

    def estimates(part: np.ndarray) -> np.ndarray:
        return np.matmul(asked, part.T, out=space[: len(asked) * len(part)].reshape(len(asked), len(part)))

    done, upto = 0, 64
    if np.isfinite(best.limits).all():  # from items seen before
        upto = len(table)
    elif best.groups is None and len(table) >= _FIRST:
        # The estimates of the first items already tell how near the best are at least.
        k = int(best.ks.max()) + (best.own is not None)
        if k < _FIRST:
            best.limits = np.minimum(best.limits, np.partition(estimates(table[:_FIRST]), k - 1, axis=1)[:, k - 1] + length + error)
            upto = _FIRST
    # Limits are lowered whenever the number of items seen has doubled.
    rows, at, waiting = [], [], 0
    while done < len(table):
        limit = (best.limits - length + error).astype(np.float32)
        while done < min(upto, len(table)) and waiting < _WAITING:
            part = table[done : min(done + _ITEMS, upto)]
            far = estimates(part)
            hit = np.flatnonzero(far.min(axis=1) <= limit)  # most requests have nothing near among so few items
            row, column = _true_places(far[hit] <= limit[hit, None])
            rows.append(hit[row])
            at.append(positions[done + column])
            waiting += len(row)
            done += len(part)
        best.add(np.concatenate(rows), np.concatenate(at))
        rows, at, waiting = [], [], 0
        upto = max(upto, 2 * done)


def _true_places(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of a mask's few true values; eight are looked at at once."""
    if mask.shape[1] % 8:
        return np.nonzero(mask)
    eights = np.flatnonzero(mask.view(np.uint64))
    which, place = np.nonzero(mask.reshape(-1, 8)[eights])
    return np.divmod(eights[which] * 8 + place, mask.shape[1])


def _scorer(req_id: str, req_vec: str, item_id: str, item_vec: str, group_col: str | None, exclude_self: bool, out_cols: list[str]):
    """A function that gives the best items of one table for the requests of another."""

    def score(reqs: pa.Table, items: pa.Table, limits: np.ndarray | None = None) -> pa.Table:
        items = items.take(pc.sort_indices(items[item_id]))
        groups = names = own = None
        if group_col:
            groups = pc.rank(items[group_col], tiebreaker="dense").to_numpy()
        if exclude_self:
            ids = pc.unique(items[item_id])
            names = pc.index_in(items[item_id], ids).to_numpy()
            own = pc.fill_null(pc.index_in(reqs[req_id], ids), -1).to_numpy()
        row, at, scores = nearest(vector_matrix(reqs[req_vec]), reqs["_k"].to_numpy(), vector_matrix(items[item_vec]), groups, names, own, limits)
        columns = {req_id: reqs[req_id].take(row), "_k": reqs["_k"].take(row), item_id: items[item_id].take(at)}
        if group_col:
            columns[group_col] = items[group_col].take(at)
            scores = np.where(np.isnan(scores), scores, _rounded(scores))
        return pa.table(columns | {"score": scores}).select(out_cols)

    return score


def _on_frames(score, out_cols: list[str]):
    def run(reqs: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if reqs.empty or items.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})
        return score(pa.Table.from_pandas(reqs, preserve_index=False), pa.Table.from_pandas(items, preserve_index=False)).to_pandas()

    return run


def _blocks(n_req: int, n_items: int, least_r: int, least_c: int, groups: int) -> tuple[int, int]:
    """Numbers of request and item blocks that give at least so many groups, unless the input is small.

    Each further item block costs a request about 15 times what a further request block
    costs an item: the search for its best starts anew there.
    """
    groups = min(groups, math.ceil(n_req / 64) * math.ceil(n_items / 1024))
    r = max(least_r, min(math.ceil(n_req / 64), round(math.sqrt(groups * 15 * n_req / n_items))), 1)
    c = max(least_c, min(math.ceil(groups / r), math.ceil(n_items / 1024)))
    return max(least_r, min(r, math.ceil(groups / c))), c


def _pack(most: int):
    """Rows as blocks of at most ``most``: an Arrow stream in one binary value."""

    def block(number: int, rows: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_table(rows.combine_chunks())
        packed = pa.array([sink.getvalue().to_pybytes()], pa.binary())
        return pa.record_batch({"_block": pa.array([number], pa.int32()), "_rows": packed})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n, number = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            while n >= most:
                rows = pa.Table.from_batches(waiting)
                yield block(number, rows[:most])
                waiting, n, number = rows[most:].to_batches(), n - most, number + 1
        if n:
            yield block(number, pa.Table.from_batches(waiting))

    return run


def meeting_blocks(requests: DataFrame, n_req: int, items: DataFrame, req_id: str, query_block: int, item_block: int) -> DataFrame:
    """Every block of requests with every block of items.

    Rows have the number of the request block in its task, and both blocks as Arrow streams. A
    task has few request blocks and meets the items block by block. Items are stored once,
    as every task reads them.
    """
    schema = "_block int, _rows binary"
    stored = reliable_checkpoint(items.mapInArrow(_pack(item_block), schema))
    tasks = 4 * items.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(n_req / query_block), min(tasks, math.ceil(n_req / 512)), 1)
    asked = requests.repartition(parts, req_id).mapInArrow(_pack(query_block), schema)
    asked = asked.select("_block", F.col("_rows").alias("_requests")).hint("shuffle_replicate_nl")
    return stored.select(F.col("_rows").alias("_items")).coalesce(max(1, tasks // parts)).crossJoin(asked)


def opened_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """The request block's number, the requests and the items of each row of :func:`meeting_blocks`."""
    for number, asked, stored in zip(batch["_block"].to_pylist(), batch["_requests"], batch["_items"], strict=True):
        yield number, pa.ipc.open_stream(asked.as_buffer()).read_all(), pa.ipc.open_stream(stored.as_buffer()).read_all()


def knn_join(
    requests: DataFrame,
    items: DataFrame,
    *,
    req_id: str,
    req_vec: str,
    item_id: str,
    item_vec: str,
    req_k: str | None = None,
    k: int = 10,
    match: list[str] | None = None,
    exclude_self: bool = False,
    group_col: str | None = None,
    max_k: int | None = None,
    query_block: int = 250_000,
    item_block: int = 250_000,
) -> DataFrame:
    """For each request, its nearest items: (req_id, rank, item_id, score).

    ``req_k`` names a per-request k column (else ``k`` for all). ``max_k`` is
    the greatest k that is asked for, if the caller knows it; else it is looked up. ``match`` columns must be equal on both sides (e.g. the
    embedding model); null match values never match. ``exclude_self`` skips the
    item whose id equals the request id. With ``group_col`` the ranking is over
    groups of items (e.g. contracts): each group scores as its best item
    (score rounded to 6 decimals) and ``item_id`` is the smallest id reaching
    it; the group column is returned too. Vectors must already be searchable
    (equal length within a match key, not all 0).
    """
    ship_package(requests.sparkSession)
    spark = requests.sparkSession
    match = list(match or [])
    kcol = F.col(req_k) if req_k else F.lit(int(k))
    reqs = requests.select(*match, req_id, req_vec, kcol.cast("int").alias("_k"))
    keep_items = [*match, item_id, item_vec] + ([group_col] if group_col else [])
    its = items.select(*keep_items)
    for m in match:
        reqs = reqs.where(F.col(m).isNotNull())
        its = its.where(F.col(m).isNotNull())

    id_types = {f.name: f.dataType for f in requests.schema.fields}
    item_types = {f.name: f.dataType for f in items.schema.fields}
    fields = [
        T.StructField(req_id, id_types[req_id]),
        T.StructField("_k", T.IntegerType()),
    ]
    if group_col:
        fields.append(T.StructField(group_col, item_types[group_col]))
    fields += [T.StructField(item_id, item_types[item_id]), T.StructField("score", T.DoubleType())]
    schema = T.StructType(fields)
    out_cols = [f.name for f in fields]

    n_req, most = reqs.agg(F.count(F.lit(1)), F.max("_k")).first()
    max_k = int(most or 0) if max_k is None else max_k
    n_items = its.count()
    final = [fields[0], T.StructField("rank", T.IntegerType())] + fields[2:]
    if n_req == 0 or n_items == 0:
        return spark.createDataFrame([], T.StructType(final))
    r_blocks, c_blocks = _blocks(n_req, n_items, math.ceil(n_req / query_block), math.ceil(n_items / item_block), 4 * spark.sparkContext.defaultParallelism)

    # Block keys must have one type on both sides for the cogroup to pair them.
    reqs = reqs.withColumn("_rb", F.pmod(F.xxhash64(req_id), F.lit(r_blocks)).cast("int")).withColumn(
        "_cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)))
    )
    its = its.withColumn("_cb", F.pmod(F.xxhash64(item_id), F.lit(c_blocks)).cast("int")).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(r_blocks - 1)))
    )
    # Fresh aliases on both sides, so inputs derived from one DataFrame do not
    # make the cogroup keys ambiguous.
    reqs = reqs.select(*[F.col(c).alias(c) for c in reqs.columns])
    its = its.select(*[F.col(c).alias(c) for c in its.columns])
    keys = [*match, "_rb", "_cb"]
    score = _scorer(req_id, req_vec, item_id, item_vec, group_col, exclude_self, out_cols)
    # A given number of partitions keeps blocks in tasks of their own: they take long, however small they are.
    parts = 2 * r_blocks * c_blocks
    reqs, its = reqs.repartition(parts, *keys), its.repartition(parts, *keys)
    local = reqs.groupBy(*keys).cogroup(its.groupBy(*keys)).applyInPandas(_on_frames(score, out_cols), schema)
    local = local.withColumn("score", F.coalesce("score", F.lit(float("nan"))))  # pandas hands NaN over as null
    return _ranked(local, req_id, item_id, group_col, max_k)


def _ranked(local: DataFrame, req_id: str, item_id: str, group_col: str | None, max_k: int) -> DataFrame:
    """The best of what tasks have found for each request, ranked from 1."""
    rank_id = group_col or item_id
    if group_col:
        # One row per (request, group): the best over blocks.
        local = local.groupBy(req_id, "_k", group_col).agg(F.min(F.struct("score", item_id)).alias("_b")).select(
            req_id, "_k", group_col, F.col(f"_b.{item_id}").alias(item_id), F.col("_b.score").alias("score")
        )
    w = Window.partitionBy(req_id).orderBy(F.round("score", 6).asc(), F.col(rank_id).asc())
    ranked = local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(max_k)))
    ranked = ranked.where(F.col("rank") <= F.col("_k"))
    cols = [req_id, F.col("rank").cast("int").alias("rank")]
    if group_col:
        cols.append(group_col)
    return ranked.select(*cols, item_id, "score")


def few_requests(requests: DataFrame, vec: str) -> pd.DataFrame | None:
    """All requests as a pandas table, if their vectors are few enough to travel with each task, else None."""
    size = requests.select(F.size(vec)).first()
    most = MOST_SENT_VALUES // max(1, size[0] if size else 1)
    rows = requests.limit(most + 1).toPandas()
    return rows if len(rows) <= most else None


def _scan(reqs: pa.Table, match: list[str], score):
    """Score the items of one task, a bounded number at once, for the requests with the same match values."""
    keys = reqs.select(match).group_by(match).aggregate([]).to_pylist() if match else [{}]

    def same(table: pa.Table, key: dict) -> pa.Table:
        for name, value in key.items():
            table = table.filter(pc.equal(table[name], value))
        return table

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(key, some := same(reqs, key), np.full(len(some), np.inf)) for key in keys]

        def hits(gathered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = pa.Table.from_batches(gathered)
            for key, some, limits in asked:  # later items must be as near as those already found
                yield from score(some, same(items, key), limits).to_batches()

        gathered, n = [], 0
        for batch in batches:
            gathered.append(batch)
            n += len(batch)
            if n >= _GATHERED:
                yield from hits(gathered)
                gathered, n = [], 0
        if n:
            yield from hits(gathered)

    return run


def knn_scan(
    requests: pd.DataFrame,
    items: DataFrame,
    *,
    req_id: str,
    req_vec: str,
    req_k: str,
    item_id: str,
    item_vec: str,
    match: list[str] | None = None,
) -> DataFrame:
    """As :func:`knn_join`, for few requests (see :func:`few_requests`): (req_id, rank, item_id, score).

    Items are scored where they are read. Only each task's hits are shuffled, at
    most k for each request.
    """
    spark = items.sparkSession
    ship_package(spark)
    match = list(match or [])
    reqs = requests[[*match, req_id, req_vec, req_k]].rename(columns={req_k: "_k"}).dropna(subset=match)
    id_type = items.schema[item_id].dataType
    fields = [T.StructField(req_id, T.LongType()), T.StructField("_k", T.IntegerType()), T.StructField(item_id, id_type), T.StructField("score", T.DoubleType())]
    out_cols = [f.name for f in fields]
    most = int(reqs["_k"].max()) if len(reqs) else 0
    if not most:
        return spark.createDataFrame([], T.StructType([fields[0], T.StructField("rank", T.IntegerType()), *fields[2:]]))
    columns = {name: pa.array(reqs[name]) for name in match}
    columns |= {req_id: pa.array(reqs[req_id], pa.int64()), "_k": pa.array(reqs["_k"], pa.int32()), req_vec: pa.array(list(reqs[req_vec]), pa.list_(pa.float64()))}
    score = _scorer(req_id, req_vec, item_id, item_vec, None, False, out_cols)
    local = items.select(*match, item_id, item_vec).mapInArrow(_scan(pa.table(columns), match, score), T.StructType(fields))
    return _ranked(local, req_id, item_id, None, most)
