"""Files of token ids, written in document order and packed by a code made for the corpus.

A folder holds three Parquet tables, which Spark reads from any store:

* ``tokens``: a row for each document, in ascending doc_id order over the shards and
  within them: ``shard``, ``doc_id``, ``start`` (ids of the shard before it),
  ``n_tokens``, ``packed`` (its ids) and ``blocks`` (bits of each 128 ids, as unsigned
  16-bit integers). A document, and each block of it, is decoded on its own.
* ``code``: the length in bits of each id's code, from counts over all documents.
* ``shards``: how many ids come before each shard. It is written last, so a folder
  without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contractlens.llm.groups import partitions
from contractlens.llm.huffman import Code, code_lengths
from contractlens.llm.tokens import batches_of
from contractlens.llm.word_tokens import word_encoder
from contractlens.session import work_path

IDS = 1 << 17  # handled at once


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column end to end, and its rows' offsets."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _portions(batch: pa.RecordBatch, size: int = IDS) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of about ``size`` ids; a longer document makes its own."""
    ends = np.cumsum(batch["n_tokens"].to_numpy())
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size, side="right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def encode_documents(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Rows (doc_id, n_tokens, ids): the ids of each whole text, then the id ``end``.

    ``ids`` holds unsigned little-endian integers of 16 bits if the vocabulary
    allows it, else of 32.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        kind = np.uint16 if max(encoder.size, end + 1) <= 1 << 16 else np.uint32
        for whole in batches:
            for batch in batches_of(whole, "text", 8 << 20):
                ids, rows = encoder.column(batch["text"])
                ids = np.insert(ids.astype(kind), rows[1:], end)
                rows = rows + np.arange(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.diff(rows)), _binary(ids.view(np.uint8), rows * ids.itemsize)], ["doc_id", "n_tokens", "ids"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, n_tokens long, ids binary")


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, _ = _joined(batch["ids"])
    count = batch["n_tokens"].to_numpy()
    return data.view(np.uint16 if len(data) == 2 * count.sum() else np.uint32), np.append(0, np.cumsum(count))


def count_ids(encoded: DataFrame) -> DataFrame:
    """Rows (id, n): how often each id occurs in all documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for whole in batches:
            for batch in _portions(whole, 8 * IDS):
                found = np.bincount(_ids_of(batch)[0], minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return encoded.select("n_tokens", "ids").mapInArrow(work, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, tokenizer: str, end: int, folder: str, limit: int = 16) -> None:
    """Write the ids of all documents (doc_id, text) to a new ``folder``, each document ended by the id ``end``.

    ``tokenizer`` is the path, on every machine, of a tokenizer file (.json) that
    drops white space. Null texts count as empty. Documents of equal doc_id, or of
    none (these come first), are ordered by their contents. No code exceeds ``limit``
    bits unless the number of different ids needs more. Other columns are not stored.
    """
    spark = documents.sparkSession
    path = work_path(spark, "token-ids")
    encode_documents(documents, tokenizer, end).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)

    counts = count_ids(encoded).toPandas()  # one row for each id of the vocabulary at most
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total, limit)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, before = Code(lengths), 0
        for whole in batches:
            for batch in _portions(whole):
                ids, rows = _ids_of(batch)
                packed, offsets, bits, blocks = code.pack(ids, rows)
                columns = [batch["doc_id"], pa.array(before + rows[:-1]), batch["n_tokens"], _binary(packed, offsets), _binary(bits.view(np.uint8), blocks * 2)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "packed", "blocks"])
                before += len(ids)

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = encoded.repartitionByRange(partitions(documents), "doc_id", "n_tokens", F.xxhash64("ids")).sortWithinPartitions("doc_id", "n_tokens", F.xxhash64("ids"), "ids")
    rows = rows.mapInArrow(pack, f"doc_id {kind}, start long, n_tokens long, packed binary, blocks binary").withColumn("shard", F.spark_partition_id())
    rows.write.parquet(f"{folder}/tokens")
    code = [(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")
    sizes = spark.read.parquet(f"{folder}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # a row for each shard
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of a folder of token files.

    ``start`` counts the ids of all documents before; ``ids`` holds unsigned
    little-endian 32-bit integers. A folder that was not written to its end is an error.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"]] = code["bits"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for whole in batches:
            for batch in _portions(whole):
                count = batch["n_tokens"].to_numpy()
                packed, offsets = _joined(batch["packed"])
                ids = code.unpack(packed, offsets, _joined(batch["blocks"])[0].view(np.uint16), count)
                columns = [batch["doc_id"], batch["start"], batch["n_tokens"], _binary(ids.view(np.uint8), np.append(0, np.cumsum(count)) * 4)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    tokens = spark.read.parquet(f"{folder}/tokens").join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("first"))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "packed", "blocks").mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")
