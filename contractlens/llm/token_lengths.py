"""Token totals for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.llm import tokens
from contractlens.llm.groups import stored

BAND = 256  # lengths that are summed within one window


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (length, documents): how many documents (text) encode to so many tokens.

    ``vocabulary`` is the path, on every machine, of a byte-level BPE rank file
    (.tiktoken). Whole texts are encoded; null and empty ones have length 0.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.subword_encoder(vocabulary)
        for batch in batches:
            sizes = [len(tokens.subword_ids(encode, text.as_py() or "")) for text in batch["text"]]
            length, number = np.unique(np.array(sizes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(number)], ["length", "documents"])

    found = documents.select("text").mapInArrow(work, "length long, documents long")
    return found.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length holds, by suffix sums of the histogram.

    Per length: ``documents`` of it; ``longer`` ones; ``tokens_total`` of all
    documents; ``tokens_kept`` when each document is cut to this many tokens;
    ``quantile``, the share of documents that fit. Between two lengths a and b,
    a limit x keeps ``tokens_kept(a) + (x - a) * longer(a)``, so the rows answer
    every limit. An empty table gives no rows.
    """
    histogram = stored(histogram, "lengths")  # it is read several times, and made from all texts
    rows = histogram.withColumn("band", F.floor(F.col("length") / BAND)).withColumn("tokens", F.col("length") * F.col("documents"))
    after = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)  # over one row for each band
    above = rows.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    above = above.select("band", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("above_d"), F.coalesce(F.sum("t").over(after), F.lit(0)).alias("above_t"))
    total = rows.agg(F.sum("documents").alias("all_d"), F.sum("tokens").alias("all_t"))
    inside = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("above_d") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    beyond = F.col("above_t") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        rows.join(above, "band")
        .withColumns({"longer": longer, "beyond": beyond})
        .join(F.broadcast(total))
        .select(
            "length",
            "documents",
            "longer",
            F.col("all_t").alias("tokens_total"),
            (F.col("all_t") - F.col("beyond") + F.col("length") * F.col("longer")).alias("tokens_kept"),
            (1 - F.col("longer") / F.col("all_d")).alias("quantile"),
        )
    )
