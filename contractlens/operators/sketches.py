"""Approximate aggregates with bounded memory per task.

Quantiles and distinct counts use Spark's mergeable sketches (GK summaries and
HyperLogLog++), which combine map-side. Heavy hitters use a Misra-Gries summary
per partition: each task keeps at most ``counters`` names whatever the input
size, and the partial summaries merge by summing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.session import reliable_checkpoint, ship_package


def approx_value_quantiles(processed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of contract value per agency.

    ``percentile_approx`` keeps a GK summary per group: rank error is at most
    n / accuracy, far inside the one-percent band a dashboard needs.
    """
    q = F.percentile_approx("estimated_value", [0.5, 0.9, 0.99], accuracy)
    return (
        processed.where(F.col("agency_name").isNotNull())
        .groupBy("agency_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            "agency_name",
            "n_rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_contracts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contract ids per agency (HyperLogLog++)."""
    return (
        raw.where(F.col("agency_name").isNotNull() & F.col("contract_id").isNotNull())
        .groupBy("agency_name")
        .agg(F.approx_count_distinct("contract_id", rsd).alias("est_distinct"))
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, int] = {}
        total = 0
        for batch in batches:
            names = batch["agency_name"]
            names = names[names.notna()]
            total += len(names)
            # Pre-count the batch, then fold the counts into the summary; the
            # decrement step is applied in bulk, which keeps the summary's
            # guarantee (each count is underestimated by at most total/(k+1)).
            for name, n in names.value_counts(sort=False).items():
                summary[name] = summary.get(name, 0) + int(n)
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        rows = [(k, v, 0) for k, v in summary.items()] + [(None, 0, total)]
        yield pd.DataFrame(rows, columns=["agency_name", "count", "rows"])

    return summarize


def approx_heavy_hitters(raw: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Agencies on at least ``support`` of the rows, with counts within ``error``.

    Each partition keeps at most k = 2/error counters, so estimates are low by at
    most N/(k+1) < error*N/2. Reporting estimates at or above
    (support - error/2)*N therefore includes every agency at ``support`` and
    excludes every agency below ``support - error``.
    """
    counters = int(math.ceil(2.0 / error))
    ship_package(raw.sparkSession)
    summaries = raw.select("agency_name").mapInPandas(
        _misra_gries(counters), "agency_name string, count long, rows long"
    )
    # The merged summaries are small (counters per partition at most); they are
    # checkpointed so the total row count and the report come from one pass.
    merged = reliable_checkpoint(
        summaries.groupBy("agency_name").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    )
    total = merged.where(F.col("agency_name").isNull()).select("rows").first()
    n = int(total["rows"]) if total is not None and total["rows"] is not None else 0
    threshold = (support - error / 2.0) * n
    return merged.where(F.col("agency_name").isNotNull() & (F.col("count") >= F.lit(threshold))).select(
        "agency_name", F.col("count").alias("est_count")
    )
