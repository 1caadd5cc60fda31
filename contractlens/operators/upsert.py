"""Merging batches of raw contracts into a processed table keyed by contract id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions import amounts as A
from contractlens.functions.text import clean_text

UPSERT_COLUMNS = [
    "contract_id", "agency_name", "estimated_value", "risk_level", "cleaned_content",
    "published_at", "received_at", "raw_content",
]


def cleaned_batch(raw_batch: DataFrame) -> DataFrame:
    """A batch of raw contracts cleaned as the cleaning job does, keeping the
    columns the merge rule compares; rows without a contract id are left out."""
    rows = raw_batch.where(F.col("contract_id").isNotNull())
    return rows.select(
        "contract_id",
        "agency_name",
        A.estimated_value("raw_content").alias("estimated_value"),
        clean_text("raw_content").alias("cleaned_content"),
        "published_at",
        "received_at",
        "raw_content",
    ).withColumn("risk_level", A.risk_level("estimated_value")).select(*UPSERT_COLUMNS)


def merge_batch(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after merging ``batch`` (cleaned rows) into ``stored``.

    Per contract id the row with the greatest received_at wins, then the
    greatest raw_content (null lowest); identical rows change nothing, so
    merging a batch twice gives the same table. An aggregation keyed by
    contract id (``max`` of an ordered struct), combined map-side.
    """
    rows = batch.select(*UPSERT_COLUMNS) if stored is None else stored.select(*UPSERT_COLUMNS).unionByName(
        batch.select(*UPSERT_COLUMNS)
    )
    order = F.struct(
        "received_at", "raw_content", "published_at", "agency_name",
        "estimated_value", "risk_level", "cleaned_content",
    )
    merged = rows.groupBy("contract_id").agg(F.max(order).alias("w"))
    return merged.select(
        "contract_id",
        *[F.col(f"w.{c}").alias(c) for c in UPSERT_COLUMNS if c != "contract_id"],
    ).select(*UPSERT_COLUMNS)
