"""The cleaning stage: raw contracts to the processed contracts table.

One narrow projection over the input: no shuffle, no Python, so the whole
stage runs inside whole-stage codegen and scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions import amounts as A
from contractlens.functions.text import clean_text
from contractlens.schemas import PROCESSED_COLUMNS


def clean_contracts(raw: DataFrame, exact_money: bool = False) -> DataFrame:
    """Normalise text, take the first amount, assign a risk tier.

    Every input row gives one output row (repeats and null rows are kept). The
    amount is read from the raw text, before cleaning deletes the '$'. With
    ``exact_money`` the value is decimal(18,2) instead of a float32-rounded
    double, so tier bounds are compared exactly.
    """
    value = A.estimated_value_exact("raw_content") if exact_money else A.estimated_value("raw_content")
    return raw.select(
        "contract_id",
        "agency_name",
        value.alias("estimated_value"),
        F.col("raw_content").alias("_raw"),
    ).select(
        "contract_id",
        "agency_name",
        "estimated_value",
        A.risk_level("estimated_value").alias("risk_level"),
        clean_text("_raw").alias("cleaned_content"),
    ).select(*PROCESSED_COLUMNS)


def clean_text_keep_accents(raw: DataFrame) -> DataFrame:
    """Cleaned text that keeps letters, marks and digits of every script."""
    return raw.select("contract_id", clean_text("raw_content", keep_accents=True).alias("cleaned_content"))


def extract_amounts(raw: DataFrame) -> DataFrame:
    """The leftmost amount as text, as the float32 value tiers use, and exact."""
    text = A.amount_text("raw_content")
    return raw.select("contract_id", text.alias("amount_text")).select(
        "contract_id",
        "amount_text",
        A.amount_float("amount_text").alias("amount_float"),
        A.amount_exact("amount_text").alias("amount_exact"),
    )


def to_documents(processed: DataFrame) -> DataFrame:
    """Pair cleaned text with typed metadata; null or empty text gives no document."""
    return processed.where(F.length("cleaned_content") > 0).select(
        F.col("cleaned_content").alias("content"),
        F.struct(
            F.col("contract_id").cast("string").alias("contract_id"),
            F.col("agency_name").cast("string").alias("agency_name"),
            F.col("estimated_value").cast("double").alias("estimated_value"),
            F.col("risk_level").cast("string").alias("risk_level"),
        ).alias("metadata"),
    )
