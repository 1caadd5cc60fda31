"""JSON Lines contract feeds: strict line classification and reading.

A feed line is blank (empty or whitespace only, skipped), one strict JSON
object (its three fields are taken), or malformed (kept as an all-null row).
"Strict" means standard JSON: double-quoted strings, no NaN or Infinity, one
value per line and it is an object, nothing after it. Spark's JSON reader is
lenient about some of these (a top-level array, text after the object), so the
strictness check is a small vectorised Python helper per line, while decoding
the fields stays in Spark's ``from_json`` with the fixed three-string schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from contractlens.schemas import RAW_CONTRACT
from contractlens.session import ship_package

# Blank: empty or only Unicode whitespace (Java's White_Space class).
_BLANK = r"(?U)^\s*$"

_SHAPE = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("id_is_string", T.BooleanType()),
        T.StructField("text_is_string", T.BooleanType()),
    ]
)


def _reject_constant(token: str):
    raise ValueError(f"not standard JSON: {token}")


def _shape(line: str | None) -> tuple[bool, bool, bool]:
    if line is None:
        return (False, False, False)
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, RecursionError):  # also what is nested too deeply to be a contract
        return (False, False, False)
    if not isinstance(value, dict):
        return (False, False, False)
    return (True, isinstance(value.get("contract_id"), str), isinstance(value.get("raw_content"), str))


@pandas_udf(_SHAPE)
def _json_shape(lines: pd.Series) -> pd.DataFrame:
    shapes = [_shape(v) for v in lines]
    return pd.DataFrame(shapes, columns=["is_object", "id_is_string", "text_is_string"])


def strip_bom(line: Column) -> Column:
    """The line without one leading U+FEFF."""
    return F.regexp_replace(line, "^﻿", "")


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``shape`` (is_object, id_is_string, text_is_string) and
    the decoded ``contract_id``, ``agency_name``, ``raw_content`` (null unless
    the line is one strict JSON object)."""
    ship_package(lines.sparkSession)
    line = F.col(line_col)
    body = strip_bom(line)
    blank = line.isNull() | line.rlike(_BLANK)
    with_shape = lines.withColumn("blank", blank).withColumn(
        "shape", F.when(~F.col("blank"), _json_shape(body))
    )
    fields = F.from_json(body, RAW_CONTRACT)
    ok = F.coalesce(F.col("shape.is_object"), F.lit(False))
    return with_shape.withColumn("_fields", F.when(ok, fields)).select(
        "*",
        F.col("_fields.contract_id").alias("contract_id"),
        F.col("_fields.agency_name").alias("agency_name"),
        F.col("_fields.raw_content").alias("raw_content"),
    ).drop("_fields")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (recursively), LF-separated."""
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .withColumnRenamed("value", "line")
    )


def read_contract_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Raw contracts from JSON Lines files with the fixed three-string schema.

    Blank lines give nothing; every other line gives one row, with
    ``malformed`` true (and null fields) when it is not one strict JSON object.
    A missing field or JSON null gives null; a non-string value gives its JSON
    text. Text is not trimmed or changed.
    """
    classified = classify_lines(read_line_files(spark, path)).where(~F.col("blank"))
    return classified.select(
        "contract_id", "agency_name", "raw_content", (~F.col("shape.is_object")).alias("malformed")
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that cannot become a usable contract row, with one reason.

    Blank lines are skipped, not quarantined. Reasons, first that applies:
    'malformed', 'missing_id' (absent, null or not a string), 'missing_text'.
    """
    c = classify_lines(lines).where(~F.col("blank"))
    reason = (
        F.when(~F.col("shape.is_object"), "malformed")
        .when(~F.col("shape.id_is_string"), "missing_id")
        .when(~F.col("shape.text_is_string"), "missing_text")
    )
    return c.select("source_file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, blank, strict objects, malformed, repeated lines."""
    c = classify_lines(lines)
    per_file = c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
        F.count(F.when(~F.col("blank") & F.col("shape.is_object"), 1)).alias("n_objects"),
        F.count(F.when(~F.col("blank") & ~F.col("shape.is_object"), 1)).alias("n_malformed"),
        F.max("line_no").alias("max_line_no"),
    )
    distinct_lines = (
        c.where(~F.col("blank"))
        .groupBy("source_file", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("source_file")
        .agg((F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"))
    )
    return per_file.join(distinct_lines, "source_file", "left").select(
        "source_file", "n_lines", "n_blank", "n_objects", "n_malformed",
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("long").alias("n_repeated"), "max_line_no",
    )
