"""Versioned collections: reruns, failed publishes, incomplete versions, lake prefixes."""

import os

import pytest
from pyspark.sql import functions as F
from contractlens.sources.lake import load_lake_prefix


def _rows(spark, n=20):
    return spark.range(n).select(
        F.concat(F.lit("c_chunk_"), F.col("id").cast("string")).alias("chunk_id"),
        F.col("id").cast("int").alias("chunk_index"),
        F.lit("text").alias("content"),
    )


def test_lake_prefix_reads_every_part_file(spark, tmp_path):
    prefix = str(tmp_path / "lake")
    df = spark.createDataFrame(
        [(f"c{i}", "a", float(i), "LOW", "t") for i in range(30)],
        "contract_id string, agency_name string, estimated_value double, risk_level string, cleaned_content string",
    )
    df.where("estimated_value < 10").repartition(3).write.parquet(f"{prefix}/a")
    df.where("estimated_value >= 10").repartition(2).write.parquet(f"{prefix}/b/c")
    (tmp_path / "lake" / "notes.txt").write_text("not parquet")
    assert sorted(r[0] for r in load_lake_prefix(spark, prefix).collect()) == sorted(f"c{i}" for i in range(30))
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").write_text("")
    with pytest.raises(FileNotFoundError):
        load_lake_prefix(spark, str(tmp_path / "empty"))


def test_lake_files_of_different_types_load(spark, tmp_path):
    row = "'{0}' AS contract_id, 'a' AS agency_name, {1}'LOW' AS risk_level, 't' AS cleaned_content"
    amounts = {"double": "1.5D AS estimated_value, ", "decimal": "CAST(2.25 AS DECIMAL(18,2)) AS estimated_value, ", "int": "3 AS estimated_value, ", "none": ""}
    for name, amount in amounts.items():
        spark.sql(f"SELECT {row.format(name, amount)}").write.parquet(str(tmp_path / "lake" / name))
    got = load_lake_prefix(spark, str(tmp_path / "lake"))
    assert {r["contract_id"]: r["estimated_value"] for r in got.collect()} == {"double": 1.5, "decimal": 2.25, "int": 3.0, "none": None}
    spark.sql(f"SELECT {row.format('bad', 'true AS estimated_value, ')}").write.parquet(str(tmp_path / "lake" / "wrong"))
    with pytest.raises(ValueError, match="wrong.*estimated_value is boolean"):
        load_lake_prefix(spark, str(tmp_path / "lake"))
