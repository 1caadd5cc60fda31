"""Jobs over raw JSON Lines feeds: reading, cleaning, quarantine, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators.cleaning import clean_contracts
from contractlens.session import read_table, work_root
from contractlens.sources import jsonlines
from contractlens.operators.upsert import cleaned_batch, merge_batch
from contractlens.sources.collection import open_version, update_collection
from contractlens.sources.lake import read_processed, write_processed
from contractlens.sources.versioned import open_latest, write_version


def read_contract_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Raw contracts, one per non-blank line, flagged when malformed."""
    return jsonlines.read_contract_jsonl(spark, input_path)


def clean_contract_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The whole cleaning job from JSON Lines files to the processed Parquet table.

    Malformed lines are kept as all-null rows (which the cleaning rates LOW at
    0.0), blank lines give nothing; the output replaces any earlier one.
    """
    raw = jsonlines.read_contract_jsonl(spark, input_path).select("contract_id", "agency_name", "raw_content")
    write_processed(clean_contracts(raw), output_path)
    return read_processed(spark, output_path)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Feed lines that cannot become a usable contract, written to their own table."""
    path = output_path or f"{work_root(spark)}/quarantined_lines"
    jsonlines.quarantine_lines(read_table(spark, tables_dir, "contract_lines")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: line counts by kind and repeated lines."""
    return jsonlines.feed_file_summary(read_table(spark, tables_dir, "contract_lines"))


def upsert_processed_contracts(spark: SparkSession, batch: DataFrame, root: str, name: str = "processed_upsert") -> DataFrame:
    """Merge one batch of raw contracts into the processed table ``name``.

    Only files that hold a contract of the batch are written anew. The result is a new
    version (readers keep seeing the previous one until it is complete) and is
    returned, without raw_content.
    """
    incoming = cleaned_batch(batch)
    if open_latest(spark, root, name) is None:
        path = write_version(merge_batch(None, incoming), root, name)
    else:
        path = update_collection(incoming.select("contract_id"), "contract_id", lambda stored: merge_batch(stored, incoming), root, name)
    return open_version(spark, path).drop("raw_content")
