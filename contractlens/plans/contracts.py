"""Contract cleaning and reporting jobs over a folder of Parquet tables.

Each job takes the session and the folder holding the input tables and returns
a DataFrame. Jobs with a sink write it under the session's shared work folder
and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import clauses, cleaning, reports, sketches, versions
from contractlens.operators.order_contracts import order_contracts
from contractlens.schemas import CONTRACTS_RAW
from contractlens.session import read_table, work_root
from contractlens.sources.lake import read_processed, write_processed

RAW_CONTRACT_COLUMNS = ["contract_id", "agency_name", "raw_content"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contracts_raw", CONTRACTS_RAW)


def processed_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed contracts, computed (not written) from contracts_raw."""
    return cleaning.clean_contracts(_raw(spark, tables_dir).select(*RAW_CONTRACT_COLUMNS))


def clean_contracts(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean every raw contract and replace the processed contracts table.

    Writes Parquet to ``output_path`` (default: ``processed_contracts`` in the
    shared work folder) and returns the table as written.
    """
    path = output_path or f"{work_root(spark)}/processed_contracts"
    write_processed(processed_contracts(spark, tables_dir), path)
    return read_processed(spark, path)


def clean_contracts_exact_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with exact decimal(18,2) amounts and exact tier bounds."""
    return cleaning.clean_contracts(_raw(spark, tables_dir).select(*RAW_CONTRACT_COLUMNS), exact_money=True)


def clean_text_keep_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text that keeps letters, marks and numbers of every script."""
    return cleaning.clean_text_keep_accents(_raw(spark, tables_dir))


def extract_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leftmost amount as text, float32 value and exact decimal."""
    return cleaning.extract_amounts(_raw(spark, tables_dir))


def contract_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text paired with typed metadata: the indexing job's documents."""
    return cleaning.to_documents(processed_contracts(spark, tables_dir))


def clean_order_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning rules applied to short contracts derived from orders."""
    raw = order_contracts(
        read_table(spark, tables_dir, "orders"),
        read_table(spark, tables_dir, "customer"),
        read_table(spark, tables_dir, "nation"),
    )
    return cleaning.clean_contracts(raw)


def latest_contract_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published version of each contract, with row and version counts."""
    return versions.latest_versions(_raw(spark, tables_dir), with_counts=True)


def dedupe_raw_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows with their number of copies."""
    return versions.dedupe_rows(_raw(spark, tables_dir))


def duplicate_contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract ids on several rows: exact re-reads versus versions."""
    return versions.duplicate_contract_report(_raw(spark, tables_dir))


def tier_changes_between_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First versus last version's amount and tier for multi-version contracts."""
    return versions.tier_changes(_raw(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.current_contracts(_raw(spark, tables_dir))


def agency_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts per agency and tier: count, total and maximum value."""
    return reports.agency_risk_summary(_current(spark, tables_dir))


def agency_summary_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts per agency with spellings merged."""
    return reports.agency_summary_normalized(_current(spark, tables_dir))


def top_contracts_per_agency(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each agency's n largest current contracts."""
    return reports.top_contracts_per_agency(_current(spark, tables_dir), n)


def monthly_value_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per publication month and tier, each contract once."""
    return reports.monthly_value_by_tier(_current(spark, tables_dir))


def agency_value_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's share and rank of monthly contracted value, current versions."""
    return reports.agency_value_share_by_month(_current(spark, tables_dir))


def daily_contract_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts per publication day, with late arrivals."""
    return reports.daily_contract_counts(_current(spark, tables_dir))


def extract_contract_clauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object, contractor, process number, term and signing date of every notice."""
    return clauses.extract_clauses(_raw(spark, tables_dir))


def contractor_share_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's contracted value split by contractor, current versions."""
    current = versions.current_contracts(_raw(spark, tables_dir), contractor=clauses.clause("raw_content", "contractor"))
    return clauses.contractor_shares(current)


def risk_tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier split of the processed table, repeats included."""
    return reports.risk_tier_distribution(processed_contracts(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate value percentiles per agency."""
    return sketches.approx_value_quantiles(processed_contracts(spark, tables_dir))


def approx_agency_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies on at least one percent of raw rows, in one bounded pass."""
    return sketches.approx_heavy_hitters(_raw(spark, tables_dir))


def approx_distinct_contracts_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct contract ids per agency."""
    return sketches.approx_distinct_contracts(_raw(spark, tables_dir))


def contracts_without_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts whose amount cannot be read, for manual review."""
    return reports.contracts_without_amount(_raw(spark, tables_dir))


def ingestion_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the raw feed."""
    return reports.ingestion_quality_report(_raw(spark, tables_dir))


def cleaning_char_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters removed by cleaning, per contract."""
    return reports.cleaning_char_loss(_raw(spark, tables_dir))


def multi_amount_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts stating more than one amount."""
    return reports.multi_amount_contracts(_raw(spark, tables_dir))


def late_contract_arrivals(spark: SparkSession, tables_dir: str, max_delay_days: float = 7) -> DataFrame:
    """Contracts received long after publication."""
    return reports.late_contract_arrivals(_raw(spark, tables_dir), max_delay_days)


def agency_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency spellings grouped under one key with a canonical spelling."""
    return reports.agency_name_variants(_raw(spark, tables_dir))


def amount_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How amounts are spelled and which spellings extraction reads."""
    return reports.amount_format_profile(_raw(spark, tables_dir))


def top_search_queries(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Most frequent search questions after folding."""
    return reports.top_search_queries(read_table(spark, tables_dir, "search_log"), n)

