"""Versions, repeats and corrections in the raw contract feed.

All of these are aggregations keyed by contract id or by the whole row.
Choosing a version is an aggregate (``max`` of an ordered struct), not a
window, so Spark combines map-side and a repeated id never gathers its rows in
one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.functions import amounts as A
from contractlens.session import reliable_table

# Up to this many contract ids are broadcast (about 20 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

RAW_COLUMNS = ["contract_id", "agency_name", "raw_content", "published_at", "received_at", "source_file"]


def _n_values_null_as_one(column: str):
    # Distinct values where a null counts as one more value.
    return F.count_distinct(column) + F.max(F.when(F.col(column).isNull(), 1).otherwise(0))


def latest_versions(raw: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per non-null contract id: its latest published version.

    The version is the greatest (published_at, received_at, raw_content), with
    nulls lowest; struct ordering in Spark puts nulls first, so ``max`` of the
    struct is exactly that choice. ``with_counts`` adds n_rows and n_versions.
    """
    aggs = [F.max(F.struct("published_at", "received_at", "raw_content", "agency_name")).alias("v")]
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("n_rows"), _n_values_null_as_one("raw_content").alias("n_versions")]
    grouped = raw.where(F.col("contract_id").isNotNull()).groupBy("contract_id").agg(*aggs)
    cols = [
        "contract_id",
        F.col("v.agency_name").alias("agency_name"),
        F.col("v.raw_content").alias("raw_content"),
        F.col("v.published_at").alias("published_at"),
        F.col("v.received_at").alias("received_at"),
    ]
    if with_counts:
        cols += ["n_rows", "n_versions"]
    return grouped.select(*cols)


def current_contracts(raw: DataFrame, **derived: Column) -> DataFrame:
    """Latest version of each contract with its estimated value and risk tier.

    ``derived`` adds columns computed from the raw row. All of them are computed
    before the shuffle, which then carries a 64-bit digest in place of the text.
    The outcome is stored. Only if some contracts' latest rows tie in both times
    but differ in text are those looked up again, to choose by the text itself.
    """
    spark = raw.sparkSession
    derived = {"estimated_value": A.estimated_value("raw_content"), **derived}
    kept = ["agency_name", *derived]
    times = ["published_at", "received_at"]
    named = [c.alias(name) for name, c in derived.items()]
    text = F.when(F.col("raw_content").isNotNull(), F.xxhash64("raw_content"))
    rows = raw.where(F.col("contract_id").isNotNull()).select("contract_id", *times, "agency_name", *named, text.alias("_text"))
    # The greatest and the least digest among the latest rows differ only if their texts do.
    newest = rows.groupBy("contract_id").agg(
        F.max(F.struct(*times, "_text", *kept)).alias("v"),
        F.max(F.struct(*times, F.bitwise_not("_text").alias("_text"))).alias("w"),
    )
    tied = F.coalesce(F.col("v._text") != F.bitwise_not(F.col("w._text")), F.lit(False))
    newest = reliable_table(
        spark, newest.select("contract_id", *[F.col(f"v.{c}").alias(c) for c in times + kept], tied.alias("_tied")), "current-contracts"
    )
    current = newest.where(~F.col("_tied")).drop("_tied")
    unclear = newest.where("_tied").select("contract_id")
    n_unclear = unclear.count()
    if n_unclear:
        ids = F.broadcast(unclear) if n_unclear <= BROADCAST_IDS else unclear
        chosen = latest_versions(raw.join(ids, "contract_id", "left_semi"))
        current = current.unionByName(chosen.select("contract_id", *times, "agency_name", *named))
    return current.withColumn("risk_level", A.risk_level("estimated_value"))


def row_digest() -> Column:
    """SHA-256 of all six raw columns (nulls kept distinct): a row's identity.

    Grouping by the digest instead of the columns keeps long texts out of the
    shuffle when only counts of distinct rows are needed. Times count to the
    microsecond.
    """
    values = [F.unix_micros(c).alias(c) if c.endswith("_at") else F.col(c) for c in RAW_COLUMNS]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all six columns, nulls equal) with its copy count."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_contract_report(raw: DataFrame) -> DataFrame:
    """Contract ids on two or more rows, splitting exact re-reads from versions."""
    distinct_rows = (
        raw.where(F.col("contract_id").isNotNull())
        .select(
            "contract_id",
            "received_at",
            row_digest().alias("_row"),
            F.sha2(F.col("raw_content"), 256).alias("_text"),
        )
        .groupBy("contract_id", "_row")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.first("_text").alias("_text"),
            F.first("received_at").alias("received_at"),
        )
    )
    return (
        distinct_rows.groupBy("contract_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            _n_values_null_as_one("_text").alias("n_versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "contract_id",
            "n_rows",
            "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"),
            "n_versions",
            "first_received_at",
            "last_received_at",
        )
    )


def tier_changes(raw: DataFrame) -> DataFrame:
    """First and last version of multi-version contracts, with their tiers."""
    order = F.struct("published_at", "received_at", "raw_content")
    grouped = (
        raw.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(
            _n_values_null_as_one("raw_content").alias("n_versions"),
            F.min(order).alias("first"),
            F.max(order).alias("last"),
        )
        .where(F.col("n_versions") >= 2)
    )
    out = grouped.select(
        "contract_id",
        A.estimated_value("first.raw_content").alias("first_value"),
        A.estimated_value("last.raw_content").alias("last_value"),
    )
    return out.select(
        "contract_id",
        "first_value",
        "last_value",
        A.risk_level("first_value").alias("first_tier"),
        A.risk_level("last_value").alias("last_tier"),
    ).withColumn("changed", F.col("first_tier") != F.col("last_tier"))
