"""Dashboard and audit reports over raw and current contracts.

Every report is an aggregation with map-side combine, so a hot agency (one
holds about a tenth of the feed) costs no more than any other key. Per-agency
top-n uses a rank filter with a literal bound, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions import amounts as A
from contractlens.functions.text import clean_text, name_key, query_key
from contractlens.operators.versions import row_digest, utc_day


def agency_risk_summary(current: DataFrame) -> DataFrame:
    """Count, total and maximum of current contracts per (agency, tier)."""
    return current.groupBy("agency_name", "risk_level").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.sum("estimated_value").alias("total_value"),
        F.max("estimated_value").alias("max_value"),
    )


def agency_summary_normalized(current: DataFrame) -> DataFrame:
    """Totals per agency after folding accents, case and spacing of its name.

    Aggregates by the exact name first, so the folding UDF sees one row per
    spelling, then merges the spellings.
    """
    per_name = (
        current.where(F.col("agency_name").isNotNull())
        .groupBy("agency_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("estimated_value").alias("v"),
            F.sum(F.when(F.col("risk_level") == "HIGH", 1).otherwise(0)).alias("h"),
        )
    )
    return (
        per_name.withColumn("name_key", name_key("agency_name"))
        .groupBy("name_key")
        .agg(
            F.sum("n").alias("n_contracts"),
            F.sum("v").alias("total_value"),
            F.sum("h").alias("n_high"),
        )
        .select(
            "name_key",
            F.col("n_contracts").cast("long").alias("n_contracts"),
            "total_value",
            F.col("n_high").cast("long").alias("n_high"),
            (F.col("n_high") / F.col("n_contracts")).alias("high_share"),
        )
    )


def top_contracts_per_agency(current: DataFrame, n: int = 5) -> DataFrame:
    """Each agency's n largest current contracts, ties by contract id."""
    w = Window.partitionBy("agency_name").orderBy(F.col("estimated_value").desc(), F.col("contract_id").asc())
    return (
        current.where(F.col("agency_name").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(int(n)))
        .select("agency_name", F.col("rank").cast("int"), "contract_id", "estimated_value", "risk_level")
    )


def monthly_value_by_tier(current: DataFrame) -> DataFrame:
    """Contracted value per UTC publication month and tier, latest versions only."""
    return (
        current.where(F.col("published_at").isNotNull())
        .withColumn("month", F.trunc(utc_day("published_at"), "month"))
        .groupBy("month", "risk_level")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.sum("estimated_value").alias("total_value"))
    )


def agency_value_share_by_month(current: DataFrame) -> DataFrame:
    """Each agency's share of the month's contracted value, with its rank.

    Current versions with a publication time, grouped by UTC publication month
    and agency (a null agency is its own group). share is the agency's total
    over the month's total (null when the month totals 0); rank orders the
    month's agencies by total value, highest first, ties sharing a rank.
    The window runs over the aggregated rows only: one row per agency and
    month, so no month's contracts ever meet in one task.
    """
    per_agency = (
        current.where(F.col("published_at").isNotNull())
        .withColumn("month", F.trunc(utc_day("published_at"), "month"))
        .groupBy("month", "agency_name")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.sum("estimated_value").alias("total_value"))
    )
    month = Window.partitionBy("month")
    month_total = F.sum("total_value").over(month)
    return per_agency.select(
        "month",
        "agency_name",
        "n_contracts",
        "total_value",
        month_total.alias("month_total"),
        F.when(month_total != 0, F.col("total_value") / month_total).alias("share"),
        F.rank().over(month.orderBy(F.col("total_value").desc())).alias("rank"),
    )


def daily_contract_counts(current: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Current contracts and value per UTC publication day, with late arrivals."""
    late = (F.unix_micros("received_at") - F.unix_micros("published_at")) > F.lit(late_after_days * 86_400_000_000)
    return (
        current.where(F.col("published_at").isNotNull())
        .groupBy(utc_day("published_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.sum("estimated_value").alias("total_value"),
            F.count(F.when(late, 1)).alias("n_late"),
        )
    )


def risk_tier_distribution(processed: DataFrame) -> DataFrame:
    """Rows, zero values and value range per tier of the processed table."""
    return processed.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("estimated_value") == 0.0, 1)).alias("n_zero_value"),
        F.sum("estimated_value").alias("total_value"),
        F.min("estimated_value").alias("min_value"),
        F.max("estimated_value").alias("max_value"),
    )


def contracts_without_amount(raw: DataFrame) -> DataFrame:
    """Rows the cleaning job silently values at 0.0 because no amount is readable."""
    return (
        raw.where(F.col("contract_id").isNotNull() & A.amount_text("raw_content").isNull())
        .select(
            "contract_id",
            "agency_name",
            "received_at",
            "source_file",
            F.when(F.col("raw_content").isNull(), "null_text").otherwise("no_amount").alias("reason"),
        )
    )


def ingestion_quality_report(raw: DataFrame) -> DataFrame:
    """One-row quality summary of the raw feed.

    Rows are first grouped by a digest of their full content (one shuffle,
    combined map-side), which gives both the distinct-row count and per-row
    flags weighted by their copy count.
    """
    value = A.estimated_value("raw_content")
    tier = A.risk_level(value)
    # Per-row flags are computed before the shuffle; rows meet by digest, so
    # the shuffle carries a few flags per row instead of its text.
    per_row = raw.select(
        row_digest().alias("_row"),
        F.col("contract_id").isNull().cast("long").alias("null_id"),
        F.col("agency_name").isNull().cast("long").alias("null_agency"),
        F.col("raw_content").isNull().cast("long").alias("null_text"),
        (F.col("raw_content").isNotNull() & (F.length(clean_text("raw_content")) == 0)).cast("long").alias("empty"),
        A.amount_text("raw_content").isNull().cast("long").alias("no_amount"),
        tier.alias("tier"),
    )
    flags = per_row.groupBy("_row", "null_id", "null_agency", "null_text", "empty", "no_amount", "tier").agg(
        F.count(F.lit(1)).alias("copies")
    )

    def weighted(flag):
        return F.coalesce(F.sum(F.col("copies") * flag), F.lit(0)).cast("long")

    return flags.agg(
        weighted(F.lit(1)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        weighted(F.col("null_id")).alias("n_null_contract_id"),
        weighted(F.col("null_agency")).alias("n_null_agency_name"),
        weighted(F.col("null_text")).alias("n_null_raw_content"),
        weighted(F.col("empty")).alias("n_empty_cleaned"),
        weighted(F.col("no_amount")).alias("n_no_amount"),
        weighted((F.col("tier") == "HIGH").cast("long")).alias("n_high"),
        weighted((F.col("tier") == "MEDIUM").cast("long")).alias("n_medium"),
        weighted((F.col("tier") == "LOW").cast("long")).alias("n_low"),
    )


def cleaning_char_loss(raw: DataFrame) -> DataFrame:
    """Code points removed by ASCII-only cleaning, per non-null text."""
    rows = raw.where(F.col("raw_content").isNotNull()).select(
        "contract_id",
        F.length("raw_content").alias("raw_chars"),
        F.length(clean_text("raw_content")).alias("cleaned_chars"),
        F.length(F.regexp_replace("raw_content", r"[\x00-\x7F]", "")).alias("non_ascii_chars"),
    )
    return rows.withColumn("deleted_chars", F.col("raw_chars") - F.col("cleaned_chars"))


def multi_amount_contracts(raw: DataFrame) -> DataFrame:
    """Rows stating two or more amounts, with the first and the largest."""
    found = raw.select("contract_id", A.all_amount_texts("raw_content").alias("amounts"))
    return found.where(F.size("amounts") >= 2).select(
        "contract_id",
        F.size("amounts").alias("n_amounts"),
        A.amount_exact(F.col("amounts")[0]).alias("first_amount"),
        F.array_max(F.transform("amounts", lambda t: A.amount_exact(t))).alias("max_amount"),
    )


def late_contract_arrivals(raw: DataFrame, max_delay_days: float = 7) -> DataFrame:
    """Rows received more than ``max_delay_days`` after publication."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("published_at")
    return raw.where(
        F.col("published_at").isNotNull() & (delay_us > F.lit(int(max_delay_days * 86_400_000_000)))
    ).select(
        "contract_id",
        "agency_name",
        "published_at",
        "received_at",
        (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def agency_name_variants(raw: DataFrame) -> DataFrame:
    """Spellings of each agency that differ only in accents, case or spacing."""
    per_name = raw.where(F.col("agency_name").isNotNull()).groupBy("agency_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.withColumn("name_key", name_key("agency_name"))
        .groupBy("name_key")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).cast("int").alias("n_variants"),
            F.array_sort(F.collect_list("agency_name")).alias("variants"),
            # Most rows first, then the smallest spelling.
            F.min(F.struct(F.negative("n"), F.col("agency_name"))).alias("best"),
        )
        .select(
            "name_key",
            F.col("n_rows").cast("long"),
            "n_variants",
            "variants",
            F.col("best.agency_name").alias("canonical"),
        )
    )


def top_search_queries(search_log: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent questions after folding case, accents and spacing."""
    per_spelling = search_log.where(F.col("query").isNotNull()).groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    per_key = (
        per_spelling.withColumn("query_key", query_key("query"))
        .where(F.length("query_key") > 0)
        .groupBy("query_key")
        .agg(F.sum("n").cast("long").alias("n_requests"), F.count(F.lit(1)).alias("n_spellings"))
    )
    top = per_key.orderBy(F.col("n_requests").desc(), F.col("query_key").asc()).limit(int(n))
    w = Window.orderBy(F.col("n_requests").desc(), F.col("query_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "query_key", "n_requests", "n_spellings")


# Unicode White_Space characters, for the lenient "marker then digit" test.
_ANY_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def amount_format_profile(raw: DataFrame) -> DataFrame:
    """How amounts are written, and which spellings the extraction rule misses."""
    text = F.col("raw_content")
    group = A.amount_text("raw_content")
    has_marker = text.contains("R$") | text.contains("VALOR:")
    form = (
        F.when(text.isNull(), "null_text")
        .when(group.isNotNull(), "extracted")
        .when(text.rlike(r"(?:R\$|VALOR:)" + _ANY_SPACE + r"*[0-9]"), "marker_no_cents")
        .when(has_marker, "marker_only")
        .when(text.contains("r$"), "lower_case_marker")
        .otherwise("none")
    )
    # The amount as written runs on past the two digits that the rule reads: '7,250.00' is read as '7,25'.
    written = F.regexp_extract(text, A.AMOUNT_PATTERN[:-1] + "[0-9.,]*)", 1)
    us = F.regexp_replace(written, "[.,]+$", "").rlike(r",.*\.")
    return (
        raw.select(form.alias("form"), us.alias("us"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("us"), 1)).alias("n_us_format"))
    )
