"""Labelled clauses of a contract notice as typed columns, and who the money goes to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions.text import name_key

# The labels that open each kind of clause.
LABELS = {
    "object": "OBJETO",
    "contractor": "CONTRATADA|EMPRESA",
    "process_number": "PROCESSO",
    "term": "VIGÊNCIA|PRAZO",
    "signature": "ASSINATURA",
}

# A clause ends at a full stop before white space or the end, a line break, the next
# label (any word before a colon), the upper-case word VALOR, or the end of the text.
_CLAUSE_END = r"\.(?:\p{IsWhite_Space}|\z)|[\r\n]|(?<!\p{L})\p{L}+:|(?<!\p{L})VALOR(?!\p{L})|\z"

# Every white-space character, the no-break spaces included.
_WHITE_SPACE = " \t\n\x0b\f\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def clause(text: Column | str, kind: str) -> Column:
    """Text of the leftmost clause of a kind in ``LABELS``, trimmed; null if there is none or it is empty."""
    pattern = rf"(?s)(?<!\p{{L}})(?iu:{LABELS[kind]}):(.*?)(?:{_CLAUSE_END})"
    return F.nullif(F.btrim(F.regexp_extract(text, pattern, 1), F.lit(_WHITE_SPACE)), F.lit(""))


def extract_clauses(raw: DataFrame) -> DataFrame:
    """Each notice's object, contractor, process number, term in months and signing date.

    A term that is not a number of months, and a signature that is not a real
    date written DD/MM/YYYY, are null. One narrow projection, without Python.
    """
    months = F.regexp_extract(clause("raw_content", "term"), r"(?iu)\A([0-9]+) (?:meses|mês)\z", 1)
    signed = F.regexp_extract(clause("raw_content", "signature"), r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", 0)
    return raw.select(
        "contract_id",
        *[clause("raw_content", kind).alias(kind) for kind in ("object", "contractor", "process_number")],
        months.try_cast("int").alias("term_months"),
        F.try_to_timestamp(signed, F.lit("dd/MM/yyyy")).cast("date").alias("signed_on"),
    )


def contractor_shares(current: DataFrame) -> DataFrame:
    """How each agency's contracted value splits across its contractors.

    ``current`` has agency_name, contractor and estimated_value, one row per
    contract. Spellings that differ only in case, accents or spacing are merged;
    contracts without a named contractor form a group of their own. Rows are
    summed by exact spelling first, so names are folded once per spelling and the
    window over an agency holds one row per contractor.
    """
    spelled = current.groupBy("agency_name", "contractor").agg(
        F.count(F.lit(1)).alias("n"), F.sum("estimated_value").alias("value")
    )
    shares = (
        spelled.select(name_key("agency_name").alias("agency_key"), name_key("contractor").alias("contractor_key"), "n", "value")
        .groupBy("agency_key", "contractor_key")
        .agg(F.sum("n").alias("n_contracts"), F.sum("value").alias("total_value"))
    )
    agency_total = F.sum("total_value").over(Window.partitionBy("agency_key"))
    return shares.withColumn("value_share", F.when(agency_total != 0, F.col("total_value") / agency_total))
