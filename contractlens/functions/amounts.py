"""Brazilian-format amount extraction and risk tiers, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractlens.functions.text import ASCII_WHITESPACE

# An amount: the case-sensitive marker 'R$' or 'VALOR:', at most one ASCII
# whitespace character, then the captured digits-or-dots, a comma and two digits.
AMOUNT_PATTERN = r"(?:R\$|VALOR:)" + ASCII_WHITESPACE + r"?([0-9.]+,[0-9]{2})"

# Risk tier bounds: HIGH above one million, MEDIUM above one hundred thousand.
HIGH_ABOVE = 1_000_000
MEDIUM_ABOVE = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(raw: Column | str) -> Column:
    """The captured group of the leftmost amount, e.g. '1.234,56'; null if none."""
    return F.nullif(F.regexp_extract(_col(raw), AMOUNT_PATTERN, 1), F.lit(""))


def all_amount_texts(raw: Column | str) -> Column:
    """Every amount group, left to right, without overlap."""
    return F.regexp_extract_all(_col(raw), F.lit(AMOUNT_PATTERN), F.lit(1))


def _decimal_point(text: Column) -> Column:
    # Thousands dots are dropped and the decimal comma becomes a point.
    return F.translate(text, ",.", ".")


def amount_float(text: Column | str) -> Column:
    """Amount rounded to the nearest float32, widened to double; null if absent.

    The float32 step is kept on purpose: tiers computed downstream depend on it
    (1.000.000,03 rounds to exactly 1000000.0 and is not HIGH).
    """
    return _decimal_point(_col(text)).try_cast("float").cast("double")


def amount_exact(text: Column | str) -> Column:
    """Amount as decimal(18,2); null if absent or too large."""
    return _decimal_point(_col(text)).try_cast("decimal(18,2)")


def estimated_value(raw: Column | str) -> Column:
    """The cleaning job's value: float32-rounded leftmost amount, 0.0 when absent."""
    return F.coalesce(amount_float(amount_text(raw)), F.lit(0.0))


def estimated_value_exact(raw: Column | str) -> Column:
    """Exact variant: decimal(18,2), 0.00 when absent or too large."""
    return F.coalesce(amount_exact(amount_text(raw)), F.lit(0).cast("decimal(18,2)"))


def risk_level(value: Column | str) -> Column:
    """HIGH above one million, MEDIUM above one hundred thousand, else LOW; both bounds strict."""
    v = _col(value)
    return F.when(v > F.lit(HIGH_ABOVE), "HIGH").when(v > F.lit(MEDIUM_ABOVE), "MEDIUM").otherwise("LOW")
