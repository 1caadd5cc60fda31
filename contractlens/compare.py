"""Compare a Spark result with an expected result as multisets of rows.

Used by tests to check jobs against their SQL statement or a brute-force
version. Floats are compared to nine significant digits, timestamps as UTC
instants, structs and arrays element by element.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable


def canonical(value):
    """A hashable, order-stable form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value == value else "nan")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, _dt.date):
        return ("date", value.isoformat())
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(canonical(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records: Iterable) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of(df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    """Empty when equal, else a short description of the difference."""
    if left == right:
        return ""
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return (
        f"rows {sum(left.values())} vs {sum(right.values())}; "
        f"only in first: {only_left}; only in second: {only_right}"
    )
