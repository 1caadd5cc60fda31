"""Text normalisation as native column expressions, plus name folding.

Cleaning is the first stage of every job, so it stays on JVM-side regular
expressions inside whole-stage codegen. Java regular expressions work on code
points, so a character beyond U+FFFF is matched (and deleted) as one character.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from contractlens.session import ship_package

# The ASCII whitespace set: space, tab, LF, CR, vertical tab, form feed.
# A no-break space is deliberately not in it.
ASCII_WHITESPACE = r"[ \t\n\r\x0B\f]"

# Characters the standard cleaning keeps: ASCII letters, digits, underscore,
# space and . , ; : - /
_DELETE_ASCII = r"[^A-Za-z0-9_ .,;:\-/]"

# The accent-keeping variant keeps letters, marks and numbers of every script.
_DELETE_UNICODE = r"[^\p{L}\p{M}\p{N}_ .,;:\-/]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(text: Column | str) -> Column:
    """Turn each run of ASCII whitespace into one space."""
    return F.regexp_replace(_col(text), ASCII_WHITESPACE + "+", " ")


def clean_text(text: Column | str, keep_accents: bool = False) -> Column:
    """Clean contract text for indexing.

    Whitespace runs become one space, then every character outside the allowed
    set is deleted (accented letters vanish unless ``keep_accents``), then outer
    spaces are trimmed. Nothing is collapsed after the deletion, so removing a
    word between two spaces leaves a double space. Null stays null.
    """
    deleted = F.regexp_replace(normalize_whitespace(text), _DELETE_UNICODE if keep_accents else _DELETE_ASCII, "")
    return F.trim(deleted)


def _fold(value: str | None, upper: bool) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    cased = stripped.upper() if upper else stripped.lower()
    return " ".join(cased.split())


@pandas_udf(T.StringType())
def _fold_upper(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _fold(v, True), na_action="ignore")


@pandas_udf(T.StringType())
def _fold_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _fold(v, False), na_action="ignore")


def name_key(name: Column | str) -> Column:
    """Key under which spellings of one agency name meet.

    Compatibility decomposition (NFKD), combining marks removed, full Unicode
    upper case, every whitespace run (no-break space included) made one space,
    trimmed. Spark has no Unicode normalisation function, so this is a vectorised
    pandas UDF; callers apply it after aggregating by the exact name, so it runs
    once per distinct spelling rather than once per row.
    """
    ship_package()
    return _fold_upper(_col(name))


def query_key(query: Column | str) -> Column:
    """Like :func:`name_key` but lower case, used to group search questions."""
    ship_package()
    return _fold_lower(_col(query))
