"""Text normalisation."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from balcao.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's default trim only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def replace_values(text: Column, replacements: dict[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving the rest unchanged."""
    return coalesce(
        *(when(text == old, new) for old, new in replacements.items()), text
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters cannot map to hex digits or ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def tokenize_for_search(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens with accents removed."""

    # Spark has no built-in Unicode normalisation. The UDF is nested so that it is pickled by value
    # and executors do not need this package installed.
    @pandas_udf("string")
    def normalize_nfd(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFD")

    return _extract_normalized_words(normalize_nfd(text))


def tokenize_search_query(query: str) -> Column:
    """Tokenise a literal string like :func:`tokenize_for_search`, but once instead of per row."""
    return _extract_normalized_words(lit(unicodedata.normalize("NFD", query)))


def _extract_normalized_words(nfd_text: Column) -> Column:
    normalized = lower(regexp_replace(nfd_text, r"\p{M}", ""))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{Nd}]+"), 0)
