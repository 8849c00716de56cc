"""Column helpers for dirty text cells: missing-value tokens, Unicode trimming, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard missing-value tokens of a CSV reader (pandas' default na_values); a cell equal to
# one of them, exactly and case-sensitively, is missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters removed at either end of a value: Unicode white space as Python's str.strip sees it
# (ASCII blanks and controls 0x09-0x0D, 0x1C-0x1F, space, NEL, no-break space, the Unicode spaces).
_WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGE_WS = f"^{_WS_CLASS}+|{_WS_CLASS}+$"

# A decimal number, optionally signed, with an optional exponent, allowing blanks around it.
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def null_tokens(col: Column) -> Column:
    """The cell, or null when it equals a missing-value token."""
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def normalize_label_text(col: Column) -> Column:
    """Strip Unicode white space at both ends, then lower-case; null stays null."""
    return F.lower(strip_unicode(col))


def decimal_or_null(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(col.rlike(_DECIMAL), F.trim(col).cast("double"))


def plain_path(uri: Column) -> Column:
    """The path that a URI names, percent signs decoded (a plus sign is no space), with one slash after the scheme."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([a-z0-9]+):/+", "$1:/")
