"""Text cleaning as column expressions.

Everything except accent folding stays in the JVM.  Spark has no Unicode
normalisation function, so NFKD folding runs in one vectorised pandas UDF;
it passes pure-ASCII values straight through.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that raw exports use instead of NULL; compared exactly, untrimmed.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


def null_if_missing(col: Column) -> Column:
    """NULL for NULL or a missing token, the text itself otherwise."""
    return F.when(~col.isin(MISSING_TOKENS), col)


def unicode_trim(col: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col, _OUTER_WS, "")


def _accent_folder():
    # Built in a closure so that executors unpickle it without this package.
    @F.pandas_udf(StringType())
    def fold_accents(values: pd.Series) -> pd.Series:
        import unicodedata

        def fold(v):
            if v is None or v.isascii():
                return v
            decomposed = unicodedata.normalize("NFKD", v)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return values.map(fold, na_action="ignore")

    return fold_accents


_FOLD = None


def strip_accents(col: Column) -> Column:
    """NFKD-decompose and drop combining marks ('º' -> 'o', '´' -> ' ')."""
    global _FOLD
    if _FOLD is None:
        _FOLD = _accent_folder()
    return _FOLD(col)


def normalize_text(col: Column) -> Column:
    """Trim Unicode white space, lower-case, then fold accents; NULL stays NULL."""
    return strip_accents(F.lower(unicode_trim(col)))


def normalize_code(col: Column) -> Column:
    """Trim and upper-case a code such as a state."""
    return F.upper(unicode_trim(col))
