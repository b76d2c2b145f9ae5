"""String helpers for name extraction and count parsing, as Spark column expressions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace stripped from both ends of a name or a count: the 29 code points
# Python's str.strip() removes. U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A count, once commas are removed and whitespace stripped: optional sign, ASCII digits.
COUNT_PATTERN = r"^[+-]?[0-9]+$"


def contains_text(text: Column, needle: str, ignore_case: bool = False) -> Column:
    """Literal substring test; NULL text gives false."""
    if ignore_case:
        return F.coalesce(F.lower(text).contains(needle.lower()), F.lit(False))
    return F.coalesce(text.contains(needle), F.lit(False))


def strip_text(text: Column) -> Column:
    """Strip the Unicode whitespace of ``WHITESPACE`` from both ends."""
    return F.btrim(text, F.lit(WHITESPACE))


def build_url(prefix: str, name: Column, suffix: str = "") -> Column:
    """Put a name into a URL as it is: spaces and non-ASCII are not escaped."""
    return F.concat(F.lit(prefix), name, F.lit(suffix))


def parse_count(text: Column) -> Column:
    """A thousands-separated integer as bigint; NULL unless the whole text is one.

    Commas are removed and whitespace stripped first. Underscores, decimals,
    exponents, non-ASCII digits and values beyond 64 bits give NULL.
    """
    cleaned = strip_text(F.replace(text, F.lit(","), F.lit("")))
    return F.when(cleaned.rlike(COUNT_PATTERN), cleaned.try_cast("bigint"))


# A word: a longest run of letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def compose_lower(text: Column) -> Column:
    """Text in composed form (NFC) and lower case."""

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).lower())

    return composed(text)


def name_words(name: Column) -> Column:
    """The words of a name in composed form and lower case, in order."""
    return F.regexp_extract_all(compose_lower(name), F.lit(WORD_PATTERN), F.lit(0))


# Python workers need not have this package installed: the code travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
