"""Trimming, normalization and tokenization of mixed Latin and Chinese text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, as_column

# Any Unicode whitespace: tabs, line breaks, U+00A0 and U+3000 as well as the ASCII space.
UNICODE_SPACE = r"\p{IsWhite_Space}"
# A run of letters and digits. Chinese has no spaces between words, so it is split every two characters.
WORD = r"[\x{4e00}-\x{9fff}]{1,2}|[\p{L}\p{M}\p{N}&&[^\x{4e00}-\x{9fff}]]+"


def trim_token(text: ColumnOrName, unicode: bool = False) -> Column:
    """Trim leading and trailing spaces or, with `unicode`, any Unicode whitespace."""
    if unicode:
        return F.regexp_replace(text, rf"\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")
    return F.trim(text)


def strip_carriage_return(line: ColumnOrName) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC, lowercase it and trim surrounding whitespace.

    Spark has no NFC function but bundles ICU, so the call stays inside the JVM.
    """
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.isnotnull(text), trim_token(F.lower(nfc_text), unicode=True))


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct lowercased words in the full text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))
