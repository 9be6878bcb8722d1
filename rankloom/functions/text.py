"""Strict parsing of numbers in text. Anything that does not parse becomes null.

A plain cast is too lenient for data files: it also accepts control characters, ``NaN``,
hexadecimal floats and suffixes such as ``1d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# In Java regexes, \s and \d match ASCII characters only.
BLANK_PATTERN = r"\A\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
# When the input is limited to these characters, a cast accepts exactly the decimal numbers.
DECIMAL_CHARACTERS = r"\d.eE+\-,\s"


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(BLANK_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent. Overflow gives infinity."""
    return _replace_invalid_chars(text).try_cast("double")


def parse_decimals(text: Column) -> Column:
    """Parse comma-separated values into an array, using the rules of :func:`parse_decimal`."""
    return F.split(_replace_invalid_chars(text), ",").try_cast("array<double>")


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of a path before the last slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _replace_invalid_chars(text: Column) -> Column:
    """Replace characters outside ``DECIMAL_CHARACTERS`` with ``?`` so that casts reject them.

    Checking for a match first is much faster than always running the replacement.
    """
    replaced = F.regexp_replace(text, f"[^{DECIMAL_CHARACTERS}]", "?")
    return F.when(text.rlike(rf"\A[{DECIMAL_CHARACTERS}]*+\z"), text).otherwise(
        replaced
    )
