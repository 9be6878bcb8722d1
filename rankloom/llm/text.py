"""Column expressions for text processing and row hashing. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters (ASCII whitespace), for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and repair invalid UTF-8, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-joined strings. ``words`` must be cheap to evaluate."""

    def build_ngram(word: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[index + offset] for offset in range(1, n))
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(first_words, build_ngram)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), body)[0]


def row_digest(row: Column | str) -> Column:
    """Return a 128-bit MD5 digest that identifies a struct, regardless of its field types."""
    return F.unhex(F.md5(F.to_json(row, {"ignoreNullFields": "false"})))
