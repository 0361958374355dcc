"""Column expressions for text normalisation and tokenisation. Null is treated as empty text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# A token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and non-ASCII characters. Expects lower-cased text.
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes for Python tasks, because Arrow rejects malformed strings."""
    return null_to_empty(text).cast("binary")


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming the ends."""
    return F.regexp_replace(null_to_empty(text), WHITESPACE_PATTERN, " ")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lower-cased words, dropping ASCII punctuation."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(ALPHANUMERIC_TOKEN_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, as a ``bigint``."""
    return F.regexp_count(null_to_empty(text), F.lit(WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )
