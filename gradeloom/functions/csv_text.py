"""Parsing of CSV text stored in a string column.

Spark's CSV reader and ``from_csv`` require one schema for all rows, but each resubmitted sheet has
its own header. The regexes use possessive quantifiers to run in linear time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is an optional quoted section followed by anything up to the next comma or line ending.
# A quote in the middle of a field is therefore a literal and cannot consume subsequent records.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_COMPLETE_LINE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+(?:,|\z))*+\z'

_BYTE_ORDER_MARK = "\ufeff"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted field, so its record continues on the next line."""
    return line.contains('"') & ~strip_bom(line).rlike(_COMPLETE_LINE_PATTERN)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, including the header; skip empty lines and a leading BOM."""
    return F.regexp_extract_all(strip_bom(text), F.lit(_RECORD_PATTERN), 0)


def extract_csv_header(text: Column) -> Column:
    """Return the first record of the CSV text, or null if there is none."""
    return F.regexp_substr(strip_bom(text), F.lit(_RECORD_PATTERN))


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain comma split if it contains no quotes."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = F.transform(fields, unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))
