"""Normalization of manually entered text: headers, student IDs, group codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.rules import MISSING_TOKENS

# Characters with the Unicode White_Space property. Spark's default trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented letters and their ASCII replacements, used to normalize headers.
_ACCENTED, _UNACCENTED = "ÁÉÍÓÚÑ", "AEIOUN"

MISSING_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens such as ``NA`` or ``#N/A`` in a sheet column with null."""
    return F.expr(f"IF({column} IN ({MISSING_TOKEN_LIST}), NULL, {column})")


def header_name(name: Column | str) -> Column:
    """A header in its standard spelling: ``" Autoevaluación"`` becomes ``AUTOEVALUACION``."""
    return F.translate(F.upper(trim_whitespace(name)), _ACCENTED, _UNACCENTED)


def normalize_column_name(header: str) -> str:
    """Convert a file header to a column name: the lowercase equivalent of :func:`header_name`."""
    name = header.strip(WHITE_SPACE).upper()
    for accented, unaccented in zip(_ACCENTED, _UNACCENTED):
        name = name.replace(accented, unaccented)
    return name.lower()


def normalize_student_id(raw_id: Column | str) -> Column:
    """Trim an ID and remove the single trailing ``.0`` that numeric exports append."""
    return F.regexp_replace(trim_whitespace(raw_id), r"\.0\z", "")


def extract_group_subject(group_code: Column | str) -> Column:
    """Return the part of a group code before the last ``_``, or the whole code if there is none."""
    return F.regexp_replace(group_code, r"_[^_]*\z", "")


def extract_group_number(group_code: Column | str) -> Column:
    """Return the part of a group code after the last ``_``, or null if there is none."""
    return F.when(
        F.contains(group_code, F.lit("_")), F.substring_index(group_code, "_", -1)
    )


def build_enrolment_key(student_id: Column | str, group_code: Column | str) -> Column:
    """Build the key ``<student id>_<group number>``; null if the group code has no number."""
    return F.concat(student_id, F.lit("_"), extract_group_number(group_code))


def normalize_person_name(name: Column | str) -> Column:
    """Normalize the case, accents, whitespace and Unicode form of a person's name.

    Spark has no built-in canonical decomposition (NFD), so that step runs in a pandas UDF.
    """
    decompose = F.pandas_udf(lambda names: names.str.normalize("NFD"), "string")
    unaccented = F.lower(F.regexp_replace(decompose(name), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))
