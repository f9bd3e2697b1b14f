"""Text cleaning expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  ``trim`` removes ASCII spaces only, as the extracts pad with
spaces; other whitespace is kept as data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def trimmed_upper(c: str | Column) -> Column:
    """Trim and upper-case; a blank value stays an empty string."""
    return F.upper(F.trim(col(c)))


def trimmed_lower(c: str | Column) -> Column:
    """Trim and lower-case; a blank value stays an empty string."""
    return F.lower(F.trim(col(c)))


def clean_email(c: str | Column) -> Column:
    """Normalised email: trimmed, lower-cased, blank becoming NULL."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))


def fill_default(c: str | Column, label: str) -> Column:
    """Trimmed value, or ``label`` when it is NULL or blank."""
    return F.coalesce(blank_to_null(c), F.lit(label))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))
