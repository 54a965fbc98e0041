"""Text helpers: white-space stripping, search tokens and escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters or digits; matched on lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def tokens(c: Column) -> Column:
    """Search tokens of a text column: lower-cased letter/digit runs.

    A null text has no tokens (an empty array).
    """
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def copy_escape(c: Column) -> Column:
    """Escape text for the database copy format (comma delimiter).

    Backslash, newline, carriage return, tab and the delimiter are escaped
    with a backslash; a null becomes ``\\N``.
    """
    out = F.regexp_replace(c, r"\\", r"\\\\")
    out = F.regexp_replace(out, "\n", r"\\n")
    out = F.regexp_replace(out, "\r", r"\\r")
    out = F.regexp_replace(out, "\t", r"\\t")
    out = F.regexp_replace(out, ",", r"\\,")
    return F.coalesce(out, F.lit("\\N"))
