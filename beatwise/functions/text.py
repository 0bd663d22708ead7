"""Text columns: code lists, code-book lines and street addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_codes(c: Column | str, sep: str = " ") -> Column:
    """Array of the pieces between single separators.

    Doubled, leading or trailing separators give empty pieces, which are kept; NULL gives NULL.
    """
    return F.split(_col(c), sep, -1)


def book_code(line: Column | str) -> Column:
    """Text of a code-book line before its first blank (the whole line when there is none)."""
    return F.get(F.split(_col(line), " ", 2), 0)


def book_description(line: Column | str) -> Column:
    """Text after the first blank, unchanged; NULL when the line has no blank."""
    return F.get(F.split(_col(line), " ", 2), 1)


def normalise_address(c: Column | str) -> Column:
    """Trim surrounding white space, collapse inner runs to one blank and upper-case."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def strip_white(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
