"""Column expressions shared by the analyses. Every function returns a ``Column``."""

from beatwise.functions.bands import AGE_BANDS, age_band, age_band_column
from beatwise.functions.dates import (REPORT_TS_FORMAT, parse_local_ts, parse_report_date,
                                      parse_report_ts, year_of)
from beatwise.functions.money import parse_amount
from beatwise.functions.numbers import cast_numeric, ratio
from beatwise.functions.status import closed_flag, status_class
from beatwise.functions.text import (book_code, book_description, normalise_address,
                                     strip_white,
                                     split_codes)

__all__ = [
    "AGE_BANDS", "age_band", "age_band_column", "REPORT_TS_FORMAT", "parse_report_ts", "parse_local_ts",
    "parse_report_date", "year_of",
    "parse_amount", "cast_numeric", "ratio", "closed_flag", "status_class", "book_code", "book_description",
    "normalise_address", "split_codes", "strip_white",
]
