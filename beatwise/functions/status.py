"""Case status flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts that mark a case as still open (matched as case-sensitive substrings).
OPEN_STATUS_TEXTS = ["UNK", "Invest Cont"]

# Two-letter status codes: open, and the four cleared outcomes (adult/juvenile arrest/other).
OPEN_CODES = ["IC"]
CLEARED_CODES = ["AA", "AO", "JA", "JO"]


def closed_flag(status: Column | str, open_texts=OPEN_STATUS_TEXTS) -> Column:
    """1 when the status text contains none of ``open_texts``, else 0; NULL status is open."""
    status = F.col(status) if isinstance(status, str) else status
    is_open = None
    for text in open_texts:
        hit = status.contains(text)
        is_open = hit if is_open is None else (is_open | hit)
    return F.when(status.isNull() | is_open, F.lit(0)).otherwise(F.lit(1))


def status_class(status_code: Column | str) -> Column:
    """'open', 'cleared' or 'unknown' from the trimmed, upper-cased status code."""
    code = F.upper(F.trim(F.col(status_code) if isinstance(status_code, str) else status_code))
    return (F.when(code.isin(*OPEN_CODES), F.lit("open"))
            .when(code.isin(*CLEARED_CODES), F.lit("cleared"))
            .otherwise(F.lit("unknown")))


def cleared_label(status_code: Column | str) -> Column:
    """1 for cleared codes, 0 for open, NULL for anything else (rows to exclude from training)."""
    cls = status_class(status_code)
    return F.when(cls == "cleared", 1).when(cls == "open", 0)
