"""Date parsing.

Report and occurrence dates arrive as text in the form ``MM/dd/yyyy hh:mm:ss a``. Parsing is
strict (two-digit month, day and hour, four-digit year, AM/PM) and never fails the job: any other
text, including unpadded or ISO dates, gives NULL. No time zone is applied, so the parsed value
keeps the wall-clock time written in the report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of reported_at and occurred_at in the source files.
REPORT_TS_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_ts(c: Column | str, fmt: str = REPORT_TS_FORMAT) -> Column:
    """Timestamp parsed strictly by ``fmt``; NULL when the text does not match."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_local_ts(c: Column | str, fmt: str = REPORT_TS_FORMAT) -> Column:
    """The strictly parsed wall-clock time as ``timestamp_ntz`` (a local date-time).

    Unlike :func:`parse_report_ts`, the value does not depend on the session time zone, even for
    times that fall into a daylight-saving gap there. Text that does not parse gives NULL; the
    local-time parser only ever sees text the strict parser accepted, so it cannot fail.
    """
    c = _col(c)
    return F.when(parse_report_ts(c, fmt).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_report_date(c: Column | str, fmt: str = REPORT_TS_FORMAT) -> Column:
    """Calendar date of the strictly parsed timestamp; NULL when it does not parse."""
    return F.to_date(parse_report_ts(c, fmt))


def year_of(c: Column | str, fmt: str = REPORT_TS_FORMAT) -> Column:
    """Calendar year (int) of the strictly parsed timestamp; NULL when it does not parse."""
    return F.year(parse_report_ts(c, fmt))
