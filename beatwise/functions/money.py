"""Money amounts written as text, such as ``$52,341`` or ``$52,341.50``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_amount(c: Column | str, dtype: T.DataType = T.FloatType()) -> Column:
    """Remove every ``$`` and ``,``, trim blanks and read a decimal number; NULL otherwise.

    The default 32-bit float is exact for whole amounts up to 2^24. Malformed text such as
    ``n/a`` or an empty string gives NULL and never fails the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.trim(F.regexp_replace(c, r"[$,]", ""))
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast(dtype))
