"""Victim age bands.

Ages are banded by ordered upper bounds. Anything that falls through every bound - older
victims and unknown (NULL) ages alike - lands in the last band, so NULL ages count as seniors.
Zero and negative ages fall into the first band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four bands: (exclusive upper bound, label, category). The last band has no bound.
AGE_BANDS = [
    (18, "under 18", "Minor"),
    (25, "18 - 24", "Young Adult"),
    (65, "25 - 64", "Adult"),
    (None, "65 and older", "Senior"),
]


def age_band(age: Column | str, bands=AGE_BANDS) -> Column:
    """A ``struct(label, category)`` for each age, from one ``CASE`` chain."""
    age = F.col(age) if isinstance(age, str) else age
    *bounded, (_, last_label, last_category) = bands
    expr = None
    for bound, label, category in bounded:
        value = F.struct(F.lit(label).alias("label"), F.lit(category).alias("category"))
        expr = F.when(age < bound, value) if expr is None else expr.when(age < bound, value)
    fallback = F.struct(F.lit(last_label).alias("label"), F.lit(last_category).alias("category"))
    return fallback if expr is None else expr.otherwise(fallback)


def age_band_column(age: Column | str, field: str, bands=AGE_BANDS) -> Column:
    """One field (``label`` or ``category``) of :func:`age_band`."""
    return age_band(age, bands)[field]


def band_function(bands=AGE_BANDS):
    """A plain-Python row function ``age -> (label, category)`` for the given bands.

    The returned function carries the bands with it and references nothing else, so Spark ships
    it to Python workers by value: workers do not need this package installed. NULL ages fall
    to the last band.
    """
    table = [tuple(b) for b in bands]

    def band(age):
        for bound, label, category in table:
            if bound is None or (age is not None and age < bound):
                return label, category
        raise ValueError("bands must end with an unbounded band")

    return band
