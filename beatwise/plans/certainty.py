"""How far chance decides which divisions lead in closed-case rates.

Drawing as many rows as a division has, with replacement, gives a number of closed rows that follows a
binomial distribution. So the incident table is read once for its counts per year and division, and
each year's resamples are drawn from those counts by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from beatwise.plans.closure import closure_rates_by_division_year

# With 4,000 resamples the standard error of a share is below 0.008.
RESAMPLES, AT_ONCE = 4000, 500


def share_in_top(closed: np.ndarray, rows: np.ndarray, top: int, resamples: int, rng: np.random.Generator) -> np.ndarray:
    """Share of resamples in which each group's rate is among the ``top`` highest different rates."""
    hits, done = np.zeros(len(rows)), 0
    while done < resamples:
        size = min(AT_ONCE, resamples - done)
        rates = rng.binomial(rows, closed / rows, (size, len(rows))) / rows
        order = -np.sort(-rates, axis=1)
        rank = np.cumsum(np.diff(order, axis=1, prepend=np.inf) != 0, axis=1)
        lowest = np.where(rank <= top, order, np.inf).min(axis=1)
        hits += (rates >= lowest[:, None]).sum(axis=0)
        done += size
    return hits / resamples


def closure_rank_certainty(incidents: DataFrame, stations: DataFrame, top: int = 3, resamples: int = RESAMPLES,
                           seed: int = 11) -> DataFrame:
    """``year, division, closed_rate_pct, top_share``: how often a division ranks among the year's top rates.

    The same seed and rows give the same shares.
    """
    def resample(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("division")
        year = groups["year"].iloc[0]
        rng = np.random.default_rng([seed, 0 if pd.isna(year) else int(year)])
        shares = share_in_top(groups["closed"].to_numpy(), groups["reports"].to_numpy(), top, resamples, rng)
        return groups.assign(year=groups["year"].astype("Int32"), top_share=shares)[["year", "division", "closed_rate_pct", "top_share"]]

    return (closure_rates_by_division_year(incidents, stations).groupBy("year")
            .applyInPandas(resample, "year int, division string, closed_rate_pct double, top_share double"))
