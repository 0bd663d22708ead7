"""Publishing, ranking certainty, patrol maps, new stations and leads, on made-up rows and against brute force."""

import itertools
import math
import os

import numpy as np
import pytest

from beatwise import jobs
from beatwise.plans import certainty


def test_share_in_top_equals_all_outcomes():
    closed, rows = np.array([2, 1, 1, 3, 0]), np.array([3, 2, 3, 4, 2])
    expected = np.zeros(5)
    for drawn in itertools.product(*[range(n + 1) for n in rows]):
        chance = math.prod(math.comb(n, k) * (c / n) ** k * (1 - c / n) ** (n - k) for n, k, c in zip(rows.tolist(), drawn, closed.tolist()))
        best = sorted({k / n for k, n in zip(drawn, rows)}, reverse=True)[:2]
        expected += chance * np.array([k / n in best for k, n in zip(drawn, rows)])
    found = certainty.share_in_top(closed, rows, 2, 20000, np.random.default_rng(1))
    assert np.abs(found - expected).max() < 0.02


def test_certainty_repeats_and_covers_every_group(spark, sf_small):
    first, second = (sorted(map(tuple, jobs.closure_rank_certainty(spark, sf_small).collect()), key=str) for _ in range(2))
    rates = {(r["year"], r["division"]): r["closed_rate_pct"] for r in jobs.closure_rates_by_division_year(spark, sf_small).collect()}
    assert first == second and {(y, d): rate for y, d, rate, _ in first} == rates
    assert all(0 <= share <= 1 for *_, share in first)
