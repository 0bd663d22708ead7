"""Physical plans: filters reach the scan, dimensions are broadcast, no Python outside the
row-function variant, no Cartesian products, and per-group top-k is limited before the shuffle."""

import contextlib
import io

import pytest

from beatwise import jobs
from beatwise.plans import victims
from beatwise.sources import tables as t


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def full_plan(df) -> str:
    # with adaptive execution the final plan is known after running; run then read it
    df.collect()
    return plan(df)


NO_PYTHON = ["victims_by_age_band", "top_closure_divisions", "top_closure_divisions_sql",
             "top_closure_divisions_strict", "income_per_capita", "weapon_incident_distance",
             "nearest_station", "incidents_nearer_other_station", "mo_code_pairs",
             "current_closure_rates", "rolling_28_day_counts", "profile_incident_columns"]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_and_no_cartesian_product(spark, sf_small, name):
    text = full_plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_row_function_variant_runs_in_python_after_the_filter(spark, sf_small):
    text = full_plan(victims.victims_by_age_band_function(t.incidents(spark, sf_small)))
    assert "ArrowEvalPython" in text or "BatchEvalPython" in text


def test_offense_filter_is_pushed_to_the_scan(spark, sf_small):
    df = victims.victims_by_age_band(t.incidents(spark, sf_small))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(offense), StringContains(offense,AGGRAVATED ASSAULT)]" in text
    assert "ReadSchema: struct<offense:string,victim_age:int>" in text


def test_station_join_is_broadcast(spark, sf_small):
    text = full_plan(jobs.top_closure_divisions(spark, sf_small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_small):
    df = jobs.top_offenses_per_division(spark, sf_small)
    assert "WindowGroupLimit" in plan(df, "extended")
