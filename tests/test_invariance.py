"""The same answers with ANSI mode on and off, after repartitioning the input, and across the
variants of one question."""

import pytest

from beatwise import jobs
from beatwise.plans import closure, victims
from beatwise.sources import tables as t


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["victims_by_age_band", "top_closure_divisions",
                                  "income_per_capita", "weapon_incident_distance",
                                  "parse_report_dates", "validate_incident_reports"])
def test_ansi_on_and_off(spark, odd_dir, name):
    job = getattr(jobs, name)
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = collect_sorted(job(spark, odd_dir))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = collect_sorted(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert on == off


def test_repartitioned_input(spark, odd_dir):
    inc = t.incidents(spark, odd_dir)
    st = t.stations(spark, odd_dir)
    a = collect_sorted(closure.top_closure_divisions(inc, st))
    b = collect_sorted(closure.top_closure_divisions(inc.repartition(13, "incident_id"), st))
    assert a == b


def test_function_variant_equals_expression_variant(spark, odd_dir):
    inc = t.incidents(spark, odd_dir)
    assert collect_sorted(victims.victims_by_age_band_function(inc)) == \
        collect_sorted(victims.victims_by_age_band(inc))


def test_sql_variant_equals_dataframe_variant(spark, odd_dir):
    inc, st = t.incidents(spark, odd_dir), t.stations(spark, odd_dir)
    assert collect_sorted(closure.top_closure_divisions_sql(spark, inc, st)) == \
        collect_sorted(closure.top_closure_divisions(inc, st))


def test_strict_has_at_most_three_per_year_and_ties_in_dense(spark, sf_small):
    inc, st = t.incidents(spark, sf_small), t.stations(spark, sf_small)
    strict = collect_sorted(closure.top_closure_divisions_strict(inc, st))
    per_year = {}
    for y, _, _, _ in strict:
        per_year[y] = per_year.get(y, 0) + 1
    assert max(per_year.values()) <= 3
    dense = closure.top_closure_divisions(inc, st)
    assert dense.count() >= len(strict)


@pytest.mark.parametrize("name", ["parse_report_dates", "latest_reports_head", "status_transitions",
                                  "rolling_28_day_counts", "days_to_clearance", "weekly_count_anomalies",
                                  "top_closure_divisions", "current_closure_rates"])
def test_session_time_zone_does_not_matter(spark, sf_small, name):
    from tests.compare import assert_same
    from tests.oracle_cases import CASES
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(job(spark, sf_small), sf_small, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
