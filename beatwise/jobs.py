"""Entry points: one function per analysis, taking ``(spark, folder)``.

``folder`` holds the stored tables as ``<folder>/<table>.parquet``. Each function loads what it
needs and returns the result as a DataFrame. Many run Spark jobs on the way: size checks, model
fitting, stored steps. Jobs that write output (exports, merged or validated tables) write below :func:`beatwise.session.output_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.plans import (certainty, closure, codes, demographics, groups, history, income, leads, models, patrols,
                            publishing, quality, repeats, revisions, sampling, spatial, temporal, victims, weapons)
from beatwise.session import fresh_output_path
from beatwise.sources.export import export_partitioned, partition_counts, with_report_year
from beatwise.sources import tables as t


def victims_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Aggravated-assault victims per age band."""
    return victims.victims_by_age_band(t.incidents(spark, folder))


def victims_by_age_band_function(spark: SparkSession, folder: str) -> DataFrame:
    """Aggravated-assault victims per age band, banded by a Python row function."""
    return victims.victims_by_age_band_function(t.incidents(spark, folder))


def victims_by_age_band_division(spark: SparkSession, folder: str) -> DataFrame:
    """Aggravated-assault victims per division and age band."""
    return victims.victims_by_age_band_division(t.incidents(spark, folder), t.stations(spark, folder))


def age_band_pivot_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggravated-assault victims per report year, one column per age band."""
    return victims.age_band_pivot_by_year(t.incidents(spark, folder))


def closure_rates_by_division_year(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rate for every (report year, division)."""
    return closure.closure_rates_by_division_year(t.incidents(spark, folder), t.stations(spark, folder))


def top_closure_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per report year, divisions with the three highest closed-case rates, ties kept."""
    return closure.top_closure_divisions(t.incidents(spark, folder), t.stations(spark, folder))


def top_closure_divisions_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The top closed-case-rate divisions per year as one SQL statement over views."""
    return closure.top_closure_divisions_sql(spark, t.incidents(spark, folder),
                                             t.stations(spark, folder))


def top_closure_divisions_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Per report year, at most three divisions, ties broken by name."""
    return closure.top_closure_divisions_strict(t.incidents(spark, folder), t.stations(spark, folder))


def closure_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rates per (year, division), per year and overall."""
    return closure.closure_rate_rollup(t.incidents(spark, folder), t.stations(spark, folder))


def closure_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rate per division and victim age band."""
    return closure.closure_rate_by_age_band(t.incidents(spark, folder), t.stations(spark, folder))


def closure_rate_by_offense(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rate per offense code."""
    return closure.closure_rate_by_offense(t.incidents(spark, folder))


def closure_rate_by_weapon(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rate per weapon code, and for reports without one."""
    return closure.closure_rate_by_weapon(t.incidents(spark, folder))


def status_mix_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Open, cleared and unknown case counts per division."""
    return closure.status_mix_by_division(t.incidents(spark, folder), t.stations(spark, folder))


def parse_income_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP-code median income text turned into numbers."""
    return income.parse_income_amounts(t.income(spark, folder))


def income_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Median household income over average household size per ZIP code."""
    return income.income_per_capita(t.income(spark, folder), t.census(spark, folder))


def income_per_capita_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP codes ranked by income per capita."""
    return income.income_per_capita_ranked(t.income(spark, folder), t.census(spark, folder))


def population_weighted_income(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted average income per capita."""
    return income.population_weighted_income(t.income(spark, folder), t.census(spark, folder))


def zip_coverage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which ZIP codes appear in the income table, the census table or both."""
    return income.zip_coverage_reconciliation(t.income(spark, folder), t.census(spark, folder))


def weapon_incident_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, weapon-related located reports and their mean distance to the station."""
    return weapons.weapon_incident_distance(t.incidents(spark, folder), t.code_lines(spark, folder),
                                            t.stations(spark, folder))


def weapon_incidents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weapon-related located reports per division and report year."""
    return weapons.weapon_incidents_by_year(t.incidents(spark, folder), t.code_lines(spark, folder),
                                            t.stations(spark, folder))


def weapon_closure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, closed-case rates of weapon-related and other reports."""
    return weapons.weapon_closure_rates(t.incidents(spark, folder), t.code_lines(spark, folder),
                                        t.stations(spark, folder))


def parse_code_book(spark: SparkSession, folder: str) -> DataFrame:
    """Code-book lines split into code and description."""
    from beatwise.operators.tokens import parse_code_book as parse
    return parse(t.code_lines(spark, folder))


def explode_incident_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident row and code token."""
    return codes.explode_incident_codes(t.incidents(spark, folder))


def top_mo_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most-reported codes with descriptions, ties kept."""
    return codes.top_mo_codes(t.incidents(spark, folder), t.code_lines(spark, folder))


def unknown_mo_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code tokens that the code book does not define."""
    return codes.unknown_mo_codes(t.incidents(spark, folder), t.code_lines(spark, folder))


def code_book_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes the code-book lists on more than one line."""
    return codes.code_book_conflicts(t.code_lines(spark, folder))


def approx_top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes making up at least one percent of all code occurrences."""
    return codes.approx_top_codes(t.incidents(spark, folder))


def approx_distinct_codes_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct codes per division."""
    return codes.approx_distinct_codes_by_division(t.incidents(spark, folder), t.stations(spark, folder))


def mo_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty most frequent code pairs on the same report, ties kept."""
    return codes.mo_code_pairs(t.incidents(spark, folder))


def frequent_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Code sets held by at least one percent of coded reports."""
    return codes.frequent_code_sets(t.incidents(spark, folder))


def distinct_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Incident rows with exact repeats removed."""
    return quality.distinct_report_rows(t.incidents(spark, folder))


def repeated_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Report numbers on more than one row and whether their rows disagree."""
    return quality.repeated_report_numbers(t.incidents(spark, folder))


def profile_incident_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null and distinct-value counts for every incident column."""
    return quality.profile_incident_columns(t.incidents(spark, folder))


def area_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per precinct, reports whose area name differs from the division name."""
    return quality.area_name_mismatches(t.incidents(spark, folder), t.stations(spark, folder))


def validate_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Split incident rows into a typed valid table and a quarantine table; count outcomes."""
    out = fresh_output_path(spark, "validated-incidents")
    return quality.validate_incident_reports(t.incidents(spark, folder), t.stations(spark, folder), out)


def parse_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident row with its parsed report timestamp and year."""
    return temporal.parse_report_dates(t.incidents(spark, folder))


def latest_reports_head(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recent incident rows."""
    return temporal.latest_reports_head(t.incidents(spark, folder))


def monthly_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct reports per area and report month."""
    return temporal.monthly_incident_counts(t.incidents(spark, folder))


def incident_count_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per division and year with the change from the previous year."""
    return temporal.incident_count_year_over_year(t.incidents(spark, folder), t.stations(spark, folder))


def rolling_28_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows per area with a trailing 28-day total."""
    return temporal.rolling_28_day_counts(t.incidents(spark, folder))


def reporting_delay_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from occurrence to report per division."""
    return temporal.reporting_delay_by_division(t.incidents(spark, folder), t.stations(spark, folder))


def occurrence_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per area and hour of occurrence."""
    return temporal.occurrence_hour_profile(t.incidents(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day of the week and hour of occurrence."""
    return temporal.weekday_hour_profile(t.incidents(spark, folder))


def weekly_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which an area had unusually many reports."""
    return temporal.weekly_count_anomalies(t.incidents(spark, folder))


def victim_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Victims per division by sex and descent."""
    return demographics.victim_demographics(t.incidents(spark, folder), t.stations(spark, folder))


def victim_age_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of recorded victim ages per division."""
    return demographics.victim_age_quartiles(t.incidents(spark, folder), t.stations(spark, folder))


def approx_victim_age_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of recorded victim ages per division, in bounded memory."""
    return demographics.approx_victim_age_quartiles(t.incidents(spark, folder), t.stations(spark, folder))


def top_offenses_per_division(spark: SparkSession, folder: str) -> DataFrame:
    """The five most reported offenses per division, ties kept."""
    return demographics.top_offenses_per_division(t.incidents(spark, folder), t.stations(spark, folder))


def premise_weapon_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports by premise and weapon."""
    return demographics.premise_weapon_counts(t.incidents(spark, folder))


def spatial_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Located rows and reports per one-hundredth-degree grid cell."""
    return spatial.spatial_grid_density(t.incidents(spark, folder))


def report_hot_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty street locations with the most reports, ties kept."""
    return spatial.report_hot_locations(t.incidents(spark, folder))


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest station of every located report."""
    return spatial.nearest_station(t.incidents(spark, folder), t.stations(spark, folder))


def incidents_nearer_other_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, located reports closer to another division's station."""
    return spatial.incidents_nearer_other_station(t.incidents(spark, folder), t.stations(spark, folder))


def station_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, mean and largest great-circle distance from reports to the station."""
    return spatial.station_distance_km(t.incidents(spark, folder), t.stations(spark, folder))


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty k-means hotspots of located incidents with their centres and sizes."""
    return spatial.hotspot_clusters(t.incidents(spark, folder))


def merge_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current version of every report after the weekly revisions."""
    out = fresh_output_path(spark, "current-reports")
    return revisions.merge_report_revisions(t.incidents(spark, folder), t.revisions(spark, folder), out)


def current_closure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rates per division and year from each report's current status."""
    return revisions.current_closure_rates(t.incidents(spark, folder), t.revisions(spark, folder),
                                           t.stations(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every status change between consecutive weekly extracts of a report."""
    return revisions.status_transitions(t.revisions(spark, folder))


def days_to_clearance(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, days from report to the first extract showing the case cleared."""
    return revisions.days_to_clearance(t.revisions(spark, folder), t.stations(spark, folder))


def sampled_closure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-case rate per division estimated from a ten percent row sample."""
    return sampling.sampled_closure_rates(t.incidents(spark, folder), t.stations(spark, folder))


def stratified_incident_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A ten percent sample of incident rows in every division."""
    return sampling.stratified_incident_sample(t.incidents(spark, folder), t.stations(spark, folder))


def linked_incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of reports at the same address on the same or adjacent days."""
    return groups.linked_incident_groups(t.incidents(spark, folder))


def closure_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a clearance classifier on earlier years and report its AUC on later ones."""
    return models.closure_classifier(t.incidents(spark, folder))


def victim_age_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Plausible victim ages for reports without a recorded age."""
    return models.victim_age_imputation(t.incidents(spark, folder))


def monthly_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's report count for every area."""
    return models.monthly_count_forecast(t.incidents(spark, folder))


def partitioned_incident_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write incidents partitioned by report year and area; rows per written partition."""
    out = fresh_output_path(spark, "incidents-by-year-area")
    export_partitioned(with_report_year(t.incidents(spark, folder)), out)
    return partition_counts(spark, out)


# --- streaming jobs -----------------------------------------------------------------------
# Each reads its input table as a file stream, runs until everything present is processed and
# returns the resulting table. Output and checkpoint go to a fresh folder per run; a production
# deployment passes fixed folders to the ``beatwise.streaming`` functions instead.

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = fresh_output_path(spark, purpose)
    return f"{root}/table", f"{root}/checkpoint"


def _incident_stream(spark: SparkSession, folder: str) -> DataFrame:
    from beatwise.schemas import INCIDENT_SCHEMA
    from beatwise.streaming.sources import parquet_stream, table_stream_path
    return parquet_stream(spark, table_stream_path(folder, t.INCIDENTS), INCIDENT_SCHEMA)


def stream_division_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows and closed rows per division and year over a stream of incident rows."""
    from beatwise.streaming.jobs import start_division_counts
    table, ckpt = _stream_dirs(spark, "stream-division-counts")
    start_division_counts(_incident_stream(spark, folder), t.stations(spark, folder), table,
                          ckpt).awaitTermination()
    return spark.read.parquet(table)


def stream_dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each report number passed on once from a stream of incident rows."""
    from beatwise.streaming.jobs import start_dedup
    table, ckpt = _stream_dirs(spark, "stream-dedup-reports")
    start_dedup(_incident_stream(spark, folder), table, ckpt).awaitTermination()
    return spark.read.parquet(table).select("incident_id", "reported_at", "area_id", "offense",
                                            "status", "lat", "lon")


def stream_weapon_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for every streamed incident row carrying a weapon-related code."""
    from beatwise.streaming.jobs import start_weapon_alerts
    table, ckpt = _stream_dirs(spark, "stream-weapon-alerts")
    lines = t.code_lines(spark, folder)
    listed = weapons.weapon_code_list(lines)
    start_weapon_alerts(_incident_stream(spark, folder), weapons.weapon_codes(lines) if listed is None else listed,
                        table, ckpt).awaitTermination()
    return spark.read.parquet(table).select("incident_id", "area_id", "reported_at", "code", "matches")


def stream_apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a current-state table from the base reports and apply the revisions as a stream."""
    from beatwise.schemas import REVISION_SCHEMA
    from beatwise.streaming.revisions import (read_current_table, seed_current_table,
                                              start_apply_revisions)
    from beatwise.streaming.sources import parquet_stream, table_stream_path
    root = fresh_output_path(spark, "stream-current-reports")
    table = f"{root}/table"
    seed_current_table(t.incidents(spark, folder), table)
    stream = parquet_stream(spark, table_stream_path(folder, t.REVISIONS), REVISION_SCHEMA)
    start_apply_revisions(stream, table, f"{root}/checkpoint").awaitTermination()
    return read_current_table(spark, table).select("incident_id", "status_code", "status",
                                                   "victim_age", "extracted_at", "source")


def report_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every report from the weekly extracts, with the period in which it held."""
    return history.report_version_history(t.revisions(spark, folder))


def open_case_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open and closed reports per division at the end of each month, as known by then."""
    return history.open_case_backlog(t.revisions(spark, folder), t.stations(spark, folder))


def open_case_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of reports still open after each number of weeks, per division."""
    return history.open_case_survival(t.revisions(spark, folder), t.stations(spark, folder))


def near_repeat_burglaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, burglaries that another one follows within 500 metres and a month."""
    return repeats.near_repeat_burglaries(t.incidents(spark, folder), t.stations(spark, folder))


def repaired_mo_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code tokens that lost leading zeros, matched back to the code book."""
    return codes.repaired_mo_codes(t.incidents(spark, folder), t.code_lines(spark, folder))


def weapon_pattern_review(spark: SparkSession, folder: str) -> DataFrame:
    """Code-book entries on which the usual and the whole-word weapon pattern disagree."""
    return weapons.weapon_pattern_review(t.code_lines(spark, folder), t.incidents(spark, folder))


def offense_adjusted_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Closed cases per division and year against what city-wide rates of the same offenses would give."""
    return closure.offense_adjusted_closure(t.incidents(spark, folder), t.stations(spark, folder))


def fill_missing_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Reports without a position, with the mean position of reports at the same address."""
    return spatial.fill_missing_positions(t.incidents(spark, folder))


def anonymous_victim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Victim counts for publication: every group covers at least ten reports."""
    return publishing.anonymous_victim_counts(t.incidents(spark, folder), t.stations(spark, folder))


def closure_rank_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """How sure each division's place among a year's top three closed-case rates is."""
    return certainty.closure_rank_certainty(t.incidents(spark, folder), t.stations(spark, folder))


def hotspot_map_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's reports fall into the past year's hundred busiest grid cells."""
    return patrols.hotspot_map_hit_rate(t.incidents(spark, folder))


def new_station_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Where five more police stations would bring reports closest to a station."""
    return patrols.new_station_sites(t.incidents(spark, folder), t.stations(spark, folder))


def similar_cleared_reports(spark: SparkSession, folder: str) -> DataFrame:
    """For open reports, the cleared reports of the same offense with the most similar codes."""
    return leads.similar_cleared_reports(t.incidents(spark, folder))
