"""Pairs of (job, DuckDB statement) for every analysis whose result is fully determined."""

from beatwise import jobs
from beatwise.plans import (closure, codes, demographics, groups, history, income, patrols, publishing,
                            quality, revisions, spatial, temporal, victims, weapons)
from beatwise.sources import export

CASES = {
    "victims_by_age_band": (jobs.victims_by_age_band, victims.VICTIMS_BY_AGE_BAND_SQL),
    "victims_by_age_band_function": (jobs.victims_by_age_band_function, victims.VICTIMS_BY_AGE_BAND_SQL),
    "victims_by_age_band_division": (jobs.victims_by_age_band_division, victims.VICTIMS_BY_AGE_BAND_DIVISION_SQL),
    "age_band_pivot_by_year": (jobs.age_band_pivot_by_year, victims.AGE_BAND_PIVOT_BY_YEAR_SQL),
    "top_closure_divisions": (jobs.top_closure_divisions, closure.TOP_CLOSURE_DIVISIONS_SQL),
    "top_closure_divisions_sql": (jobs.top_closure_divisions_sql, closure.TOP_CLOSURE_DIVISIONS_SQL),
    "top_closure_divisions_strict": (jobs.top_closure_divisions_strict, closure.TOP_CLOSURE_DIVISIONS_STRICT_SQL),
    "closure_rates_by_division_year": (jobs.closure_rates_by_division_year, closure.CLOSURE_RATES_BY_DIVISION_YEAR_SQL),
    "closure_rate_rollup": (jobs.closure_rate_rollup, closure.CLOSURE_RATE_ROLLUP_SQL),
    "closure_rate_by_age_band": (jobs.closure_rate_by_age_band, closure.CLOSURE_RATE_BY_AGE_BAND_SQL),
    "weekday_hour_profile": (jobs.weekday_hour_profile, temporal.WEEKDAY_HOUR_PROFILE_SQL),
    "closure_rate_by_offense": (jobs.closure_rate_by_offense, closure.CLOSURE_RATE_BY_OFFENSE_SQL),
    "closure_rate_by_weapon": (jobs.closure_rate_by_weapon, closure.CLOSURE_RATE_BY_WEAPON_SQL),
    "status_mix_by_division": (jobs.status_mix_by_division, closure.STATUS_MIX_BY_DIVISION_SQL),
    "parse_income_amounts": (jobs.parse_income_amounts, income.PARSE_INCOME_AMOUNTS_SQL),
    "income_per_capita": (jobs.income_per_capita, income.INCOME_PER_CAPITA_SQL),
    "income_per_capita_ranked": (jobs.income_per_capita_ranked, income.INCOME_PER_CAPITA_RANKED_SQL),
    "population_weighted_income": (jobs.population_weighted_income, income.POPULATION_WEIGHTED_INCOME_SQL),
    "zip_coverage_reconciliation": (jobs.zip_coverage_reconciliation, income.ZIP_COVERAGE_RECONCILIATION_SQL),
    "weapon_incident_distance": (jobs.weapon_incident_distance, weapons.WEAPON_INCIDENT_DISTANCE_SQL),
    "weapon_incidents_by_year": (jobs.weapon_incidents_by_year, weapons.WEAPON_INCIDENTS_BY_YEAR_SQL),
    "weapon_closure_rates": (jobs.weapon_closure_rates, weapons.WEAPON_CLOSURE_RATES_SQL),
    "parse_code_book": (jobs.parse_code_book, codes.PARSE_CODE_BOOK_SQL),
    "explode_incident_codes": (jobs.explode_incident_codes, codes.EXPLODE_INCIDENT_CODES_SQL),
    "top_mo_codes": (jobs.top_mo_codes, codes.TOP_MO_CODES_SQL),
    "unknown_mo_codes": (jobs.unknown_mo_codes, codes.UNKNOWN_MO_CODES_SQL),
    "code_book_conflicts": (jobs.code_book_conflicts, codes.CODE_BOOK_CONFLICTS_SQL),
    "mo_code_pairs": (jobs.mo_code_pairs, codes.MO_CODE_PAIRS_SQL),
    "distinct_report_rows": (jobs.distinct_report_rows, quality.DISTINCT_REPORT_ROWS_SQL),
    "repeated_report_numbers": (jobs.repeated_report_numbers, quality.REPEATED_REPORT_NUMBERS_SQL),
    "profile_incident_columns": (jobs.profile_incident_columns, quality.PROFILE_INCIDENT_COLUMNS_SQL),
    "area_name_mismatches": (jobs.area_name_mismatches, quality.AREA_NAME_MISMATCHES_SQL),
    "validate_incident_reports": (jobs.validate_incident_reports, quality.VALIDATE_INCIDENT_REPORTS_SQL),
    "parse_report_dates": (jobs.parse_report_dates, temporal.PARSE_REPORT_DATES_SQL),
    "latest_reports_head": (jobs.latest_reports_head, temporal.LATEST_REPORTS_HEAD_SQL),
    "monthly_incident_counts": (jobs.monthly_incident_counts, temporal.MONTHLY_INCIDENT_COUNTS_SQL),
    "incident_count_year_over_year": (jobs.incident_count_year_over_year, temporal.INCIDENT_COUNT_YEAR_OVER_YEAR_SQL),
    "rolling_28_day_counts": (jobs.rolling_28_day_counts, temporal.ROLLING_28_DAY_COUNTS_SQL),
    "reporting_delay_by_division": (jobs.reporting_delay_by_division, temporal.REPORTING_DELAY_BY_DIVISION_SQL),
    "occurrence_hour_profile": (jobs.occurrence_hour_profile, temporal.OCCURRENCE_HOUR_PROFILE_SQL),
    "weekly_count_anomalies": (jobs.weekly_count_anomalies, temporal.WEEKLY_COUNT_ANOMALIES_SQL),
    "victim_demographics": (jobs.victim_demographics, demographics.VICTIM_DEMOGRAPHICS_SQL),
    "victim_age_quartiles": (jobs.victim_age_quartiles, demographics.VICTIM_AGE_QUARTILES_SQL),
    "top_offenses_per_division": (jobs.top_offenses_per_division, demographics.TOP_OFFENSES_PER_DIVISION_SQL),
    "premise_weapon_counts": (jobs.premise_weapon_counts, demographics.PREMISE_WEAPON_COUNTS_SQL),
    "spatial_grid_density": (jobs.spatial_grid_density, spatial.SPATIAL_GRID_DENSITY_SQL),
    "report_hot_locations": (jobs.report_hot_locations, spatial.REPORT_HOT_LOCATIONS_SQL),
    "nearest_station": (jobs.nearest_station, spatial.NEAREST_STATION_SQL),
    "incidents_nearer_other_station": (jobs.incidents_nearer_other_station, spatial.INCIDENTS_NEARER_OTHER_STATION_SQL),
    "station_distance_km": (jobs.station_distance_km, spatial.STATION_DISTANCE_KM_SQL),
    "current_closure_rates": (jobs.current_closure_rates, revisions.CURRENT_CLOSURE_RATES_SQL),
    "status_transitions": (jobs.status_transitions, revisions.STATUS_TRANSITIONS_SQL),
    "days_to_clearance": (jobs.days_to_clearance, revisions.DAYS_TO_CLEARANCE_SQL),
    "report_version_history": (jobs.report_version_history, history.REPORT_VERSION_HISTORY_SQL),
    "open_case_backlog": (jobs.open_case_backlog, history.OPEN_CASE_BACKLOG_SQL),
    "open_case_survival": (jobs.open_case_survival, history.OPEN_CASE_SURVIVAL_SQL),
    "repaired_mo_codes": (jobs.repaired_mo_codes, codes.REPAIRED_MO_CODES_SQL),
    "weapon_pattern_review": (jobs.weapon_pattern_review, weapons.WEAPON_PATTERN_REVIEW_SQL),
    "offense_adjusted_closure": (jobs.offense_adjusted_closure, closure.OFFENSE_ADJUSTED_CLOSURE_SQL),
    "fill_missing_positions": (jobs.fill_missing_positions, spatial.FILL_MISSING_POSITIONS_SQL),
    "anonymous_victim_counts": (jobs.anonymous_victim_counts, publishing.ANONYMOUS_VICTIM_COUNTS_SQL),
    "hotspot_map_hit_rate": (jobs.hotspot_map_hit_rate, patrols.HOTSPOT_MAP_HIT_RATE_SQL),
    "linked_incident_groups": (jobs.linked_incident_groups, groups.LINKED_INCIDENT_GROUPS_SQL),
    "partitioned_incident_export": (jobs.partitioned_incident_export, export.PARTITIONED_INCIDENT_EXPORT_SQL),
}
