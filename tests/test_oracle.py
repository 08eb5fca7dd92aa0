"""Each query against independently written DuckDB SQL over the same tables,
on a generated scale and on the small tables with nulls and repeated keys."""

import pytest

from epiframe.plans import analytics as A
from epiframe.plans import audits as U
from epiframe.plans import coverage as C
from epiframe.plans import hospital as H
from epiframe.plans import report as R

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (A.combined_view, A.COMBINED_VIEW_SQL),
    (A.highest_rate_at_date, A.HIGHEST_RATE_AT_DATE_SQL),
    (A.lowest_rates_at_date, A.LOWEST_RATES_AT_DATE_SQL),
    (A.top_cases_among_richest, A.TOP_CASES_AMONG_RICHEST_SQL),
    (A.top_cases_among_richest_reporting, A.TOP_CASES_AMONG_RICHEST_REPORTING_SQL),
    (A.region_rates_at_date, A.REGION_RATES_AT_DATE_SQL),
    (A.region_rates_by_week, A.REGION_RATES_BY_WEEK_SQL),
    (A.weekly_rate_rankings, A.WEEKLY_RATE_RANKINGS_SQL),
    (A.latest_cases_per_country, A.LATEST_CASES_PER_COUNTRY_SQL),
    (A.duplicate_countries, A.DUPLICATE_COUNTRIES_SQL),
    (A.duplicate_weekly, A.DUPLICATE_WEEKLY_SQL),
    (A.duplicate_combined, A.DUPLICATE_COMBINED_SQL),
    (A.distinct_rows, A.DISTINCT_ROWS_SQL),
    (A.join_top_k_cohort, A.JOIN_TOP_K_COHORT_SQL),
    (A.group_max, A.GROUP_MAX_SQL),
    (A.ratio_of_sums, A.RATIO_OF_SUMS_SQL),
    (A.sort_descending, A.SORT_DESCENDING_SQL),
    (A.top_k, A.TOP_K_SQL),
    (A.bottom_k, A.BOTTOM_K_SQL),
    (A.project_rename, A.PROJECT_RENAME_SQL),
    (A.filter_week_of_date, A.FILTER_WEEK_OF_DATE_SQL),
    (A.filter_not_null, A.FILTER_NOT_NULL_SQL),
    (A.latest_non_null_per_key, A.LATEST_NON_NULL_PER_KEY_SQL),
    (A.per_capita_rate, A.PER_CAPITA_RATE_SQL),
    (A.trim_spaces, A.TRIM_SPACES_SQL),
    (A.parse_iso_week_labels, H.PARSE_ISO_WEEK_LABELS_SQL),
    (A.sheet_duplicate_names, A.SHEET_DUPLICATE_NAMES_SQL),
    (H.filter_indicator, H.FILTER_INDICATOR_SQL),
    (H.join_trimmed_keys, H.JOIN_TRIMMED_KEYS_SQL),
    (H.join_on_iso_week, H.JOIN_ON_ISO_WEEK_SQL),
    (H.measure_ratio, H.MEASURE_RATIO_SQL),
    (H.argmax_row_per_group, H.ARGMAX_ROW_PER_GROUP_SQL),
    (H.parse_iso_week_w_labels, H.PARSE_ISO_WEEK_W_LABELS_SQL),
    (H.parse_day_first_dates, H.PARSE_DAY_FIRST_DATES_SQL),
    (H.extract_year_week, H.EXTRACT_YEAR_WEEK_SQL),
    (H.format_year_week, H.FORMAT_YEAR_WEEK_SQL),
    (R.icu_case_panel, R.ICU_CASE_PANEL_SQL),
    (R.sql_to_frame, R.ICU_CASE_PANEL_SQL),
    (R.scatter_gdp_cases, R.SCATTER_GDP_CASES_SQL),
    (R.scatter_gdp_icu, R.SCATTER_GDP_ICU_SQL),
    (R.scatter_cases_icu, R.SCATTER_CASES_ICU_SQL),
    (R.panel_correlations, R.PANEL_CORRELATIONS_SQL),
    (R.icu_cases_linear_fit, R.ICU_CASES_LINEAR_FIT_SQL),
    (U.unmatched_country_names, U.UNMATCHED_COUNTRY_NAMES_SQL),
    (U.country_name_variants, U.COUNTRY_NAME_VARIANTS_SQL),
    (U.missing_weeks_per_country, U.MISSING_WEEKS_PER_COUNTRY_SQL),
    (C.cumulative_count_consistency, C.CUMULATIVE_COUNT_CONSISTENCY_SQL),
    (C.hospital_case_week_coverage, C.HOSPITAL_CASE_WEEK_COVERAGE_SQL),
    (C.icu_occupancy_by_region_week, C.ICU_OCCUPANCY_BY_REGION_WEEK_SQL),
    (C.weekly_feed_snapshot_diff, C.WEEKLY_FEED_SNAPSHOT_DIFF_SQL),
]

# Queries whose results hold floating-point statistics are compared with a
# looser tolerance.
STATISTICS = {R.panel_correlations, R.icu_cases_linear_fit}


def _round_floats(rows, digits):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(query(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    if query in STATISTICS:
        got, want = _round_floats(got, 6), _round_floats(want, 6)
    assert_same_rows(got, want, query.__name__)
