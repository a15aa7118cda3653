"""Each job agrees with a plain-SQL statement of its result, evaluated by DuckDB."""

import pytest

from scorewell.plans import jobs, market, reports, statistics, students, uploads
from scorewell.plans.dashboard import DASHBOARD_REFRESH_SQL
from tests.compare import assert_same_rows

CASES = [
    (jobs.category_counts, reports.CATEGORY_COUNTS_SQL, True),
    (jobs.score_totals, reports.SCORE_TOTALS_SQL, True),
    (jobs.degree_cohort, reports.DEGREE_COHORT_SQL, False),
    (jobs.high_performers, reports.HIGH_PERFORMERS_FEMALE_SQL, False),
    (jobs.high_performers_male, reports.HIGH_PERFORMERS_MALE_SQL, False),
    (jobs.enriched_scores, reports.ENRICHED_SCORES_SQL, False),
    (jobs.salary_vs_scores, reports.SALARY_VS_SCORES_SQL, True),
    (jobs.regional_report, reports.REGIONAL_REPORT_SQL, True),
    (jobs.category_values_profile, reports.CATEGORY_VALUES_PROFILE_SQL, False),
    (jobs.unmatched_lookup_keys, reports.UNMATCHED_LOOKUP_KEYS_SQL, False),
    (jobs.school_report, reports.SCHOOL_REPORT_SQL, False),
    (jobs.top_schools_by_math, reports.TOP_SCHOOLS_BY_MATH_SQL, True),
    (jobs.gender_gap_by_region, reports.GENDER_GAP_BY_REGION_SQL, False),
    (jobs.prep_course_effect, reports.PREP_COURSE_EFFECT_SQL, False),
    (jobs.high_performer_counts, reports.HIGH_PERFORMER_COUNTS_SQL, False),
    (jobs.score_summary_stats, statistics.SCORE_SUMMARY_STATS_SQL, False),
    (jobs.score_histogram, statistics.SCORE_HISTOGRAM_SQL, False),
    (jobs.salary_score_correlation, statistics.SALARY_SCORE_CORRELATION_SQL, False),
    (jobs.math_score_linear_fit, statistics.MATH_SCORE_LINEAR_FIT_SQL, False),
    (jobs.distinct_students_exact, statistics.DISTINCT_STUDENTS_EXACT_SQL, False),
    (jobs.student_exact_dedup, students.STUDENT_EXACT_DEDUP_SQL, False),
    (jobs.student_current, students.STUDENT_CURRENT_SQL, False),
    (jobs.late_score_loads, students.LATE_SCORE_LOADS_SQL, False),
    (jobs.upload_validation, uploads.UPLOAD_VALIDATION_SQL, False),
    (jobs.upload_file_summary, uploads.UPLOAD_FILE_SUMMARY_SQL, False),
    (jobs.duplicate_uploads, uploads.DUPLICATE_UPLOADS_SQL, False),
    (jobs.market_refresh, market.MARKET_REFRESH_SQL, False),
    (jobs.missing_series, market.MISSING_SERIES_SQL, False),
    (jobs.feed_validation, market.FEED_VALIDATION_SQL, False),
    (jobs.feed_revisions, market.FEED_REVISIONS_SQL, False),
    (jobs.ticker_ytd_summary, market.TICKER_YTD_SUMMARY_SQL, False),
    (jobs.monthly_bars, market.MONTHLY_BARS_SQL, False),
    (jobs.latest_close, market.LATEST_CLOSE_SQL, False),
    (jobs.market_incremental_refresh, market.MARKET_BARS_SQL, False),
    (jobs.streaming_feed_upsert, market.MARKET_BARS_SQL, False),
    (jobs.streaming_category_counts, reports.CATEGORY_COUNTS_SQL, True),
    (jobs.dashboard_refresh, DASHBOARD_REFRESH_SQL, False),
    (jobs.school_month_trend, reports.SCHOOL_MONTH_TREND_SQL, False),
    (jobs.ticker_daily_returns, market.TICKER_DAILY_RETURNS_SQL, False),
    (jobs.market_breadth, market.MARKET_BREADTH_SQL, False),
    (jobs.adjusted_close_check, market.ADJUSTED_CLOSE_CHECK_SQL, False),
    (jobs.ticker_risk, market.TICKER_RISK_SQL, False),
    (jobs.student_history, students.STUDENT_HISTORY_SQL, False),
    (jobs.students_cleaned, students.STUDENTS_CLEANED_SQL, False),
    (jobs.table_scan, reports.STUDENT_TABLE_SQL, False),
    (jobs.sql_scan_all, reports.STUDENT_TABLE_SQL, False),
    (jobs.score_columns, reports.SCORE_COLUMNS_SQL, False),
    (jobs.load_student_table, reports.STUDENT_TABLE_SQL, False),
    (jobs.named_catalog_load, jobs.NAMED_CATALOG_LOAD_SQL, False),
    (jobs.ytd_market_bars, market.MARKET_REFRESH_SQL, False),
    (jobs.market_bars, market.MARKET_BARS_SQL, False),
    (jobs.market_row_count, market.MARKET_ROW_COUNT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql, ordered):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered, tol=1e-7)
