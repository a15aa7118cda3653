"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds one ``<name>.parquet`` per table (``student_scores``, ``parent_regions``,
``score_uploads``, ``watchlist``, ``quote_feed``). Jobs that keep state (stored tables, streaming
checkpoints) write below the session's warehouse folder or its shared checkpoint folder. The
jobs define the tables they write, so a new release that changes a table's columns replaces it
(``allow_schema_change``) instead of failing on the older version.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.plans import market, reports, statistics, students, uploads
from scorewell.plans.dashboard import refresh_dashboard
from scorewell.plans.prediction import predict_math_scores
from scorewell.sources.catalog import TableStore, list_tables
from scorewell.sources.files import read_table, sql_scan
from scorewell.storage import fresh_folder
from scorewell.streaming.jobs import (
    category_counts_stream,
    feed_upsert_stream,
    read_stream,
)

log = logging.getLogger(__name__)

#: The as-of date of the year-to-date market jobs.
MARKET_AS_OF = _dt.date(2025, 6, 1)
#: Math scores of exams from this day on are predicted from those of earlier ones.
PREDICTED_SINCE = _dt.date(2025, 1, 1)


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_scores")


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parent_regions")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_feed")


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_uploads")


# -- student reports ---------------------------------------------------------------------------


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student rows per parental education level, largest first (dashboard tile)."""
    return reports.category_counts(_students(spark, tables_dir))


def score_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total math score per education level and gender."""
    return reports.score_totals(_students(spark, tables_dir))


def degree_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose parents hold a bachelor's or master's degree."""
    return reports.degree_cohort(_students(spark, tables_dir))


def high_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female students without a preparation course who scored above 80 in math."""
    return reports.high_performers(_students(spark, tables_dir), "female")


def high_performers_male(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male students without a preparation course who scored above 80 in math."""
    return reports.high_performers(_students(spark, tables_dir), "male")


def enriched_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student row with its parental-education town and salary."""
    return reports.enriched_scores(_students(spark, tables_dir), _lookup(spark, tables_dir))


def salary_vs_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean math and reading score per town and salary, lowest salary first."""
    return reports.salary_vs_scores(_students(spark, tables_dir), _lookup(spark, tables_dir))


def regional_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and town: mean math, student-weighted salary, math-score count."""
    return reports.regional_report(_students(spark, tables_dir), _lookup(spark, tables_dir))


def category_values_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the categorical columns with its row count (data quality)."""
    return reports.category_values_profile(_students(spark, tables_dir))


def unmatched_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education levels the lookup join drops, with their row counts."""
    return reports.unmatched_lookup_keys(_students(spark, tables_dir), _lookup(spark, tables_dir))


def school_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school: rows, distinct students and mean scores."""
    return reports.school_report(_students(spark, tables_dir))


def top_schools_by_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten schools with the best mean math score (at least 30 scores)."""
    return reports.top_schools_by_math(_students(spark, tables_dir))


def gender_gap_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province: female and male mean math score and the gap."""
    return reports.gender_gap_by_region(_students(spark, tables_dir), _lookup(spark, tables_dir))


def prep_course_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores per preparation course and lunch type."""
    return reports.prep_course_effect(_students(spark, tables_dir))


def high_performer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High performers per school and gender."""
    return reports.high_performer_counts(_students(spark, tables_dir))


def school_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean scores per school and exam month."""
    return reports.school_month_trend(_students(spark, tables_dir))


#: The score columns of the student table, as the score reports read them.
def math_score_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Math scores of this year's exams as predicted from the students' other scores and background."""
    return predict_math_scores(_students(spark, tables_dir), PREDICTED_SINCE)


SCORE_COLUMNS = [
    "gender",
    "lunch",
    "parental_level_of_education",
    "test_preparation_course",
    "math_score",
    "reading_score",
    "writing_score",
]


def _registered_students(spark: SparkSession, tables_dir: str) -> str:
    store = TableStore(spark)
    store.register_external("student_scores", f"{tables_dir.rstrip('/')}/student_scores.parquet")
    return store.qualified("student_scores")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table read from the catalog by its qualified name."""
    return spark.table(_registered_students(spark, tables_dir))


def sql_scan_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns and rows of the stored student table through SQL."""
    return sql_scan(spark, _registered_students(spark, tables_dir))


def score_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score columns of every student row, in report order."""
    return _students(spark, tables_dir).select(*SCORE_COLUMNS)


def load_student_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the landed student rows into the stored ``student_scores_loaded`` table, replacing it."""
    store = TableStore(spark)
    store.replace("student_scores_loaded", _students(spark, tables_dir), allow_schema_change=True)
    return store.read("student_scores_loaded")


def named_catalog_load(
    spark: SparkSession, tables_dir: str, catalog: str = "spark_catalog", schema: str = "school_and_market"
) -> DataFrame:
    """Store the student and market tables under their full names and count the rows of what the schema holds.

    The schema is created if it is missing, and each run replaces all rows of both tables.
    """
    store = TableStore(spark, database=schema, catalog=catalog)
    store.replace("student_scores", _students(spark, tables_dir), allow_schema_change=True)
    store.replace("market_data", ytd_market_bars(spark, tables_dir), allow_schema_change=True)
    names = [row["tableName"] for row in list_tables(spark, schema, catalog).collect()]
    counts = (
        spark.table(store.qualified(name)).agg(F.lit(name.lower()).alias("table_name"), F.count("*").alias("n_rows"))
        for name in names
    )
    return reduce(DataFrame.union, counts)


NAMED_CATALOG_LOAD_SQL = f"""
SELECT 'student_scores' AS table_name, count(*) AS n_rows FROM student_scores
UNION ALL SELECT 'market_data', count(*) FROM ({market.MARKET_REFRESH_SQL})
"""


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the student table in the catalog and preview ten of its rows through SQL."""
    return sql_scan(spark, _registered_students(spark, tables_dir), limit=10)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard's report tables and return how many rows each got."""
    return refresh_dashboard(
        spark,
        TableStore(spark),
        _students(spark, tables_dir),
        _lookup(spark, tables_dir),
        allow_schema_change=True,
    )


# -- statistics --------------------------------------------------------------------------------


def score_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and standard deviation of math per level."""
    return statistics.score_summary_stats(_students(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Math scores in ten-point bands per gender."""
    return statistics.score_histogram(_students(spark, tables_dir))


def salary_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of lookup salary and math score."""
    return statistics.salary_score_correlation(
        _students(spark, tables_dir), _lookup(spark, tables_dir)
    )


def math_score_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of math on reading and writing scores, with R squared."""
    return statistics.math_score_linear_fit(_students(spark, tables_dir))


def distinct_students_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct students per school and exam date."""
    return statistics.distinct_students_exact(_students(spark, tables_dir))


def distinct_students_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct students per school (fixed-size sketches)."""
    return statistics.distinct_students_approx(_students(spark, tables_dir))


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of math per level."""
    return statistics.score_quantiles_approx(_students(spark, tables_dir))


# -- student table upkeep ----------------------------------------------------------------------


def student_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table without rows a repeated load appended twice."""
    return students.student_exact_dedup(_students(spark, tables_dir))


def student_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's row from the latest load."""
    return students.student_current(_students(spark, tables_dir))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each student's row and when it was current, for reports as of a past date."""
    return students.student_history(_students(spark, tables_dir))


def students_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored table of cleaned current students and return its rows."""
    store = TableStore(spark)
    cleaned = students.students_cleaned(_students(spark, tables_dir))
    store.replace("students_cleaned", cleaned, allow_schema_change=True)
    return store.read("students_cleaned")


def late_score_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than 30 days after the exam, for follow-up."""
    return students.late_score_loads(_students(spark, tables_dir))


# -- uploads -----------------------------------------------------------------------------------


def upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the valid upload lines, quarantine the rest, and return the stored quarantine."""
    store = TableStore(spark)
    uploads.validate_uploads(store, _uploads(spark, tables_dir), allow_schema_change=True)
    return store.read("upload_quarantine")


def upload_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: data, blank, valid and invalid line counts."""
    return uploads.upload_file_summary(_uploads(spark, tables_dir))


def upload_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numbered upload: valid lines, and those that reached the student table."""
    numbered = read_table(spark, tables_dir, "numbered_uploads")
    return uploads.upload_load_reconciliation(numbered, _students(spark, tables_dir))


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that repeat an earlier upload exactly, so reloads can skip them."""
    return uploads.duplicate_uploads(_uploads(spark, tables_dir))


# -- market ------------------------------------------------------------------------------------


def market_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored year-to-date market table and return its rows."""
    result = market.refresh_market_table(
        TableStore(spark),
        _watchlist(spark, tables_dir),
        _feed(spark, tables_dir),
        MARKET_AS_OF,
        allow_schema_change=True,
    )
    log.info(
        "market table refreshed: %d rows; watched symbols without data: %d",
        result.row_count,
        result.missing.count(),
    )
    return result.table


def ytd_market_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date bars of the watched symbols as the refresh would store them (nothing written)."""
    return market.ytd_bars(_watchlist(spark, tables_dir), _feed(spark, tables_dir), MARKET_AS_OF)


def market_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long market table implied by the whole feed: latest fetch per bar, empty bars dropped."""
    return market.market_bars(_feed(spark, tables_dir))


def market_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored market table and count its rows as stored."""
    table = market_refresh(spark, tables_dir)
    return table.agg(F.count("*").alias("row_count"))


def missing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched symbols for which the provider returned no year-to-date data."""
    watchlist = _watchlist(spark, tables_dir)
    bars = market.ytd_bars(watchlist, _feed(spark, tables_dir), MARKET_AS_OF)
    return market.missing_symbols(watchlist, bars)


def feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine contradictory provider bars and return the stored quarantine."""
    store = TableStore(spark)
    store.replace(
        "feed_quarantine", market.feed_validation(_feed(spark, tables_dir)), allow_schema_change=True
    )
    return store.read("feed_quarantine")


def feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars the provider revised: versions, first and last fetch, adjusted-close change."""
    return market.feed_revisions(_feed(spark, tables_dir))


def ticker_ytd_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: year-to-date first and last day, range and return."""
    bars = market.ytd_bars(_watchlist(spark, tables_dir), _feed(spark, tables_dir), MARKET_AS_OF)
    return market.ticker_ytd_summary(bars)


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars rolled up per symbol and month."""
    return market.monthly_bars(market.market_bars(_feed(spark, tables_dir)))


def latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest close and its date."""
    return market.latest_close(market.market_bars(_feed(spark, tables_dir)))


def ticker_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's close and its return against the previous close."""
    return market.ticker_daily_returns(market.market_bars(_feed(spark, tables_dir)))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and day, the watched symbols that rose, fell or stayed."""
    bars = market.market_bars(_feed(spark, tables_dir))
    return market.market_breadth(bars, _watchlist(spark, tables_dir))


def adjusted_close_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose adjusted close contradicts the dividends, to follow up unreported ones."""
    bars = market.market_bars(_feed(spark, tables_dir))
    return market.adjusted_close_check(bars, read_table(spark, tables_dir, "dividends"))


def ticker_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched symbol's year-to-date volatility and greatest fall."""
    return market.ticker_risk(ytd_market_bars(spark, tables_dir))


def market_incremental_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the long market table up to date with every fetch in the feed.

    ``state_dir`` keeps the table and how far it has come: a later run with the same folder applies
    only newer fetches. Without it the table is new.
    """
    store = TableStore(spark, root=state_dir or fresh_folder(spark, "market_incremental"))
    table = market.IncrementalMarketTable(store)
    table.apply_feed(_feed(spark, tables_dir))
    return table.read()


# -- streaming ---------------------------------------------------------------------------------


def streaming_feed_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Consume the landed feed as a stream and upsert it into the long market table.

    A later run with the same ``state_dir`` reads only files that landed since.
    """
    run = state_dir or fresh_folder(spark, "feed_stream")
    table = market.IncrementalMarketTable(TableStore(spark, root=f"{run}/tables"))
    feed = _feed(spark, tables_dir)
    stream = read_stream(spark, f"{tables_dir.rstrip('/')}/quote_feed.parquet", feed)
    feed_upsert_stream(stream, table, f"{run}/checkpoint")
    return table.read()


def streaming_category_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep running per-level counts over the student load stream; return the final counts.

    A later run with the same ``state_dir`` adds only files that landed since.
    """
    run = state_dir or fresh_folder(spark, "category_stream")
    store = TableStore(spark, root=f"{run}/tables")
    source = _students(spark, tables_dir)
    stream = read_stream(spark, f"{tables_dir.rstrip('/')}/student_scores.parquet", source)
    category_counts_stream(stream, store, f"{run}/checkpoint")
    return store.read("category_counts_live").orderBy(
        F.desc("count"), F.asc_nulls_last(reports.LEVEL)
    )
