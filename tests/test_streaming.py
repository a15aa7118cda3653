"""Streams that stop and restart neither lose nor double input."""

import datetime as _dt

from pyspark.sql import functions as F

from scorewell.plans import market, reports
from scorewell.sources.catalog import TableStore
from scorewell.streaming.jobs import (
    category_counts_stream,
    exam_day_counts_stream,
    feed_upsert_stream,
    read_stream,
)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, "" if v is None else v) for v in row])


def test_feed_stream_restarts_without_loss(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/quote_feed.parquet")
    landing = f"{scratch_dir}/landing"
    cut = _dt.datetime(2024, 10, 1, tzinfo=_dt.timezone.utc)
    table = market.IncrementalMarketTable(TableStore(spark, root=f"{scratch_dir}/t", database="fs"))
    feed.where(F.col("fetched_at") < F.lit(cut)).write.parquet(landing)
    feed_upsert_stream(read_stream(spark, landing, feed), table, f"{scratch_dir}/ck")
    feed.where(F.col("fetched_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    restarted = market.IncrementalMarketTable(TableStore(spark, root=f"{scratch_dir}/t", database="fs"))
    feed_upsert_stream(read_stream(spark, landing, feed), restarted, f"{scratch_dir}/ck")
    assert _sorted(restarted.read()) == _sorted(market.market_bars(feed))


def test_category_counts_stream_restarts_without_loss(spark, sf001, scratch_dir):
    students = spark.read.parquet(f"{sf001}/student_scores.parquet")
    landing = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/t", database="cs")
    halves = students.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(landing)
    category_counts_stream(read_stream(spark, landing, students), store, f"{scratch_dir}/ck")
    halves[1].write.mode("append").parquet(landing)
    category_counts_stream(read_stream(spark, landing, students), store, f"{scratch_dir}/ck")
    assert _sorted(store.read("category_counts_live")) == _sorted(reports.category_counts(students))


def test_exam_days_close_after_the_watermark_and_late_rows_are_dropped(spark, scratch_dir):
    # Invented loads: day 1 is closed by day 20 (more than 14 days later); a row for day 1 that
    # arrives afterwards is dropped, while day 20 stays open.
    schema = "student_id long, exam_date date"
    landing = f"{scratch_dir}/landing"
    like = spark.createDataFrame([], schema)
    batches = [
        [(1, _dt.date(2025, 3, 1)), (2, _dt.date(2025, 3, 1))],
        [(3, _dt.date(2025, 3, 20))],
        [(4, _dt.date(2025, 3, 1)), (5, _dt.date(2025, 3, 20))],
    ]
    out = f"{scratch_dir}/out"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        exam_day_counts_stream(read_stream(spark, landing, like), out, f"{scratch_dir}/ck")
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [(_dt.date(2025, 3, 1), 2)]
