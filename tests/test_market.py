"""Year-to-date refreshes, incremental upserts, provider fetchers and bar reports."""

import datetime as _dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewell.plans import market
from scorewell.sources.catalog import EmptyRefreshError, TableStore
from scorewell.sources.feeds import fetch_bars, requested_symbols

AS_OF = _dt.date(2025, 6, 1)
FEED_SCHEMA = (
    "ticker string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, adj_close_price double, trade_volume long, fetched_at timestamp"
)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _ts(day, hour=0):
    return _dt.datetime(2025, 1, day, hour, tzinfo=_dt.timezone.utc)


def test_monthly_batches_and_restart_give_the_whole_feed_result(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/quote_feed.parquet")
    expected = _sorted(market.market_bars(feed))
    store = TableStore(spark, root=scratch_dir, database="inc_a")
    cut = _dt.datetime(2024, 9, 1, tzinfo=_dt.timezone.utc)
    market.IncrementalMarketTable(store).apply_feed(feed.where(F.col("fetched_at") < F.lit(cut)), period="month")
    # A restart: a new store object with an empty memory, resuming from the recorded point.
    resumed = market.IncrementalMarketTable(TableStore(spark, root=scratch_dir, database="inc_a"))
    assert resumed.applied_through() is not None
    resumed.apply_feed(feed, period="month")
    assert _sorted(resumed.read()) == expected
    assert resumed.apply_feed(feed) is None


def test_reapplying_a_batch_changes_nothing_and_missing_fetches_remove_bars(spark, scratch_dir):
    # Invented bars for one symbol: day 2 is fetched twice, and its later fetch is all NaN.
    rows = [
        ("AAA", _dt.date(2025, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 10, _ts(2, 20)),
        ("AAA", _dt.date(2025, 1, 3), 1.0, 2.0, 0.5, 1.5, 1.4, 10, _ts(3, 20)),
    ]
    later = [("AAA", _dt.date(2025, 1, 2), *[float("nan")] * 5, None, _ts(9, 20))]
    table = market.IncrementalMarketTable(TableStore(spark, root=scratch_dir, database="inc_b"))
    batch = spark.createDataFrame(rows, FEED_SCHEMA)
    table.apply(batch)
    first = _sorted(table.read())
    table.apply(batch)
    assert _sorted(table.read()) == first and len(first) == 2
    table.apply(spark.createDataFrame(later, FEED_SCHEMA))
    assert [r.Date for r in table.read().collect()] == ["2025-01-03"]
    table.apply(batch)  # the earlier fetch arrives once more, after the one that found nothing
    assert [r.Date for r in table.read().collect()] == ["2025-01-03"]


def test_batches_in_any_order_and_fetches_that_land_late(spark, scratch_dir):
    # Invented bars: B is fetched at the recorded point but lands later, C landed a day late.
    def fetch(ticker, close, at):
        return (ticker, _dt.date(2025, 1, 2), 1.0, 2.0, 0.5, close, 1.4, 10, at)

    rows = [fetch("A", 1.0, _ts(2)), fetch("A", 2.0, _ts(5)), fetch("B", 3.0, _ts(5)), fetch("C", 4.0, _ts(4))]
    expected = _sorted(market.market_bars(spark.createDataFrame(rows, FEED_SCHEMA)))
    for number, order in enumerate(([1, 0, 2, 3], [3, 2, 1, 0])):
        table = market.IncrementalMarketTable(TableStore(spark, root=f"{scratch_dir}/{number}", database="inc_c"))
        for i in order:
            table.apply(spark.createDataFrame([rows[i]], FEED_SCHEMA))
        assert _sorted(table.read()) == expected
    table = market.IncrementalMarketTable(TableStore(spark, root=f"{scratch_dir}/late", database="inc_c"))
    table.apply_feed(spark.createDataFrame(rows[:2], FEED_SCHEMA))
    table.apply_feed(spark.createDataFrame(rows, FEED_SCHEMA))
    assert [r.Ticker for r in table.read().orderBy("Ticker").collect()] == ["A", "B"]
    table.apply_feed(spark.createDataFrame(rows, FEED_SCHEMA), late=_dt.timedelta(days=2))
    assert _sorted(table.read()) == expected


def test_empty_refresh_keeps_the_previous_table(spark, sf001, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="ytd_a")
    watchlist = spark.read.parquet(f"{sf001}/watchlist.parquet")
    feed = spark.read.parquet(f"{sf001}/quote_feed.parquet")
    result = market.refresh_market_table(store, watchlist, feed, AS_OF)
    assert result.row_count == result.table.count() > 0
    assert result.table.columns == market.MARKET_COLUMNS
    with pytest.raises(EmptyRefreshError):
        market.refresh_market_table(store, watchlist, feed, _dt.date(2025, 1, 1))
    assert store.read("global_market_data").count() == result.row_count
    again = market.refresh_market_table(store, watchlist, feed, AS_OF)
    assert again.row_count == result.row_count


def test_missing_symbols_cover_the_watchlist(spark, data_root):
    for folder in ("sf0.01", "odd"):
        watchlist = spark.read.parquet(f"{data_root}/{folder}/watchlist.parquet")
        feed = spark.read.parquet(f"{data_root}/{folder}/quote_feed.parquet")
        bars = market.ytd_bars(watchlist, feed, AS_OF)
        missing = {r.ticker for r in market.missing_symbols(watchlist, bars).collect()}
        present = {r.Ticker for r in bars.select("Ticker").distinct().collect()}
        for r in watchlist.collect():
            assert (r.ticker in missing) != (r.ticker.strip().upper() in present)


def test_fetcher_on_executors_matches_the_landed_feed(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/quote_feed.parquet")
    watchlist = spark.read.parquet(f"{sf001}/watchlist.parquet")
    answers = market.ytd_bars(watchlist, feed, AS_OF)
    folder = os.path.join(scratch_dir, "provider")
    os.makedirs(folder)
    # One file per symbol stands in for the remote service; unknown symbols have no file.
    for ticker, part in answers.toPandas().groupby("Ticker"):
        part.drop(columns=["Ticker"]).set_index("Date").to_parquet(os.path.join(folder, f"{ticker}.parquet"))

    def fetch(symbol, start, end):
        path = os.path.join(folder, f"{symbol}.parquet")
        if not os.path.exists(path):
            return pd.DataFrame()
        frame = pd.read_parquet(path)
        dates = pd.to_datetime(frame.index)
        return frame[(dates >= pd.Timestamp(start)) & (dates < pd.Timestamp(end))]

    requests = requested_symbols(watchlist).select(
        "Ticker", F.lit(_dt.date(2025, 1, 1)).alias("start"), F.lit(AS_OF).alias("end")
    )
    fetched = fetch_bars(requests, fetch, max_parallel_requests=4)
    got = _sorted(fetched.select(F.date_format("Date", "yyyy-MM-dd").alias("Date"), *market.MARKET_COLUMNS[1:]))
    assert got == _sorted(answers)

    store = TableStore(spark, root=scratch_dir, database="fetch_refresh")
    result = market.refresh_market_from_fetcher(store, watchlist, fetch, AS_OF)
    assert result.row_count == answers.count()
    assert _sorted(result.table) == _sorted(answers)
    expected_missing = market.missing_symbols(watchlist, answers)
    assert _sorted(result.missing) == _sorted(expected_missing)


def test_ytd_summary_return_and_month_rollup(spark):
    # Invented bars: the first day has no open, the last close is a glitch of 0.
    bars = spark.createDataFrame(
        [
            ("2025-01-02", None, 5.0, 1.0, 2.0, 2.0, 10, "AAA"),
            ("2025-01-03", 2.0, 6.0, 1.5, 3.0, 3.0, None, "AAA"),
            ("2025-02-03", 3.0, 4.0, 2.0, 0.0, 0.0, 5, "AAA"),
        ],
        "Date string, Open double, High double, Low double, Close double, Adj_Close double, Volume long, Ticker string",
    )
    s = market.ticker_ytd_summary(bars).first()
    assert s.first_open is None and s.ytd_return is None and s.n_days == 3 and s.last_close == 0.0
    months = {r.month.month: r for r in market.monthly_bars(bars).collect()}
    assert months[1].open == 2.0 and months[1].close == 3.0 and months[1].volume == 10
    assert months[2].open == 3.0 and months[2].n_days == 1
    latest = market.latest_close(bars).first()
    assert latest.close_date == _dt.date(2025, 2, 3) and latest.close == 0.0


def test_fetcher_labels_are_cleaned(spark):
    # An invented provider answer with a space in a label and an unknown extra column.
    def fetch(symbol, start, end):
        return pd.DataFrame(
            {"Open": [1.0], "Adj Close": [float("nan")], "Volume": [5], "Dividends": [0.0]},
            index=pd.Index([pd.Timestamp("2025-01-02")], name="Date"),
        )

    requests = spark.createDataFrame(
        [("AAA", _dt.date(2025, 1, 1), AS_OF)], "Ticker string, start date, `end` date"
    )
    row = fetch_bars(requests, fetch, max_parallel_requests=1).first()
    assert row.Open == 1.0 and row.Adj_Close is None and row.Volume == 5 and row.Ticker == "AAA"
    assert row.High is None and row.Date == _dt.date(2025, 1, 2)


def test_periods_do_not_depend_on_the_time_zone_of_python(spark, data_root, scratch_dir, monkeypatch):
    import time

    feed = spark.read.parquet(f"{data_root}/sf0.001/quote_feed.parquet").where("fetched_at < '2024-05-01'")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        table = market.IncrementalMarketTable(TableStore(spark, root=scratch_dir, database="inc_tz"))
        table.apply_feed(feed, period="month")
        assert _sorted(table.read()) == _sorted(market.market_bars(feed))
    finally:
        monkeypatch.undo()
        time.tzset()


def _closes(spark, rows):
    return spark.createDataFrame(rows, "Date string, Close double, Ticker string")


def test_breadth_compares_each_close_with_the_last_one(spark):
    # Invented bars: A has no close on day 3, B is entered twice, C is not watched.
    bars = _closes(
        spark,
        [
            ("2025-01-02", 5.0, "A"), ("2025-01-03", None, "A"), ("2025-01-06", 6.0, "A"),
            ("2025-01-03", 2.0, "B"), ("2025-01-06", 2.0, "B"), ("2025-01-06", 9.0, "C"),
        ],
    )
    watchlist = spark.createDataFrame([("X", "a "), ("X", "B"), ("X", " b"), ("Y", "B")], "exchange string, ticker string")
    assert _sorted(market.market_breadth(bars, watchlist)) == [
        ("X", "2025-01-02", 1, 0, 0, 0),
        ("X", "2025-01-03", 1, 0, 0, 0),
        ("X", "2025-01-06", 2, 1, 0, 1),
        ("Y", "2025-01-03", 1, 0, 0, 0),
        ("Y", "2025-01-06", 1, 0, 0, 1),
    ]


def test_risk_skips_glitched_closes(spark):
    # Invented bars: returns of A are +1, -0.5 and +0.5 around a glitched zero.
    bars = _closes(
        spark,
        [(f"2025-01-0{d}", c, "A") for d, c in [(1, 10.0), (2, 20.0), (3, 0.0), (4, 10.0), (5, 15.0)]]
        + [("2025-01-01", 3.0, "B")],
    )
    a, b = market.ticker_risk(bars).orderBy("Ticker").collect()
    assert (a.n_days, a.max_drawdown) == (4, -0.5)
    assert a.volatility == pytest.approx((7 / 12) ** 0.5)
    assert tuple(b) == ("B", 1, None, 0.0)


def test_refresh_stores_the_symbols_without_data(spark, sf001, scratch_dir):
    watchlist, feed = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("watchlist", "quote_feed"))
    store = TableStore(spark, root=scratch_dir, database="missing_a")
    market.refresh_market_table(store, watchlist, feed, AS_OF)
    expected = _sorted(market.missing_symbols(watchlist, market.ytd_bars(watchlist, feed, AS_OF)))
    assert expected and _sorted(store.read("global_market_data_missing")) == expected


def test_adjusted_closes_follow_the_dividends(spark):
    # Invented bars around one dividend of 1 on a close of 10 (factor 0.9), reported twice.
    rows = [
        ("2025-01-01", 20.0, 18.0, "A"), ("2025-01-02", 10.0, 10.0, "A"), ("2025-01-03", 0.0, 0.0, "A"),
        ("2025-01-06", 9.0, 9.0, "A"), ("2025-01-07", 9.0, 8.0, "A"), ("2025-01-07", None, 8.0, "B"),
    ]
    bars = spark.createDataFrame(rows, "Date string, Close double, Adj_Close double, Ticker string")
    paid = [("A", _dt.date(2025, 1, 6), 1.0)] * 2 + [("A", _dt.date(2025, 1, 7), float("nan")), ("A", _dt.date(2024, 1, 1), 1.0)]
    found = market.adjusted_close_check(bars, spark.createDataFrame(paid, "ticker string, ex_date date, amount double"))
    assert _sorted(found) == [("A", "2025-01-02", 10.0, 10.0, 9.0), ("A", "2025-01-07", 9.0, 8.0, 9.0)]
