"""Market data: year-to-date refreshes, incremental upserts and bar reports.

The long market table has one row per symbol and trading day::

    Date (yyyy-MM-dd text), Open, High, Low, Close, Adj_Close, Volume, Ticker

It is filled from a quote provider (see ``scorewell.sources.feeds``). For a landed feed, the answer
for a symbol and day is its latest fetch; all-missing bars (market holidays) are dropped and NaN is
stored as null.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.functions import iso_date_text, nan_to_null, year_start
from scorewell.operators.dedup import latest_per_key, merge_latest
from scorewell.operators.shaping import drop_empty_rows
from scorewell.sources.catalog import TableStore
from scorewell.sources.feeds import (
    MARKET_MEASURES,
    Fetcher,
    feed_to_bars,
    fetch_bars,
    latest_answers,
    normalise_symbol,
    requested_symbols,
)

MARKET_COLUMNS = ["Date", *MARKET_MEASURES, "Ticker"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def _as_market_rows(bars: DataFrame) -> DataFrame:
    return drop_empty_rows(bars, MARKET_MEASURES).select(
        iso_date_text("Date").alias("Date"), *MARKET_MEASURES, "Ticker"
    )


# -- year-to-date refresh ----------------------------------------------------------------------


def ytd_bars(watchlist: DataFrame, feed: DataFrame, as_of: _dt.date) -> DataFrame:
    """Year-to-date bars, before ``as_of``, of every watched symbol the provider answered for.

    The date range is pushed into the feed scan, the feed is semi-joined to the requested symbols
    (broadcast once their count is checked) before the latest-fetch ranking, and symbols requested
    twice appear once.
    """
    wanted = requested_symbols(watchlist)
    in_range = feed.where(
        (F.col("trade_date") >= F.lit(year_start(as_of))) & (F.col("trade_date") < F.lit(as_of))
    )
    requested = in_range.join(wanted, in_range["ticker"] == wanted["Ticker"], "left_semi")
    return _as_market_rows(feed_to_bars(latest_answers(requested)))


MARKET_REFRESH_SQL = """
WITH wanted AS (SELECT DISTINCT upper(trim(ticker)) AS t FROM watchlist),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn
  FROM quote_feed
  WHERE trade_date >= DATE '2025-01-01' AND trade_date < DATE '2025-06-01'
    AND ticker IN (SELECT t FROM wanted)
), bars AS (
  SELECT trade_date,
         CASE WHEN NOT isfinite(open_price) AND NOT isinf(open_price) THEN NULL ELSE open_price END AS Open,
         CASE WHEN NOT isfinite(high_price) AND NOT isinf(high_price) THEN NULL ELSE high_price END AS High,
         CASE WHEN NOT isfinite(low_price) AND NOT isinf(low_price) THEN NULL ELSE low_price END AS Low,
         CASE WHEN NOT isfinite(close_price) AND NOT isinf(close_price) THEN NULL ELSE close_price END AS Close,
         CASE WHEN NOT isfinite(adj_close_price) AND NOT isinf(adj_close_price) THEN NULL ELSE adj_close_price END AS Adj_Close,
         trade_volume AS Volume, ticker AS Ticker
  FROM ranked WHERE rn = 1
)
SELECT strftime(trade_date, '%Y-%m-%d') AS Date, Open, High, Low, Close, Adj_Close, Volume, Ticker
FROM bars
WHERE NOT (Open IS NULL AND High IS NULL AND Low IS NULL AND Close IS NULL
           AND Adj_Close IS NULL AND Volume IS NULL)
"""


@dataclass
class MarketRefresh:
    """Outcome of a refresh: the stored table, its row count and the symbols without data."""

    table: DataFrame
    row_count: int
    missing: DataFrame


def missing_symbols(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Watchlist entries (as written, and as a provider symbol) with no row in ``bars``."""
    entries = watchlist.select("ticker", normalise_symbol(F.col("ticker")).alias("symbol"))
    present = bars.select(F.col("Ticker").alias("symbol")).distinct()
    return entries.join(present, on="symbol", how="left_anti").select("ticker", "symbol")


MISSING_SERIES_SQL = """
WITH refreshed AS ({refresh})
SELECT ticker, upper(trim(ticker)) AS symbol FROM watchlist
WHERE upper(trim(ticker)) NOT IN (SELECT DISTINCT Ticker FROM refreshed)
""".format(refresh=MARKET_REFRESH_SQL)


def _refreshed(store: TableStore, table: str, rows: int, watchlist: DataFrame) -> MarketRefresh:
    """Store the watched symbols without data beside the refreshed table, as ``<table>_missing``."""
    stored = store.read(table)
    missing = f"{table}_missing"
    store.replace(missing, missing_symbols(watchlist, stored), allow_schema_change=True)
    return MarketRefresh(stored, rows, store.read(missing))


def refresh_market_table(
    store: TableStore,
    watchlist: DataFrame,
    feed: DataFrame,
    as_of: _dt.date,
    table: str = "global_market_data",
    *,
    allow_schema_change: bool = False,
) -> MarketRefresh:
    """Replace the stored market table with year-to-date bars and report what happened.

    If the provider returned nothing, nothing is written and the previous table stays (``EmptyRefreshError``). The row count is that of
    the stored table after the write, and ``missing`` lists watched symbols without data; it is stored
    as ``<table>_missing``.
    """
    rows = store.replace(
        table,
        ytd_bars(watchlist, feed, as_of),
        require_rows=True,
        allow_schema_change=allow_schema_change,
    )
    return _refreshed(store, table, rows, watchlist)


def refresh_market_from_fetcher(
    store: TableStore,
    watchlist: DataFrame,
    fetcher: Fetcher,
    as_of: _dt.date,
    table: str = "global_market_data",
    *,
    max_parallel_requests: int = 16,
    allow_schema_change: bool = False,
) -> MarketRefresh:
    """Replace the stored market table with year-to-date bars fetched from an external provider.

    One request per watched symbol (trimmed, upper-cased, deduplicated) covering 1 January of
    ``as_of``'s year up to ``as_of`` (excluded) is sent through ``fetcher`` on executors; empty bars
    are dropped, dates become text, and the table is replaced only if some symbol returned data.
    """
    requests = requested_symbols(watchlist).select(
        "Ticker", F.lit(year_start(as_of)).alias("start"), F.lit(as_of).alias("end")
    )
    fetched = fetch_bars(requests, fetcher, max_parallel_requests=max_parallel_requests)
    rows = store.replace(
        table, _as_market_rows(fetched), require_rows=True, allow_schema_change=allow_schema_change
    )
    return _refreshed(store, table, rows, watchlist)


# -- incremental upsert ------------------------------------------------------------------------


def market_bars(feed: DataFrame) -> DataFrame:
    """The long market table implied by a whole feed: latest fetch per symbol and day, non-empty."""
    return _as_market_rows(feed_to_bars(latest_answers(feed)))


MARKET_BARS_SQL = (
    MARKET_REFRESH_SQL.replace(
        "  WHERE trade_date >= DATE '2025-01-01' AND trade_date < DATE '2025-06-01'\n"
        "    AND ticker IN (SELECT t FROM wanted)\n",
        "",
    )
)


class IncrementalMarketTable:
    """A stored long market table kept current by upserting batches of feed rows.

    The table is partitioned by calendar month of ``Date``. A batch re-ranks only the bars of the
    months it touches (read with partition pruning) and rewrites only those months, so the cost of
    a batch follows the batch, not the table. Each bar keeps its ``fetched_at``, so a later fetch
    replaces an earlier one and an exact repeat changes nothing. A bar whose latest fetch is all
    missing stays in the table as a row without measures, which ``read`` leaves out: an earlier fetch
    that arrives late cannot bring it back, and batches may be applied in any order.
    """

    KEYS = ["Ticker", "Date"]
    PARTITION = "month"

    def __init__(self, store: TableStore, table: str = "market_bars") -> None:
        self.store = store
        self.table = table

    def applied_through(self) -> _dt.datetime | None:
        """The latest ``fetched_at`` already applied, or None for a new table."""
        return latest_fetch(self.store.read(self.table)) if self.store.exists(self.table) else None

    def read(self) -> DataFrame:
        """The current market table, without the bookkeeping columns."""
        return drop_empty_rows(self.store.read(self.table), MARKET_MEASURES).select(*MARKET_COLUMNS)

    def apply(self, batch: DataFrame) -> int:
        """Upsert one batch of feed rows; returns the number of rows in the rewritten months."""
        latest = latest_per_key(batch, ["ticker", "trade_date"], "fetched_at")
        merged = (
            feed_to_bars(latest, extra=("fetched_at",))
            .withColumn("Date", iso_date_text("Date"))
            .withColumn(self.PARTITION, F.substring("Date", 1, 7))
        )
        if self.store.exists(self.table):
            month = F.date_format("trade_date", "yyyy-MM").alias("month")
            touched = [row["month"] for row in batch.select(month).distinct().collect()]
            current = self.store.read(self.table).where(F.col(self.PARTITION).isin(touched))
            merged = merge_latest(current, merged.select(*current.columns), self.KEYS, "fetched_at")
        return self.store.replace_partitions(self.table, merged, self.PARTITION)

    def _not_applied(self, feed: DataFrame) -> DataFrame:
        """The rows of ``feed`` that are newer than the table's bar of their symbol and day."""
        if not self.store.exists(self.table):
            return feed
        bars = self.store.read(self.table).select("Ticker", "Date", F.col("fetched_at").alias("applied"))
        same_bar = (feed["ticker"] == bars["Ticker"]) & (iso_date_text("trade_date") == bars["Date"])
        return feed.join(bars, same_bar & (feed["fetched_at"] <= bars["applied"]), "left_anti")

    def apply_feed(
        self, feed: DataFrame, period: str | None = None, late: _dt.timedelta = _dt.timedelta(0)
    ) -> int | None:
        """Apply the not yet applied part of a feed; returns None if there is none.

        Only fetches from ``applied_through`` on are looked at, or from ``late`` before it, for feeds
        whose fetches may land so much later than newer ones.

        With no ``period`` the pending rows form one batch (the latest fetch per bar wins inside
        it, which is the same as applying them one by one in order). With ``period`` ("day" or
        "month") they are applied one period at a time, bounding the size of each batch; only the
        list of periods is brought to the driver, the rows stay on the executors.
        """
        if period not in (None, "day", "month"):
            raise ValueError(f"unsupported period {period!r}")
        done = self.applied_through()
        if done is not None:
            feed = feed.where(F.col("fetched_at") >= F.lit(done - late))
        pending = self._not_applied(feed)
        if period is None:
            return None if pending.isEmpty() else self.apply(pending)
        # Both bounds are instants worked out by Spark, so Python's time zone plays no part.
        start = F.date_trunc(period, "fetched_at")
        bounds = pending.select(
            F.unix_micros(start).alias("low"), F.unix_micros(start + F.expr(f"INTERVAL 1 {period}")).alias("high")
        )
        rows = None
        for low, high in bounds.distinct().orderBy("low").collect():
            fetched = F.col("fetched_at")
            fetched_then = (fetched >= F.timestamp_micros(F.lit(low))) & (fetched < F.timestamp_micros(F.lit(high)))
            rows = self.apply(self._not_applied(feed.where(fetched_then)))
        return rows


def latest_fetch(feed: DataFrame) -> _dt.datetime | None:
    """The latest ``fetched_at`` as a UTC time, or None for an empty feed."""
    micros = feed.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    if micros is None:
        return None
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


# -- feed checks -------------------------------------------------------------------------------


def feed_validation(feed: DataFrame) -> DataFrame:
    """Distinct feed rows whose four prices are present but contradict each other, with a reason.

    Checks run in order: high below low, a price of zero or less, open or close outside the
    high-low range, negative volume. Rows are checked before deduplication, so only failures shuffle.
    """
    o, h, lo, c = (F.col(x) for x in PRICE_COLUMNS)
    present = ~(
        o.isNull() | h.isNull() | lo.isNull() | c.isNull()
        | F.isnan(o) | F.isnan(h) | F.isnan(lo) | F.isnan(c)
    )
    reason = (
        F.when(h < lo, F.lit("high_below_low"))
        .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("nonpositive_price"))
        .when((o < lo) | (o > h) | (c < lo) | (c > h), F.lit("outside_range"))
        .when(F.col("trade_volume") < 0, F.lit("negative_volume"))
    )
    flagged = feed.where(present).select(
        "ticker", "trade_date", "fetched_at", reason.alias("reason")
    )
    return flagged.where(F.col("reason").isNotNull()).distinct()


FEED_VALIDATION_SQL = """
SELECT DISTINCT ticker, trade_date, fetched_at,
  CASE
    WHEN high_price < low_price THEN 'high_below_low'
    WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 THEN 'nonpositive_price'
    WHEN open_price < low_price OR open_price > high_price
      OR close_price < low_price OR close_price > high_price THEN 'outside_range'
    WHEN trade_volume < 0 THEN 'negative_volume'
  END AS reason
FROM quote_feed
WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
  AND (isfinite(open_price) OR isinf(open_price)) AND (isfinite(high_price) OR isinf(high_price)) AND (isfinite(low_price) OR isinf(low_price)) AND (isfinite(close_price) OR isinf(close_price))
  AND reason IS NOT NULL
"""


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Bars fetched more than once: version count, first and last fetch, change of adjusted close.

    Repeats collapse in a first aggregation on (symbol, day, fetch), which also combines map-side;
    the second aggregation sees one row per version.
    """
    versions = feed.groupBy("ticker", "trade_date", "fetched_at").agg(
        F.max(nan_to_null("adj_close_price")).alias("adj")
    )
    per_bar = versions.groupBy("ticker", "trade_date").agg(
        F.count("*").alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        (F.max_by("adj", "fetched_at") - F.min_by("adj", "fetched_at")).alias("adj_close_change"),
    )
    return per_bar.where(F.col("n_versions") > 1)


FEED_REVISIONS_SQL = """
WITH v AS (
  SELECT ticker, trade_date, fetched_at,
         max(CASE WHEN NOT isfinite(adj_close_price) AND NOT isinf(adj_close_price) THEN NULL ELSE adj_close_price END) AS adj
  FROM quote_feed GROUP BY ticker, trade_date, fetched_at
)
SELECT ticker, trade_date, CAST(count(*) AS BIGINT) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max_null(adj, fetched_at) - arg_min_null(adj, fetched_at) AS adj_close_change
FROM v GROUP BY ticker, trade_date HAVING count(*) > 1
"""


# -- reports over the long market table --------------------------------------------------------


def ticker_ytd_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last day, trading days, high, low, first open, last close and return."""
    d = F.to_date("Date")
    summary = bars.groupBy("Ticker").agg(
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count("*").alias("n_days"),
        F.max("High").alias("ytd_high"),
        F.min("Low").alias("ytd_low"),
        F.min_by("Open", d).alias("first_open"),
        F.max_by("Close", d).alias("last_close"),
    )
    ret = F.when(
        F.col("first_open") != 0, F.col("last_close") / F.col("first_open") - 1
    )
    return summary.withColumn("ytd_return", ret)


TICKER_YTD_SUMMARY_SQL = """
WITH r AS ({refresh})
SELECT Ticker, min(CAST(Date AS DATE)) AS first_date, max(CAST(Date AS DATE)) AS last_date,
       CAST(count(*) AS BIGINT) AS n_days, max(High) AS ytd_high, min(Low) AS ytd_low,
       arg_min_null(Open, CAST(Date AS DATE)) AS first_open, arg_max_null(Close, CAST(Date AS DATE)) AS last_close,
       CASE WHEN arg_min_null(Open, CAST(Date AS DATE)) <> 0
            THEN arg_max_null(Close, CAST(Date AS DATE)) / arg_min_null(Open, CAST(Date AS DATE)) - 1 END AS ytd_return
FROM r GROUP BY Ticker
""".format(refresh=MARKET_REFRESH_SQL)


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Daily bars rolled up per symbol and calendar month (month = its first day)."""
    d = F.to_date("Date")
    return bars.groupBy("Ticker", F.trunc(d, "month").alias("month")).agg(
        F.min_by("Open", F.when(F.col("Open").isNotNull(), d)).alias("open"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        F.max_by("Close", F.when(F.col("Close").isNotNull(), d)).alias("close"),
        F.sum("Volume").alias("volume"),
        F.count("*").alias("n_days"),
    )


MONTHLY_BARS_SQL = """
WITH b AS ({bars})
SELECT Ticker, CAST(date_trunc('month', CAST(Date AS DATE)) AS DATE) AS month,
       arg_min(Open, CAST(Date AS DATE)) FILTER (WHERE Open IS NOT NULL) AS open,
       max(High) AS high, min(Low) AS low,
       arg_max(Close, CAST(Date AS DATE)) FILTER (WHERE Close IS NOT NULL) AS close,
       CAST(sum(Volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_days
FROM b GROUP BY Ticker, month
""".format(bars=MARKET_BARS_SQL)


def latest_close(bars: DataFrame) -> DataFrame:
    """Per symbol with any close: the latest day with a close, and that close."""
    d = F.to_date("Date")
    closed = bars.where(F.col("Close").isNotNull())
    return closed.groupBy("Ticker").agg(
        F.max(d).alias("close_date"), F.max_by("Close", d).alias("close")
    )


LATEST_CLOSE_SQL = """
WITH b AS ({bars})
SELECT Ticker, max(CAST(Date AS DATE)) AS close_date, arg_max(Close, CAST(Date AS DATE)) AS close
FROM b WHERE Close IS NOT NULL GROUP BY Ticker
""".format(bars=MARKET_BARS_SQL)


def ticker_daily_returns(bars: DataFrame) -> DataFrame:
    """Each bar with a close, and its return against the symbol's previous bar with a close.

    The window is partitioned by symbol and ordered by day, so each task holds one symbol's daily
    history at a time (bounded by the number of trading days, not by the table).
    """
    d = F.to_date("Date")
    closed = bars.where(F.col("Close").isNotNull()).select("Ticker", d.alias("Date"), "Close")
    previous = F.lag("Close").over(Window.partitionBy("Ticker").orderBy("Date"))
    with_prev = closed.withColumn("prev_close", previous)
    daily_return = F.when(
        F.col("prev_close") != 0, F.col("Close") / F.col("prev_close") - 1
    )
    return with_prev.withColumn("daily_return", daily_return)


TICKER_DAILY_RETURNS_SQL = """
WITH b AS ({bars}),
c AS (
  SELECT Ticker, CAST(Date AS DATE) AS Date, Close,
         lag(Close) OVER (PARTITION BY Ticker ORDER BY CAST(Date AS DATE)) AS prev_close
  FROM b WHERE Close IS NOT NULL
)
SELECT Ticker, Date, Close, prev_close,
       CASE WHEN prev_close <> 0 THEN Close / prev_close - 1 END AS daily_return
FROM c
""".format(bars=MARKET_BARS_SQL)


def market_breadth(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per exchange and day, how many watched symbols rose, fell or stayed since their last close.

    A symbol's first bar counts as a symbol only. A symbol on two exchanges counts on both.
    """
    entries = watchlist.select("exchange", normalise_symbol(F.col("ticker")).alias("Ticker")).distinct()
    watched = bars.join(entries, "Ticker", "left_semi")
    closes = ticker_daily_returns(watched).withColumn("Date", iso_date_text("Date"))
    change = F.col("Close") - F.col("prev_close")
    return (
        closes.join(entries, "Ticker")
        .groupBy("exchange", "Date")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count_if(change > 0).alias("advancing"),
            F.count_if(change < 0).alias("declining"),
            F.count_if(change == 0).alias("unchanged"),
        )
    )


MARKET_BREADTH_SQL = """
WITH c AS ({returns}), w AS (SELECT DISTINCT exchange, upper(trim(ticker)) AS symbol FROM watchlist)
SELECT exchange, strftime(c.Date, '%Y-%m-%d') AS Date, count(*) AS n_symbols,
       count(*) FILTER (WHERE Close > prev_close) AS advancing,
       count(*) FILTER (WHERE Close < prev_close) AS declining,
       count(*) FILTER (WHERE Close = prev_close) AS unchanged
FROM c JOIN w ON c.Ticker = w.symbol GROUP BY exchange, c.Date
""".format(returns=TICKER_DAILY_RETURNS_SQL)


def ticker_risk(bars: DataFrame) -> DataFrame:
    """Per symbol, the spread of its daily returns and its greatest fall from an earlier peak.

    Closes of zero or less are provider glitches and are left out. ``volatility`` is the sample
    standard deviation, null with fewer than two returns; ``max_drawdown`` is never positive.
    """
    days = Window.partitionBy("Ticker").orderBy("Date")
    peak = F.max("Close").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        bars.where(F.col("Close") > 0)
        .select(
            "Ticker",
            (F.col("Close") / F.lag("Close").over(days) - 1).alias("change"),
            (F.col("Close") / peak - 1).alias("fall"),
        )
        .groupBy("Ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.stddev_samp("change").alias("volatility"),
            F.min("fall").alias("max_drawdown"),
        )
    )


TICKER_RISK_SQL = """
WITH b AS (SELECT * FROM ({refresh}) WHERE Close > 0),
d AS (
  SELECT Ticker, Close / lag(Close) OVER w - 1 AS change, Close / max(Close) OVER w - 1 AS fall
  FROM b WINDOW w AS (PARTITION BY Ticker ORDER BY Date)
)
SELECT Ticker, count(*) AS n_days, stddev_samp(change) AS volatility, min(fall) AS max_drawdown
FROM d GROUP BY Ticker
""".format(refresh=MARKET_REFRESH_SQL)


def adjusted_close_check(bars: DataFrame, dividends: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Bars whose adjusted close differs from what the symbol's later dividends imply.

    A dividend lowers all closes before its ex-date by its share of the last close above zero. Bars and
    dividends are put in one order per symbol, so both lookups are running values after one shuffle.
    """
    paid = dividends.distinct().where((F.col("amount") > 0) & ~F.isnan("amount"))
    paid = paid.select(F.col("ticker").alias("Ticker"), iso_date_text("ex_date").alias("Date"), "amount")
    events = bars.select("Ticker", "Date", "Close", "Adj_Close").unionByName(paid, allowMissingColumns=True)
    is_bar = F.col("amount").isNull()
    symbol = Window.partitionBy("Ticker")
    before = symbol.orderBy("Date", is_bar).rowsBetween(Window.unboundedPreceding, -1)
    after = symbol.orderBy(F.desc("Date"), is_bar.desc()).rowsBetween(Window.unboundedPreceding, -1)
    base = F.last(F.when(F.col("Close") > 0, F.col("Close")), ignorenulls=True).over(before)
    expected = F.col("Close") * F.coalesce(F.product("factor").over(after), F.lit(1.0))
    off = F.abs(F.col("Adj_Close") - F.col("expected_adj_close"))
    return (
        events.withColumn("factor", 1 - F.col("amount") / base)
        .withColumn("expected_adj_close", expected)
        .where(is_bar & (off > tolerance * F.abs("expected_adj_close")))
        .select("Ticker", "Date", "Close", "Adj_Close", "expected_adj_close")
    )


ADJUSTED_CLOSE_CHECK_SQL = """
WITH b AS ({bars}),
d AS (SELECT DISTINCT * FROM dividends WHERE amount > 0 AND NOT isnan(amount)),
based AS (
  SELECT d.ticker, d.ex_date, d.amount, arg_max(b.Close, b.Date) AS base
  FROM d JOIN b ON b.Ticker = d.ticker AND CAST(b.Date AS DATE) < d.ex_date AND b.Close > 0
  GROUP BY ALL
), expected AS (
  SELECT b.Ticker, b.Date, b.Close, b.Adj_Close,
         b.Close * coalesce(product(1 - amount / base), 1) AS expected_adj_close
  FROM b LEFT JOIN based ON based.ticker = b.Ticker AND based.ex_date > CAST(b.Date AS DATE)
  GROUP BY b.Ticker, b.Date, b.Close, b.Adj_Close
)
SELECT * FROM expected WHERE abs(Adj_Close - expected_adj_close) > 0.001 * abs(expected_adj_close)
""".format(bars=MARKET_BARS_SQL)


MARKET_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({refresh})
""".format(refresh=MARKET_REFRESH_SQL)
