"""Daily bars from a quote provider.

Two kinds of provider are supported:

* a **feed table** that lands every provider response (one row per symbol, day and fetch); the
  answer for a symbol and day is its latest fetch;
* a **fetcher** ``fetch(symbol, start, end) -> pandas.DataFrame`` that calls an external service.
  It is run on executors by ``mapInPandas`` over a table of requests, one request per symbol, so the
  fetch is spread over the cluster instead of running in the driver. Tasks can be retried, so the
  fetcher must be safe to call twice; ``max_parallel_requests`` caps concurrent calls.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.operators.dedup import latest_per_key

# Measure columns of a landed feed and their names in the long market table.
FEED_MEASURES = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close_price": "Adj_Close",
    "trade_volume": "Volume",
}
MARKET_MEASURES = list(FEED_MEASURES.values())

BAR_SCHEMA = T.StructType(
    [T.StructField("Date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in MARKET_MEASURES[:-1]]
    + [T.StructField("Volume", T.LongType()), T.StructField("Ticker", T.StringType())]
)

Fetcher = Callable[[str, _dt.date, _dt.date], pd.DataFrame]

#: Fetched rows that a task gathers before it hands them to Spark. One symbol's answer may hold more.
BATCH_ROWS = 10_000


def normalise_symbol(ticker):
    """Provider form of a user-typed symbol: outer spaces removed, upper case."""
    return F.upper(F.trim(ticker))


def requested_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct provider symbols (``Ticker``) requested by a watchlist."""
    return watchlist.select(normalise_symbol(F.col("ticker")).alias("Ticker")).distinct()


def latest_answers(feed: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """The provider's answer per (ticker, trade_date): its latest fetch, within ``[start, end)``.

    The date range is applied first, so it reaches the Parquet scan as a pushed filter.
    """
    if start is not None:
        feed = feed.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        feed = feed.where(F.col("trade_date") < F.lit(end))
    return latest_per_key(feed, ["ticker", "trade_date"], "fetched_at")


def feed_to_bars(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows in the long market layout: Date, Open ... Volume, Ticker; NaN becomes null.

    Columns named in ``extra`` (for example ``fetched_at``) are kept after ``Ticker``.
    """
    cols = [F.col("trade_date").alias("Date")]
    for src, dst in FEED_MEASURES.items():
        c = F.col(src)
        if dst != "Volume":
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(dst))
    return feed.select(*cols, F.col("ticker").alias("Ticker"), *extra)


def fetch_bars(
    requests: DataFrame,
    fetcher: Fetcher,
    *,
    max_parallel_requests: int = 16,
    schema: T.StructType = BAR_SCHEMA,
) -> DataFrame:
    """Call ``fetcher`` on executors for each request row ``(Ticker, start, end)``.

    The fetcher returns a frame indexed (or with a column) ``Date`` holding the measures; symbols it
    knows nothing about return an empty frame. Each answer is tagged with its symbol and converted to
    Arrow batches in the task, so nothing is collected on the driver. Missing values become null.
    Column labels are cleaned like table columns (tuple labels joined with ``_``, spaces replaced
    by ``_``, outer whitespace stripped), so a provider's ``Adj Close`` fills ``Adj_Close``.
    """
    frames = answer_frames(fetcher, schema.fieldNames())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from frames((r.Ticker, r.start, r.end) for batch in batches for r in batch.itertuples(index=False))

    return requests.repartition(max_parallel_requests).mapInPandas(run, schema)


def answer_frames(
    fetcher: Fetcher, names: list[str], batch_rows: int = BATCH_ROWS
) -> Callable[[Iterable[tuple[str, _dt.date, _dt.date]]], Iterator[pd.DataFrame]]:
    """A function that turns requests (symbol, start, end) into frames with the columns ``names``.

    Small answers are put together until they have ``batch_rows`` rows, so a task holds no more than that
    and one symbol's answer, however many symbols it asks for.
    """

    # Everything a task needs is defined here, so it is shipped with the task and executors do
    # not need this package installed.
    def clean_label(label) -> str:
        text = "_".join(map(str, label)) if isinstance(label, tuple) else str(label)
        return text.replace(" ", "_").strip()

    def frames(requests: Iterable[tuple[str, _dt.date, _dt.date]]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for symbol, start, end in requests:
            answer = fetcher(symbol, start, end)
            if answer is None or len(answer) == 0:
                continue
            frame = answer.reset_index() if "Date" not in answer.columns else answer.copy()
            frame.columns = [clean_label(c) for c in frame.columns]
            frame["Ticker"] = symbol
            frame["Date"] = pd.to_datetime(frame["Date"]).dt.date
            for col in names:
                if col not in frame.columns:
                    frame[col] = None
            waiting.append(frame[names])
            rows += len(frame)
            if rows >= batch_rows:
                yield pd.concat(waiting, ignore_index=True)
                waiting, rows = [], 0
        if waiting:
            yield pd.concat(waiting, ignore_index=True)

    return frames
