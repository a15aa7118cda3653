"""Bars read through the quote source, with an invented provider."""

import datetime as dt
import json

import pandas as pd
import pytest

from scorewell.operators.shaping import number_rows
from scorewell.sources import quotes
from scorewell.sources.feeds import answer_frames

START, END = dt.date(2025, 1, 3), dt.date(2025, 1, 6)


def provider(symbol, start, end):
    """Made-up bars for every day asked for; the opening price tells the number of those days."""
    if symbol == "NONE":
        return pd.DataFrame()
    days = pd.date_range(start, end, inclusive="left")[:50]
    volumes = [None] + [7] * (len(days) - 1)
    return pd.DataFrame({"Open": float(len(days)), "Adj Close": float("nan"), "Volume": volumes}, index=days.rename("Date"))


@pytest.mark.parametrize("most_listed", [10, 1])
def test_dates_reach_the_provider(spark, monkeypatch, most_listed):
    monkeypatch.setattr(quotes, "MOST_LISTED", most_listed)
    symbols = spark.createDataFrame([("A",), ("B.C",), ("NONE",), (None,)], "Ticker string")
    rows = quotes.read_quotes(symbols, provider, START, END).orderBy("Ticker", "Date").collect()
    assert [(r.Ticker, r.Date.day) for r in rows] == [(s, d) for s in ("A", "B.C") for d in (3, 4, 5)]
    assert all(r.Open == 3 and r.Close is None and r.Adj_Close is None for r in rows)
    assert [r.Volume for r in rows[:3]] == [None, 7, 7]


def test_conditions_narrow_the_requests(spark):
    quotes.register_quotes(spark, provider)
    symbols = json.dumps([f"S{i}" for i in range(40)])
    bars = spark.read.format("quotes").option("symbols", symbols).option("symbols_per_task", 8).load()
    ranged = bars.where("Date > '2025-01-03' and Date <= '2025-01-05'")
    assert ranged.rdd.getNumPartitions() == 5 and {r.Open for r in ranged.collect()} == {2.0}
    few = bars.where("Date = '2025-01-05' and Ticker in ('S3', 'S9', 'other')")
    assert few.rdd.getNumPartitions() == 1 and sorted(r.Ticker for r in few.collect()) == ["S3", "S9"]
    assert bars.where("Date < '2025-01-05' and Date > '2025-02-01'").count() == 0


def test_a_task_holds_few_answers_at_a_time():
    frames = answer_frames(provider, ["Date", "Open", "Ticker"], batch_rows=6)
    assert [len(frame) for frame in frames((str(i), START, END) for i in range(5))] == [6, 6, 3]


def test_rows_are_numbered_in_order(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 as k", "id").repartition(7)
    assert [(r.row_number, r.k) for r in number_rows(df, "k").orderBy("k").collect()] == [(i, i) for i in range(1000)]
    assert number_rows(df.limit(0), "k").count() == 0
