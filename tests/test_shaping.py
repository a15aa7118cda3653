"""Column cleaning, dropping empty bars and reshaping wide provider answers."""

import math

import pytest

from scorewell.operators.shaping import (
    ColumnNameCollisionError,
    clean_column_names,
    drop_empty_rows,
    wide_to_long,
)


def test_spaces_become_underscores_and_other_characters_stay(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a b", "c/d", " a b "])
    assert clean_column_names(df).columns == ["a_b", "c/d", "_a_b_"]
    assert clean_column_names(df, strip_outer=True).columns == ["a_b", "c/d", "_a_b_"]


def test_leading_tab_is_kept_unless_outer_whitespace_is_stripped(spark):
    df = spark.createDataFrame([(1,)], ["\tmath score"])
    assert clean_column_names(df).columns == ["\tmath_score"]
    assert clean_column_names(df, strip_outer=True).columns == ["math_score"]


def test_colliding_names_raise(spark):
    df = spark.createDataFrame([(1, 2)], ["a b", "A_b"])
    with pytest.raises(ColumnNameCollisionError):
        clean_column_names(df)


def test_drop_empty_rows_treats_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, float("nan"), None), (3, float("nan"), 7), (4, 1.5, None)],
        "k int, price double, volume long",
    )
    kept = drop_empty_rows(df, ["price", "volume"]).orderBy("k").collect()
    assert [r.k for r in kept] == [3, 4]


def test_wide_struct_columns_unpivot_with_dotted_and_missing_symbols(spark):
    wide = spark.createDataFrame(
        [("2024-01-02", (1.0, 10), (float("nan"), None)), ("2024-01-03", (None, None), (2.0, 5))],
        "Date string, `ABCDE.B` struct<Open:double,Volume:bigint>, XYZ struct<Open:double,Volume:bigint>",
    )
    long = wide_to_long(wide, symbols=["ABCDE.B", "XYZ", "NOPE"])
    assert long.columns == ["Date", "Open", "Volume", "Ticker"]
    rows = sorted(tuple(r) for r in long.collect())
    assert rows == [("2024-01-02", 1.0, 10, "ABCDE.B"), ("2024-01-03", 2.0, 5, "XYZ")]


def test_wide_map_column_unpivots_and_turns_nan_into_null(spark):
    wide = spark.createDataFrame(
        [("2024-01-02", {"AAA": (float("nan"), 3), "BBB": (None, None)})],
        "Date string, groups map<string, struct<Open:double,Volume:bigint>>",
    )
    rows = wide_to_long(wide, groups_col="groups").collect()
    assert len(rows) == 1
    assert rows[0].Ticker == "AAA" and rows[0].Open is None and rows[0].Volume == 3


def test_unknown_requested_symbols_alone_raise(spark):
    wide = spark.createDataFrame([("d", (1.0,))], "Date string, A struct<Open:double>")
    with pytest.raises(ValueError):
        wide_to_long(wide, symbols=["B"])


def test_union_by_name_fills_gaps_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, s string")
    b = spark.createDataFrame([(2, 2.5)], "k int, d double")
    rows = a.unionByName(b, allowMissingColumns=True).orderBy("k").collect()
    assert len(rows) == 3 and rows[2].s is None and math.isclose(rows[2].d, 2.5)


def test_pivoted_market_bars_unpivot_back_exactly(spark, sf001):
    from pyspark.sql import functions as F

    from scorewell.plans.market import MARKET_COLUMNS, market_bars

    bars = market_bars(spark.read.parquet(f"{sf001}/quote_feed.parquet"))
    measures = MARKET_COLUMNS[1:-1]
    symbols = sorted(r.Ticker for r in bars.select("Ticker").distinct().collect())
    wide = (
        bars.groupBy("Date")
        .pivot("Ticker", symbols)
        .agg(F.first(F.struct(*measures)))
    )
    back = wide_to_long(wide, symbols=symbols)
    by_key = {(r.Ticker, r.Date): tuple(r) for r in bars.collect()}
    got = {(r.Ticker, r.Date): tuple(r) for r in back.collect()}
    assert got == by_key and back.count() == bars.count()
