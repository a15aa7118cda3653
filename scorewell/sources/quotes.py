"""A quote provider as a Spark data source.

``register_quotes(spark, fetcher)`` makes ``spark.read.format("quotes")`` read daily bars through a
fetcher (see ``scorewell.sources.feeds``). Conditions on ``Date`` and ``Ticker`` reach the provider, so
that it is asked only for the symbols and days that a query needs::

    register_quotes(spark, fetcher)
    bars = spark.read.format("quotes").option("symbols", '["ABC", "XYZ.B"]').load()
    bars.where("Date >= '2025-01-01'")
"""

from __future__ import annotations

import datetime as _dt
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from scorewell.sources.feeds import BAR_SCHEMA, MARKET_MEASURES, Fetcher, answer_frames, fetch_bars

#: Days that are asked for where a query sets no limits.
EARLIEST, LATEST = _dt.date(1900, 1, 1), _dt.date(2200, 1, 1)
#: Symbols that may be listed in the options of one read. Longer lists stay a table.
MOST_LISTED = 10_000


def register_quotes(spark: SparkSession, fetcher: Fetcher, name: str = "quotes") -> None:
    """Let ``spark.read.format(name)`` read bars through ``fetcher``.

    Options: ``symbols``, a JSON list, and ``symbols_per_task`` (16). Symbols without an answer give no
    rows. Turns on the session's setting that passes conditions to sources written in Python.
    """
    frames = answer_frames(fetcher, BAR_SCHEMA.fieldNames())
    arrow = pa.schema(
        [("Date", pa.date32())]
        + [(measure, pa.float64()) for measure in MARKET_MEASURES[:-1]]
        + [("Volume", pa.int64()), ("Ticker", pa.string())]
    )
    earliest, latest = EARLIEST, LATEST

    class Quotes(DataSourceReader):
        def __init__(self, symbols: list[str], per_task: int):
            self.symbols, self.per_task = symbols, per_task
            self.start, self.end = earliest, latest

        def pushFilters(self, filters):
            day = _dt.timedelta(days=1)
            for condition in filters:
                match condition:
                    case GreaterThanOrEqual(("Date",), value):
                        self.start = max(self.start, value)
                    case GreaterThan(("Date",), value):
                        self.start = max(self.start, value + day)
                    case LessThan(("Date",), value):
                        self.end = min(self.end, value)
                    case LessThanOrEqual(("Date",), value):
                        self.end = min(self.end, value + day)
                    case EqualTo(("Date",), value):
                        self.start, self.end = max(self.start, value), min(self.end, value + day)
                    case EqualTo(("Ticker",), value):
                        self.symbols = [s for s in self.symbols if s == value]
                    case In(("Ticker",), values):
                        self.symbols = [s for s in self.symbols if s in values]
                yield condition  # Spark tests it once more, as a provider may answer with other days too

        def partitions(self):  # without any, Spark reads one that is None
            starts = range(0, len(self.symbols) if self.start < self.end else 0, self.per_task)
            return [InputPartition(self.symbols[i : i + self.per_task]) for i in starts]

        def read(self, partition):
            for frame in frames((symbol, self.start, self.end) for symbol in (partition.value if partition else [])):
                yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    class QuoteSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return BAR_SCHEMA

        def reader(self, schema):
            return Quotes(json.loads(self.options["symbols"]), int(self.options.get("symbols_per_task", 16)))

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(QuoteSource)


def read_quotes(symbols: DataFrame, fetcher: Fetcher, start: _dt.date, end: _dt.date) -> DataFrame:
    """Bars of the ``Ticker`` values in ``symbols`` from ``start`` up to ``end``, which is left out.

    Up to ``MOST_LISTED`` symbols are read through the data source; more stay a table of requests.
    """
    spark = symbols.sparkSession
    symbols = symbols.select("Ticker").dropna()
    listed = [row.Ticker for row in symbols.limit(MOST_LISTED + 1).collect()]
    if len(listed) > MOST_LISTED:
        bars = fetch_bars(symbols.withColumns({"start": F.lit(start), "end": F.lit(end)}), fetcher)
    else:
        register_quotes(spark, fetcher)
        bars = spark.read.format("quotes").option("symbols", json.dumps(sorted(listed))).load()
    return bars.where((F.col("Date") >= F.lit(start)) & (F.col("Date") < F.lit(end)))
