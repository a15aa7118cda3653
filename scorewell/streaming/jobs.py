"""Structured Streaming versions of the refresh and counting jobs.

Each stream reads landed Parquet files as they arrive and keeps its progress (and any aggregation
state) in a checkpoint folder. Upserts and running counts are written through ``foreachBatch`` into
versioned stored tables, with writes that are idempotent per micro-batch, so when Spark replays a
batch after a failure the table ends up the same; append-only results go through Spark's file sink,
which is exactly-once by its own metadata log. A restart neither loses nor doubles input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewell.plans.market import IncrementalMarketTable
from scorewell.plans.reports import LEVEL
from scorewell.sources.catalog import TableStore


def read_stream(
    spark: SparkSession, path: str, like: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """A stream over the Parquet data at ``path`` (one file or a folder) with the schema of ``like``.

    The last path component is written as a one-character glob (``[q]uote_feed.parquet``): the file
    stream source then accepts a single landed file as well as a folder that files are added to.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    pattern = f"{head}/[{last[0]}]{last[1:]}" if last and last[0] not in "[]{}*?\\" else path
    reader = spark.readStream.schema(like.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def feed_upsert_stream(
    feed_stream: DataFrame,
    market: IncrementalMarketTable,
    checkpoint: str,
    *,
    once: bool = True,
) -> StreamingQuery:
    """Upsert every micro-batch of feed rows into the long market table by (Ticker, Date).

    The batch's latest ``fetched_at`` is recorded with the table version it produced. The
    micro-batch is persisted while it is read (it is read several times); bound its size with
    ``files_per_batch`` on the source.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                market.apply(batch)
        finally:
            batch.unpersist()

    return _run(feed_stream.writeStream.foreachBatch(upsert), checkpoint, once)


def category_counts_stream(
    student_stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    table: str = "category_counts_live",
    *,
    once: bool = True,
) -> StreamingQuery:
    """Running row counts per education level, kept in checkpointed aggregation state.

    Every micro-batch emits the complete (small) set of counts, which replaces the stored table.
    """
    counts = student_stream.groupBy(LEVEL).count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, batch)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, once)


def exam_day_counts_stream(
    student_stream: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    delay: str = "14 days",
    once: bool = True,
) -> StreamingQuery:
    """Results per exam day, each day written once when the watermark passes it.

    The watermark trails the latest exam date seen by ``delay``; rows for a day that is already
    closed are dropped by Spark. Closed days are appended to Parquet files at ``output_path`` by
    Spark's file sink, whose metadata log makes the output exactly-once across restarts; read it
    back with ``spark.read.parquet(output_path)``.
    """
    timed = student_stream.withColumn("exam_ts", F.col("exam_date").cast("timestamp"))
    per_day = (
        timed.withWatermark("exam_ts", delay)
        .groupBy("exam_ts")
        .agg(F.count("*").alias("n_results"))
        .select(F.to_date("exam_ts").alias("exam_date"), "n_results")
    )
    writer = per_day.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return _run(writer, checkpoint, once)
