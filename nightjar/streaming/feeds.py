"""Structured Streaming jobs over the order feeds.

Each job reads a feed folder as a stream (new files are new micro-batches),
keeps its progress in a checkpoint folder and writes through an idempotent
``foreachBatch`` sink, so a stopped job restarted from its checkpoint neither
loses nor repeats rows.  ``run_available`` drains what is there now
(``trigger(availableNow=True)``), which is how a nightly job runs; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightjar import catalog
from nightjar.catalog import LINE_KEY
from nightjar.functions import line_revenue, utc_date
from nightjar.streaming.completion import CompletedLinesSink, both_feeds
from nightjar.streaming.sinks import EarliestRowsSink, SnapshotUpsertSink


def read_feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder (or file) of parquet as a stream under the declared schema."""
    reader = spark.readStream.schema(catalog.struct_type(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until an availableNow query has drained its input; raise on failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def order_lines_sink(spark: SparkSession, sink_path: str) -> EarliestRowsSink:
    """Staging line table: every line except repeats of a line from an earlier UTC date."""
    return EarliestRowsSink(spark, sink_path, LINE_KEY, utc_date("extracted_at"), keep_ties=True)


def ingest_order_lines(spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str, **read) -> StreamingQuery:
    """Stream the order line feed into the staging line table with whole-line dedup."""
    sink = order_lines_sink(spark, sink_path)
    stream = read_feed(spark, feed_path, "order_details", **read)
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def first_versions_sink(spark: SparkSession, sink_path: str) -> EarliestRowsSink:
    """Order table keeping the first delivered version (smallest extracted_at) per orderID."""
    return EarliestRowsSink(spark, sink_path, ["orderID"], F.col("extracted_at"), keep_ties=False)


def stream_first_versions(spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str, **read) -> StreamingQuery:
    """Stream the order header feed keeping only the first version of each order."""
    sink = first_versions_sink(spark, sink_path)
    stream = read_feed(spark, feed_path, "order_headers", **read)
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_revenue_sink(spark: SparkSession, sink_path: str) -> SnapshotUpsertSink:
    return SnapshotUpsertSink(spark, sink_path, ["window_start"])


def stream_daily_revenue(spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str, **read) -> StreamingQuery:
    """Running tally of lines and net revenue per UTC extract day.

    A streaming aggregation over one-day event-time windows keeps one state
    row per day in the state store; no watermark is set, so no late row is
    dropped (the state is bounded by the number of days).  Update mode sends
    only the changed days to the sink.
    """
    sink = daily_revenue_sink(spark, sink_path)
    stream = read_feed(spark, feed_path, "order_details", **read)
    tally = stream.groupBy(F.window("extracted_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_revenue()).alias("gross_revenue"),
    )
    out = tally.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "lines",
        F.col("gross_revenue").cast(catalog.REVENUE).alias("gross_revenue"),
    )
    return (
        out.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def complete_order_lines(
    spark: SparkSession, headers_path: str, details_path: str, sink_path: str, checkpoint: str, **read
) -> StreamingQuery:
    """Stream both order feeds and complete each line with its order, whichever arrives first."""
    headers = read_feed(spark, headers_path, "order_headers", **read)
    details = read_feed(spark, details_path, "order_details", **read)
    return (
        both_feeds(headers, details)
        .writeStream.foreachBatch(CompletedLinesSink(spark, sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
