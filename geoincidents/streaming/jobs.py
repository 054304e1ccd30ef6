"""Structured Streaming jobs over arriving report rows and correction files.

Sources are folders that receive Parquet files; each job declares its input
schema, records progress in a checkpoint folder and writes through
``foreachBatch`` sinks that are idempotent per batch id, so a restart after a
stop neither loses nor repeats input:

* aggregate jobs keep their state in the checkpoint and publish the complete
  current result as a new table version each batch;
* the append job writes each batch into its own folder, replaced if the
  batch is replayed;
* the merge job applies each batch of correction files to a versioned table;
  a replayed batch reapplies the same versions and yields the same table.

The zone index is built once from the static layer and joined to every
micro-batch (a stream-static join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoincidents.functions.timeparse import parse_report_time
from geoincidents.operators.spatial_join import ZoneIndex, join_points
from geoincidents.plans.feed import merge_feed
from geoincidents.sources import versioned
from geoincidents.sources.bucketed import BucketedTable
from geoincidents.sources.feed import parse_feed, typed_feed_records
from geoincidents.sources.incidents import PREPARED_COLUMNS, RAW_COLUMNS, type_incidents

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)
FEED_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _source(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _prepared_stream(spark, folder, index: ZoneIndex, files_per_batch) -> DataFrame:
    rows = _source(spark, folder, RAW_SCHEMA, files_per_batch)
    return join_points(type_incidents(rows), index, "x", "y", "ZIPCode").select(*PREPARED_COLUMNS)


def _publish_snapshot(table_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.publish(batch, table_root)
    return write


def _run(query_builder, trigger_once: bool) -> StreamingQuery:
    writer = query_builder.trigger(availableNow=True) if trigger_once else query_builder
    return writer.start()


def zone_running_totals(spark: SparkSession, folder: str, index: ZoneIndex, checkpoint: str,
                        table_root: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per-zone totals of arriving report rows, republished after every batch."""
    totals = (_prepared_stream(spark, folder, index, files_per_batch)
              .groupBy("ZIPCode").agg(F.count("*").alias("TotalCrimes")))
    builder = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
               .foreachBatch(_publish_snapshot(table_root)))
    return _run(builder, available_now)


def daily_category_counts(spark: SparkSession, folder: str, index: ZoneIndex, checkpoint: str,
                          table_root: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Counts per event day and category; late rows update their day whenever they arrive."""
    rows = _prepared_stream(spark, folder, index, files_per_batch)
    t = parse_report_time("Date")
    counts = (rows.where(t.isNotNull())
              .groupBy(F.to_date(t).alias("day"), "PrimaryType").agg(F.count("*").alias("incidents")))
    builder = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
               .foreachBatch(_publish_snapshot(table_root)))
    return _run(builder, available_now)


def late_row_windows(spark: SparkSession, folder: str, index: ZoneIndex, checkpoint: str,
                     out: str, lateness: str = "6 hours", files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Counts per event-hour window, closed once the watermark passes the lateness allowance.

    Rows that arrive after their window closed are dropped by the watermark;
    closed windows are appended once to Parquet files under ``out``.
    """
    rows = _prepared_stream(spark, folder, index, files_per_batch)
    timed = rows.withColumn("event_time", parse_report_time("Date").cast("timestamp")) \
        .where(F.col("event_time").isNotNull())
    windows = (timed.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "1 hour")).agg(F.count("*").alias("incidents"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "incidents"))
    builder = (windows.writeStream.outputMode("append").format("parquet")
               .option("checkpointLocation", checkpoint).option("path", out))
    return _run(builder, available_now)


def append_feed_to_prepared(spark: SparkSession, folder: str, index: ZoneIndex, checkpoint: str,
                            table: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Parse arriving correction files, zone-tag their records and append them.

    A correction file arrives as one Parquet file of its lines, so its header
    is always in the same batch as its records. Each batch writes to its own
    ``batch=<id>`` folder, replaced if the batch is replayed.
    """
    lines = _source(spark, folder, FEED_LINE_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        raw, _ = parse_feed(batch)
        typed = typed_feed_records(raw).where(F.col("x").isNotNull() & F.col("y").isNotNull())
        tagged = join_points(typed, index, "x", "y", "ZIPCode").select(*PREPARED_COLUMNS)
        tagged.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    builder = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(builder, available_now)


def upsert_feed(spark: SparkSession, folder: str, checkpoint: str, table_root: str,
                files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge arriving correction files into the table of current versions by incident id.

    The version rule uses update times and file names, never arrival order,
    so a file that arrives late cannot overwrite a newer version, and a batch
    that is replayed after a crash changes nothing. Each batch writes only
    the rows of its ids.
    """
    lines = _source(spark, folder, FEED_LINE_SCHEMA, files_per_batch)
    table = BucketedTable(spark, table_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        raw, _ = parse_feed(batch)
        table.merge(typed_feed_records(raw), merge_feed)

    builder = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(builder, available_now)
