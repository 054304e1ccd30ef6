"""Correction-feed jobs: parsing, change summaries, merge with the extract.

The merge keeps, per incident id, the version with the latest update time, in a
table of versions that also holds those without a usable point.
Versions without a readable update time rank below all others; on equal
times a feed record beats a stored row, and a later file, then a later line,
beats an earlier one. The choice is one ``max_by`` aggregate per id, which
combines in every task before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.functions.timeparse import parse_report_time
from geoincidents.operators import classifier as clf
from geoincidents.operators.spatial_join import ZoneIndex, build_zone_index, join_points
from geoincidents.operators.versions import latest_versions
from geoincidents.plans.prepare import prepared_rows
from geoincidents.session import fresh_folder
from geoincidents.sources import tables
from geoincidents.sources.bucketed import BucketedTable
from geoincidents.sources.feed import parse_feed, typed_feed_records
from geoincidents.sources.incidents import PREPARED_COLUMNS, RAW_COLUMNS, TYPED_COLUMNS, typed_columns


def feed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records parsed by their file's header and typed like prepared rows."""
    raw, _ = parse_feed(tables.report_feed_lines(spark, data_dir))
    return typed_feed_records(raw)


def feed_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot be parsed as records, with the reason."""
    _, bad = parse_feed(tables.report_feed_lines(spark, data_dir))
    return bad


def feed_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction file: records, known and new ids, changed arrests, bad and blank lines."""
    lines = tables.report_feed_lines(spark, data_dir)
    raw, bad = parse_feed(lines)
    bulk = latest_versions(tables.crime_reports(spark, data_dir).select(*RAW_COLUMNS)).select(
        F.col("id").alias("_id"), F.col("arrest").alias("_bulk_arrest"), F.lit(True).alias("_known"))
    joined = raw.join(bulk, raw["id"] == bulk["_id"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    per_file = joined.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(known).alias("known_ids"),
        F.count_if(~known).alias("new_ids"),
        F.count_if(known & ~F.col("arrest").eqNullSafe(F.col("_bulk_arrest"))).alias("arrest_changed"))
    malformed = bad.groupBy("file_name").agg(F.count("*").alias("malformed"))
    blank = (lines.where((F.col("line") == "") & (F.col("line_no") != 1))
             .groupBy("file_name").agg(F.count("*").alias("blank")))
    files = lines.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left").join(malformed, "file_name", "left") \
        .join(blank, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("file_name", *[F.coalesce(c, zero).alias(c) for c in
                                     ("records", "known_ids", "new_ids", "arrest_changed",
                                      "malformed", "blank")])


# ------------------------------------------------------------------- merge

VERSION_COLUMNS = [*TYPED_COLUMNS, "from_feed", "file_name", "line_no"]


def bulk_versions(raw: DataFrame) -> DataFrame:
    """Raw extract rows as versions: the typed columns and where the row came from."""
    return raw.select(*typed_columns(), F.lit(False).alias("from_feed"), F.lit(None).cast("string").alias("file_name"),
                      F.lit(None).cast("int").alias("line_no"))


def current_versions(versions: DataFrame) -> DataFrame:
    """The winning version of each typed ID, whether or not it has a usable point."""
    updated = parse_report_time("UpdatedOn")
    rank = F.struct(updated.isNotNull().alias("readable"), updated.alias("updated"), "from_feed", "file_name", "line_no")
    best = versions.groupBy("ID").agg(F.max_by(F.struct(*VERSION_COLUMNS), rank).alias("version"))
    return best.select("version.*")


def merge_feed(stored: DataFrame, feed_typed: DataFrame) -> DataFrame:
    """The stored current versions after applying typed feed records.

    The stored rows keep the rank of what they came from, so the result is the
    same in whatever order and portions the feed arrives.
    """
    return current_versions(stored.unionByName(feed_typed.withColumn("from_feed", F.lit(True))))


def located_versions(versions: DataFrame, index: ZoneIndex) -> DataFrame:
    """Prepared rows of stored versions: one for each containing zone, none without a usable point."""
    located = versions.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return join_points(located, index, "x", "y", "ZIPCode").select(*PREPARED_COLUMNS)


def incident_upsert_from_feed(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Store the current bulk versions, merge the whole correction feed into them, and tag them with their zones."""
    table = BucketedTable(spark, table_root or fresh_folder(spark, "current-incidents"))
    table.replace(current_versions(bulk_versions(tables.crime_reports(spark, data_dir))))
    table.merge(feed_csv_ingest(spark, data_dir), merge_feed)
    return located_versions(table.read(), build_zone_index(tables.zone_boundaries(spark, data_dir)))


def merge_log(arrived: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row about a merged batch: its records, and how many of its IDs are new, changed or unchanged.

    ``before`` and ``after`` are the stored versions of these IDs, others may
    be among them. An ID is changed if a file of the batch holds its version now.
    """
    kept = after.where("from_feed").join(arrived.select("file_name").distinct(), "file_name", "left_semi")
    ids = (arrived.groupBy("ID").agg(F.count("*").alias("records"))
           .join(before.select("ID", F.lit(True).alias("known")), "ID", "left")
           .join(kept.select("ID", F.lit(True).alias("kept")), "ID", "left"))
    known, now = F.col("known").isNotNull(), F.col("kept").isNotNull()
    real = F.col("ID").isNotNull()
    return ids.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.count_if(real & ~known).alias("inserted"),
                   F.count_if(real & known & now).alias("updated"), F.count_if(real & known & ~now).alias("unchanged"))


def monthly_feed_merges(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the correction files month by month into the stored current versions and log what each month changed.

    A file's name has its month after eight letters. Each merge writes only the
    rows of its month's IDs.
    """
    table = BucketedTable(spark, table_root or fresh_folder(spark, "current-incidents"))
    table.replace(current_versions(bulk_versions(tables.crime_reports(spark, data_dir))))
    # Parsed once. Ranges of months let each merge skip the files of other months.
    parsed = fresh_folder(spark, "feed-by-month")
    (feed_csv_ingest(spark, data_dir).withColumn("month", F.substring("file_name", 9, 6))
     .repartitionByRange("month", "ID").write.parquet(parsed))
    feed = spark.read.parquet(parsed)
    log = []
    for month, in feed.select("month").distinct().orderBy("month").collect():
        arrived = feed.where(F.col("month") == month).drop("month")
        before, after = table.merge(arrived, merge_feed)
        log.append((month, *merge_log(arrived, before, after).first()))
    return spark.createDataFrame(log, "month string, records long, inserted long, updated long, unchanged long")


def zone_current_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current incidents and arrests per zone after the feed is merged."""
    current = incident_upsert_from_feed(spark, data_dir)
    return current.groupBy("ZIPCode").agg(
        F.countDistinct("ID").alias("incidents"),
        F.countDistinct(F.when(F.col("Arrest") == "true", F.col("ID"))).alias("arrests"))


def arrest_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed records with a classifier trained on all clean-labelled prepared rows."""
    train = clf.labelled_rows(prepared_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = clf.fit(train)
    labels = fitted.labels
    records = clf.with_combined_text(feed_csv_ingest(spark, data_dir))
    scored = fitted.model.stages[0].transform(records)
    for stage in fitted.model.stages[1:2] + fitted.model.stages[3:]:
        scored = stage.transform(scored)
    true_index = fitted.index_of(clf.POSITIVE)
    label_names = F.array(*[F.lit(v) for v in labels])
    return scored.select(
        "file_name", "line_no", "ID",
        label_names[F.col("prediction").cast("int")].alias("predicted_arrest"),
        clf.probability_of(true_index).alias("probability_true"))
