"""Every version of each incident with the period in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoincidents.functions.timeparse import parse_report_time
from geoincidents.plans.feed import VERSION_COLUMNS, bulk_versions, feed_csv_ingest
from geoincidents.session import fresh_folder
from geoincidents.sources import tables
from geoincidents.sources.bucketed import BucketedTable
from geoincidents.sources.incidents import TYPED_COLUMNS


def version_history(versions: DataFrame) -> DataFrame:
    """One row for each ID and readable update time, with ``valid_from`` and ``valid_to``.

    A version is current from its update time until the ID's next one; the
    last has no end. Of versions with equal times a feed record beats a stored
    row, and a later file, then a later line, beats an earlier one. Copies are
    merged in every task before they are sent.
    """
    timed = versions.withColumn("valid_from", parse_report_time("UpdatedOn")).where("ID IS NOT NULL AND valid_from IS NOT NULL")
    best = (timed.groupBy("ID", "valid_from")
            .agg(F.max_by(F.struct(*VERSION_COLUMNS), F.struct("from_feed", "file_name", "line_no")).alias("version")))
    following = F.lead("valid_from").over(Window.partitionBy("ID").orderBy("valid_from"))
    return best.select("version.*", "valid_from", following.alias("valid_to"))


def extend_history(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """The history after more versions arrived, in whatever order they do. Only their IDs are worked out again."""
    ids = arrived.select("ID").distinct()
    touched = history.join(ids, "ID", "left_semi").select(*VERSION_COLUMNS)
    untouched = history.join(ids, "ID", "left_anti").select(history.columns)
    return untouched.unionByName(version_history(touched.unionByName(arrived.select(*VERSION_COLUMNS))))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were current at a wall-clock time, one for each ID known by then."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def incident_version_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Store the history of the bulk extract, add the correction feed to it, and return the stored table."""
    table = BucketedTable(spark, table_root or fresh_folder(spark, "incident-history"))
    table.replace(version_history(bulk_versions(tables.crime_reports(spark, data_dir))))
    table.merge(feed_csv_ingest(spark, data_dir).withColumn("from_feed", F.lit(True)), extend_history)
    return table.read().select(*TYPED_COLUMNS, "valid_from", "valid_to")
