"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether ``<data_dir>/<name>.parquet`` exists, on any storage that Spark reads."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)


def crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident extract, every column as text."""
    return read_table(spark, data_dir, "crime_reports")


def zone_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded zone boundary layer."""
    return read_table(spark, data_dir, "zone_boundaries")


def report_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of daily correction files."""
    return read_table(spark, data_dir, "report_feed_lines")
