"""Writers for prepared tables and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoincidents.sources.incidents import PREPARED_SCHEMA


def write_prepared(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a prepared table as Snappy Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared table back and check its 22-column schema."""
    df = spark.read.parquet(path)
    expected = StructType.fromDDL(PREPARED_SCHEMA)
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise ValueError(f"prepared table at {path} has schema {got}, expected {want}")
    return df


def write_report_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """Write a report as CSV with a header, replacing earlier output.

    ``files`` part files are written; one by default, as a report is read by
    people. The shuffle into ``files`` partitions keeps the upstream stage
    parallel, unlike narrowing it with ``coalesce``. An empty result still gets
    its header.
    """
    (df.repartition(files).write.mode("overwrite").option("header", "true")
     .csv(path))
