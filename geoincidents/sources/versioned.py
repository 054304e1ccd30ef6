"""A table folder whose versions are published atomically.

Each write goes to a new ``v<number>`` sub-folder; Spark writes the
``_SUCCESS`` marker only after all tasks commit, and readers take the newest
version that has it. A reader therefore sees either the old or the new table,
never a half-written one. Paths go through the Hadoop file system of the
session, so any storage Spark can write works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _versions(spark: SparkSession, root: str, unpublished: bool = False) -> list[tuple[int, str]]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if unpublished or fs.exists(marker):
                out.append((int(name[1:]), status.getPath().toString()))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    """The newest published version of the table, or None."""
    versions = _versions(spark, root)
    return versions[-1][1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else None


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its path.

    A version that a crash left half-written keeps its number, and the next
    one gets a new number.
    """
    spark = df.sparkSession
    versions = _versions(spark, root, unpublished=True)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{root.rstrip('/')}/v{number:08d}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path
