"""Spatial jobs over report rows and the zone layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.functions.casts import lenient_double
from geoincidents.operators.spatial_join import build_zone_index, join_points
from geoincidents.plans.sql_common import sql_double, sql_finite, sql_point_zone_pairs
from geoincidents.sources import tables


def located_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored id with longitude and latitude read as doubles (null when unreadable)."""
    return tables.crime_reports(spark, data_dir).select(
        F.col("id").alias("ID"),
        lenient_double("longitude").alias("x"),
        lenient_double("latitude").alias("y"),
    )


def point_in_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located report row paired with each zone containing or touching it."""
    index = build_zone_index(tables.zone_boundaries(spark, data_dir))
    return join_points(located_reports(spark, data_dir), index, "x", "y", "ZIPCode")


POINT_IN_ZONE_PAIRS_SQL = f"""
WITH pts AS (
  SELECT row_number() OVER () AS rid, id AS ID, {sql_double('longitude')} AS x, {sql_double('latitude')} AS y
  FROM crime_reports),
points AS (SELECT * FROM pts WHERE {sql_finite('x')} AND {sql_finite('y')}),
{sql_point_zone_pairs('points')}
SELECT p.ID, p.x, p.y, pairs.zone AS ZIPCode FROM pairs JOIN points p USING (rid)
"""


def _finite_located(spark: SparkSession, data_dir: str) -> DataFrame:
    from geoincidents.functions.casts import is_finite

    return located_reports(spark, data_dir).where(is_finite("x") & is_finite("y"))


def _tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite located rows with a row identity and the array of containing zone codes.

    The identity comes from the source file and row position, so repeated
    rows stay separate; pairs are grouped back per row by that identity.
    """
    rows = (tables.crime_reports(spark, data_dir)
            .select(F.col("id").alias("ID"), lenient_double("longitude").alias("x"),
                    lenient_double("latitude").alias("y"),
                    F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.row_index").alias("_row")))
    from geoincidents.functions.casts import is_finite
    rows = rows.where(is_finite("x") & is_finite("y"))
    index = build_zone_index(tables.zone_boundaries(spark, data_dir))
    pairs = join_points(rows, index, "x", "y", "ZIPCode")
    per_row = pairs.groupBy("_file", "_row").agg(F.array_sort(F.collect_list("ZIPCode")).alias("codes"))
    return rows.join(per_row, ["_file", "_row"], "left")


def unmatched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite located rows that no zone contains."""
    return _tagged_rows(spark, data_dir).where(F.col("codes").isNull()).select("ID", "x", "y")


def multi_zone_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose point lies in two or more zones, with the sorted zone codes."""
    return (_tagged_rows(spark, data_dir).where(F.size("codes") >= 2)
            .select("ID", "x", "y", F.size("codes").alias("zones"), "codes"))


def nearest_zone_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unmatched row with its nearest zone (by distance to ring edges)."""
    from geoincidents.operators.nearest_edges import nearest_zone

    rows = unmatched_incidents(spark, data_dir)
    return nearest_zone(rows, tables.zone_boundaries(spark, data_dir))
