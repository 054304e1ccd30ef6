"""Row-level jobs on the raw extract: typing, time parsing, filters, grids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.functions.casts import is_finite, lenient_double
from geoincidents.functions.timeparse import format_report_time, parse_report_time
from geoincidents.operators.filters import bbox, day_range, instant_range
from geoincidents.plans.sql_common import sql_time
from geoincidents.sources import tables
from geoincidents.sources.incidents import type_incidents

# Sample parameters of the day and instant range filters.
FILTER_RANGE = ("07/01/2019", "07/31/2019")
# Sample parameters of the box filter (x_min, y_min, x_max, y_max).
FILTER_BOX = (-101.235, 38.84, -101.225, 38.85)
# Side of the square hotspot grid cell, in degrees.
GRID_CELL = 0.005
# Web map zoom levels counted by the tile report.
TILE_ZOOMS = (10, 11, 12, 13, 14)
# Latitude limit of the web map projection, in degrees.
TILE_MAX_LAT = 85.0511


def typed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed, leniently typed report rows with both coordinates readable."""
    return type_incidents(tables.crime_reports(spark, data_dir))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.crime_reports(spark, data_dir).select(
        F.col("id").alias("ID"), F.col("occurred_at").alias("Date"),
        parse_report_time("occurred_at").alias("event_time"))


def incident_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time text as a timestamp, a calendar day and text rendered back."""
    return _timed(spark, data_dir).select(
        "ID", "Date", "event_time", F.to_date("event_time").alias("event_day"),
        format_report_time("event_time").alias("event_text"))


def day_range_filter(spark: SparkSession, data_dir: str, start: str = FILTER_RANGE[0],
                     end: str = FILTER_RANGE[1]) -> DataFrame:
    """Rows whose event day lies in the range, both end days in full."""
    return _timed(spark, data_dir).where(day_range("event_time", start, end))


def instant_range_filter(spark: SparkSession, data_dir: str, start: str = FILTER_RANGE[0],
                         end: str = FILTER_RANGE[1]) -> DataFrame:
    """Rows whose event time lies from start midnight to end midnight inclusive."""
    return _timed(spark, data_dir).where(instant_range("event_time", start, end))


def bbox_filter(spark: SparkSession, data_dir: str, box: tuple = FILTER_BOX) -> DataFrame:
    """Rows whose point lies in the closed rectangle."""
    rows = tables.crime_reports(spark, data_dir).select(
        F.col("id").alias("ID"), lenient_double("longitude").alias("x"),
        lenient_double("latitude").alias("y"))
    return rows.where(bbox("x", "y", *box))


def community_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows per community area number (null its own group)."""
    return (typed_incidents(spark, data_dir).groupBy("CommunityArea")
            .agg(F.count("*").alias("incidents")))


def _finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_incidents(spark, data_dir).where(is_finite("x") & is_finite("y")).select("x", "y")


def incident_grid_hotspots(spark: SparkSession, data_dir: str, cell: float = GRID_CELL) -> DataFrame:
    """Located rows per square grid cell of ``cell`` degrees."""
    return (_finite_points(spark, data_dir)
            .groupBy(F.floor(F.col("x") / F.lit(cell)).cast("bigint").alias("cell_x"),
                     F.floor(F.col("y") / F.lit(cell)).cast("bigint").alias("cell_y"))
            .agg(F.count("*").alias("incidents")))


def map_tile_counts(spark: SparkSession, data_dir: str, zooms: tuple = TILE_ZOOMS) -> DataFrame:
    """Located rows per web map tile at each zoom level."""
    pts = _finite_points(spark, data_dir).where(
        (F.col("x") >= -180) & (F.col("x") < 180)
        & (F.col("y") >= -TILE_MAX_LAT) & (F.col("y") <= TILE_MAX_LAT))
    lat = F.radians("y")
    mercator = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.lit(math.pi)) / 2
    tiles = pts.select(F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom"), "x", "y")
    n = F.pow(F.lit(2.0), F.col("zoom"))
    return (tiles.select("zoom",
                         F.floor((F.col("x") + 180) / 360 * n).cast("int").alias("tile_x"),
                         F.floor(mercator * n).cast("int").alias("tile_y"))
            .groupBy("zoom", "tile_x", "tile_y").agg(F.count("*").alias("incidents")))


def year_column_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose incident_year text is not the year of their readable event time."""
    rows = tables.crime_reports(spark, data_dir).select(
        F.col("id").alias("ID"), F.col("occurred_at").alias("Date"),
        F.col("incident_year").alias("Year"), parse_report_time("occurred_at").alias("t"))
    event_year = F.year("t")
    return (rows.where(F.col("t").isNotNull()
                       & ~F.col("Year").eqNullSafe(F.format_string("%04d", event_year)))
            .select("ID", "Date", "Year", event_year.alias("event_year")))


# ------------------------------------------------------- checking SQL (DuckDB)

# Report time parsing with the strict 12-hour form.
INCIDENT_TIME_PARSE_SQL = f"""
SELECT id AS ID, occurred_at AS Date, {sql_time('occurred_at')} AS event_time,
       CAST({sql_time('occurred_at')} AS DATE) AS event_day,
       strftime({sql_time('occurred_at')}, '%m/%d/%Y %I:%M:%S %p') AS event_text
FROM crime_reports
"""

# Rows with an event day in July 2019, both ends in full.
DAY_RANGE_FILTER_SQL = f"""
SELECT id AS ID, occurred_at AS Date, {sql_time('occurred_at')} AS event_time FROM crime_reports
WHERE CAST({sql_time('occurred_at')} AS DATE) BETWEEN DATE '2019-07-01' AND DATE '2019-07-31'
"""

# Rows between the two midnights, inclusive.
INSTANT_RANGE_FILTER_SQL = f"""
SELECT id AS ID, occurred_at AS Date, {sql_time('occurred_at')} AS event_time FROM crime_reports
WHERE {sql_time('occurred_at')} BETWEEN TIMESTAMP '2019-07-01 00:00:00' AND TIMESTAMP '2019-07-31 00:00:00'
"""
