"""Prepare: clean the raw extract and tag every located row with its zones.

The prepared table has the 21 typed report columns plus ``ZIPCode``; it is
the input of every zone, category and classifier report. One row is written
per pair of a report row and a zone containing its point, so repeated rows and
rows on shared borders appear several times, as the reports expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoincidents.operators.spatial_join import ZoneIndex, build_zone_index, join_points
from geoincidents.session import fresh_folder
from geoincidents.sources import tables
from geoincidents.sources.incidents import PREPARED_COLUMNS, type_incidents
from geoincidents.sources.sinks import read_prepared, write_prepared

PREPARED_TABLE = "prepared_incidents"


def prepare(raw: DataFrame, zones: DataFrame | ZoneIndex, keep: list[str] | None = None) -> DataFrame:
    """Typed report rows joined to each zone containing their point (22 columns).

    ``raw`` holds the 21 raw text columns; ``keep`` names raw columns to carry
    after the prepared ones.
    """
    index = zones if isinstance(zones, ZoneIndex) else build_zone_index(zones)
    typed = type_incidents(raw, keep)
    joined = join_points(typed, index, "x", "y", "ZIPCode")
    return joined.select(*PREPARED_COLUMNS, *(keep or []))


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of the extract and layer stored in ``data_dir``.

    If the folder has them as ``prepared_incidents.parquet``, written by
    ``run_prepare``, reports scan that table; otherwise zones are matched anew.
    """
    if tables.has_table(spark, data_dir, PREPARED_TABLE):
        return read_prepared(spark, f"{data_dir.rstrip('/')}/{PREPARED_TABLE}.parquet")
    return prepare(tables.crime_reports(spark, data_dir), tables.zone_boundaries(spark, data_dir))


def run_prepare(spark: SparkSession, raw: DataFrame, zones: DataFrame, out_path: str) -> DataFrame:
    """Prepare, write Snappy Parquet to ``out_path`` (replacing it), read it back."""
    write_prepared(prepare(raw, zones), out_path)
    return read_prepared(spark, out_path)


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the stored extract into a fresh folder of the shared checkpoint area."""
    out = fresh_folder(spark, "prepared")
    return run_prepare(spark, tables.crime_reports(spark, data_dir),
                       tables.zone_boundaries(spark, data_dir), out)
