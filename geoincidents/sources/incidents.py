"""Incident extracts: raw CSV scan, column naming and the typed projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.functions.casts import lenient_double, lenient_int
from geoincidents.sources.quoted_csv import read_quoted_csv

# The 21 raw extract columns, in table order.
RAW_COLUMNS = [
    "id", "case_number", "occurred_at", "block", "iucr", "primary_type",
    "description", "location_description", "arrest", "domestic", "beat",
    "district", "ward", "community_area", "fbi_code", "x_coordinate",
    "y_coordinate", "incident_year", "updated_on", "longitude", "latitude",
]

# Raw name -> prepared name, for the 19 columns that keep their position.
PREPARED_NAMES = {
    "id": "ID", "case_number": "CaseNumber", "occurred_at": "Date", "block": "Block",
    "iucr": "IUCR", "primary_type": "PrimaryType", "description": "Description",
    "location_description": "LocationDescription", "arrest": "Arrest",
    "domestic": "Domestic", "beat": "Beat", "district": "District", "ward": "Ward",
    "community_area": "CommunityArea", "fbi_code": "FBICode",
    "x_coordinate": "XCoordinate", "y_coordinate": "YCoordinate",
    "incident_year": "Year", "updated_on": "UpdatedOn",
}

# Header spellings of the public city extract that differ from the snake-case names.
HEADER_ALIASES = {"date": "occurred_at", "year": "incident_year", "x": "longitude", "y": "latitude"}

INT_COLUMNS = ("ID", "CommunityArea", "XCoordinate")

TYPED_COLUMNS = ["x", "y"] + [PREPARED_NAMES[c] for c in RAW_COLUMNS if c in PREPARED_NAMES]
PREPARED_COLUMNS = TYPED_COLUMNS + ["ZIPCode"]

TYPED_SCHEMA = ", ".join(
    f"{c} {'double' if c in ('x', 'y') else 'int' if c in INT_COLUMNS else 'string'}"
    for c in TYPED_COLUMNS
)
PREPARED_SCHEMA = TYPED_SCHEMA + ", ZIPCode string"


def raw_name(header: str) -> str:
    """Map a header as delivered ('Case Number', 'ID', 'Updated On') to its raw name."""
    name = header.lstrip("\ufeff").strip().lower().replace(" ", "_")
    return HEADER_ALIASES.get(name, name)


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw extract: header row, comma separated, every column as text.

    Rows whose field count does not match the header are dropped. Quoted
    fields may hold line breaks, and large files are still read by many tasks.
    A field with nothing in it is null, and a quoted empty one is an empty
    text. Compressed files are decoded by their extension.
    """
    return normalize_raw_names(read_quoted_csv(spark, path))


def normalize_raw_names(df: DataFrame) -> DataFrame:
    """Rename delivered headers to the 21 raw names; unknown columns pass through."""
    return df.withColumnsRenamed({c: raw_name(c) for c in df.columns if raw_name(c) != c})


def typed_columns(prefix: str = "") -> list[Column]:
    """The 21 typed columns from raw text columns, in prepared order."""
    cols = [lenient_double(F.col(prefix + "longitude")).alias("x"),
            lenient_double(F.col(prefix + "latitude")).alias("y")]
    for raw in RAW_COLUMNS:
        name = PREPARED_NAMES.get(raw)
        if name is None:
            continue
        src = F.col(prefix + raw)
        cols.append((lenient_int(src) if name in INT_COLUMNS else src).alias(name))
    return cols


def type_incidents(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename and type the raw columns; keep rows with both coordinates readable.

    ``keep`` names extra raw columns to carry along after the 21 typed ones.
    """
    extra = [F.col(c) for c in (keep or [])]
    return (raw.select(*typed_columns(), *extra)
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
