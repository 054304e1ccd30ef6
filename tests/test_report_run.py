"""All reports from one stored prepared table. The rows are made up."""

import csv
import glob

from geoincidents.plans.prepare import PREPARED_TABLE, prepared_rows, run_prepare
from geoincidents.sources.incidents import PREPARED_SCHEMA, RAW_COLUMNS

SQUARE = [[{"x": x, "y": y} for x, y in ((0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0))]]


def _prepared(spark):
    names = [field.split()[0] for field in PREPARED_SCHEMA.split(", ")]
    rows = []
    for i in range(60):
        row = dict.fromkeys(names) | {"x": -101.23, "y": 38.85, "ID": i, "CaseNumber": f"HX{i}", "Date": f"0{i % 9 + 1}/15/2019 01:00:00 PM",
                                      "PrimaryType": "THEFT" if i % 3 else "ASSAULT", "Arrest": "false" if i % 3 else "true", "ZIPCode": f"0000{i % 2}"}
        rows.append(row | ({"Date": None, "Arrest": "TRUE"} if i >= 50 else {}) | ({"x": 0.0} if i < 10 else {}))
    return spark.createDataFrame([tuple(row[name] for name in names) for row in rows], PREPARED_SCHEMA)


def test_reports_scan_the_table_that_prepare_stored(spark, tmp_path):
    raw = dict.fromkeys(RAW_COLUMNS) | {"id": "7", "longitude": "0.5", "latitude": "0.5"}
    raw = spark.createDataFrame([tuple(raw.values())], ", ".join(f"{name} string" for name in raw))
    zones = spark.createDataFrame([("00000", SQUARE)], "ZCTA5CE10 string, geometry array<array<struct<x: double, y: double>>>")
    run_prepare(spark, raw, zones, str(tmp_path / f"{PREPARED_TABLE}.parquet"))
    rows = prepared_rows(spark, str(tmp_path))
    assert [(r.ID, r.ZIPCode) for r in rows.collect()] == [(7, "00000")]
    plan = rows.where("x > 0")._jdf.queryExecution().toString()
    assert "Join" not in plan and "GreaterThan(x,0.0)" in plan
