"""Long fields, half-written versions, large layers and texts that do not fit."""

import os

import pytest
from pyspark.sql import functions as F

from geoincidents.operators.spatial_join import least_cell_size
from geoincidents.sources.feed import classify_lines
from geoincidents.sources.incidents import RAW_COLUMNS, read_incident_csv
from geoincidents.sources.shapefile import DbfField, ShapefileError, _dbf_value
from geoincidents.sources.versioned import publish, read_current


def test_quoted_feed_field_may_be_very_long(spark):
    # A made-up record with one field of 100,000 characters and doubled quotes.
    long = 'a""b,' * 20_000
    line = ",".join([f'"{long}"'] + ["x"] * (len(RAW_COLUMNS) - 1))
    lines = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no int, line string")
    row = classify_lines(lines).select("kind", F.col("fields")[0].alias("field")).first()
    assert row.kind == "record" and row.field == long.replace('""', '"')


def test_publish_after_a_half_written_version(spark, tmp_path):
    root = str(tmp_path / "table")
    publish(spark.range(1), root)
    os.makedirs(f"{root}/v00000002")
    publish(spark.range(3), root)
    assert read_current(spark, root).count() == 3


def test_cell_size_for_a_layer_of_any_size():
    for boxes in (10, 600_000, 10 ** 9):
        area, perimeter, most = boxes * 0.01, boxes * 0.2, max(2_000_000, boxes)
        size = least_cell_size(area, perimeter, most)
        assert area / size ** 2 + 2 * perimeter / size <= most * 1.0001


def test_text_that_does_not_fit_is_an_error():
    with pytest.raises(ShapefileError, match="NOTE"):
        _dbf_value(DbfField("NOTE", "C", 254), "é" * 150)


def test_csv_extract_with_doubled_quotes(spark, tmp_path):
    # Made-up rows: a good one, one with doubled quotes and a comma, a short and a long one.
    path = tmp_path / "extract.csv"
    path.write_text('id,description,block\n1,plain,A\n2,"SAID ""HI"", OK",B\n3,short\n4,a,b,c\n')
    rows = read_incident_csv(spark, str(path))
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [("1", "plain", "A"), ("2", 'SAID "HI", OK', "B")]
    assert rows.select("id").count() == 2
