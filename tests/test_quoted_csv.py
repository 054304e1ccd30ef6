"""CSV files with line breaks in quoted fields, divided for reading at many places. All rows are made up."""

import csv
import random

import pytest

from geoincidents.sources.incidents import read_incident_csv
from geoincidents.sources.quoted_csv import read_quoted_csv, read_records


@pytest.fixture
def small_ranges(spark):
    """Read files in ranges of few bytes."""
    keys = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _rows(n):
    draw = random.Random(8)
    parts = ["\n", "\r\n", "\r", '"', ",", " ", "é", "word", "\n\n", '",\n"', "x" * 150]
    return [[str(i), "".join(draw.choices(parts, k=draw.randrange(9))) if i % 3 else None, " b "] for i in range(n)]


def _line(row):
    return ",".join("" if value is None else '"' + value.replace('"', '""') + '"' for value in row)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_no_record_is_lost_or_split(spark, tmp_path, small_ranges, end):
    rows = _rows(200)
    for part in (0, 1):
        lines = ["id,description,block"] + [_line(row) for row in rows[part::2]]
        lines[50:50] = ['"short"', '"a\nb","c","d","one, too many"', ""]
        (tmp_path / f"part{part}.csv").write_bytes((end.join(lines) + end * part).encode())
    got = read_quoted_csv(spark, str(tmp_path))
    assert got.columns == ["id", "description", "block"]
    assert sorted(map(list, got.collect()), key=str) == sorted(rows, key=str)
    assert read_records(spark, str(tmp_path)).rdd.getNumPartitions() > 20


def test_a_field_longer_than_many_ranges(spark, tmp_path, small_ranges):
    long = "line\n" * 400
    (tmp_path / "a.csv").write_text(f'id,description\n1,"{long}"\n2,"b"\n3,"never closed\n')
    assert sorted(map(tuple, read_quoted_csv(spark, str(tmp_path)).collect())) == [("1", long), ("2", "b")]


def test_incident_extracts_keep_line_breaks(spark, tmp_path):
    path = tmp_path / "extract.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([["ID", "Description", "Case Number"], ["1", "a\nb", "x"], ["2", "a\rb", ""]])
    assert sorted(map(tuple, read_incident_csv(spark, str(path)).collect())) == [("1", "a\nb", "x"), ("2", "a\rb", None)]


def test_a_header_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,description\n")
    assert read_quoted_csv(spark, str(tmp_path)).collect() == []


def test_filters_do_not_parse_a_record_again(spark, tmp_path):
    (tmp_path / "some.csv").write_text('id,block\n"1","a"\n"2","b"\n"3"\n')
    rows = read_quoted_csv(spark, str(tmp_path)).where("id > '1' AND block IS NOT NULL AND length(block) = 1")
    assert [tuple(row) for row in rows.collect()] == [("2", "b")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
