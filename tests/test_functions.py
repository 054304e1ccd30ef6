import datetime as dt

from pyspark.sql import functions as F

from geoincidents.functions.casts import lenient_double, lenient_int
from geoincidents.functions.text import tidy_category
from geoincidents.functions.timeparse import format_report_time, parse_report_time


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_int(spark):
    values = [" 12 ", "12.7", "-12.7", ".5", "1e3", "abc", "3000000000", "1176543.0", "", None, "+7", "-0.9"]
    assert _one_col(spark, values, lenient_int) == [12, 12, -12, 0, None, None, None, 1176543, None, None, 7, 0]


def test_lenient_double(spark):
    values = [" 1.5 ", "NaN", "Infinity", "-Infinity", "abc", "", None, "0", "1e3", "inf", "1d"]
    got = _one_col(spark, values, lenient_double)
    assert got[0] == 1.5 and got[1] != got[1] and got[2] == float("inf") and got[3] == float("-inf")
    assert got[4:] == [None, None, None, 0.0, 1000.0, None, None]


def test_parse_report_time(spark):
    values = ["12:00:00 AM", "03/10/2019 12:00:00 AM", "03/10/2019 12:00:00 PM", "03/10/2019 02:30:00 AM",
              "02/30/2024 01:00:00 AM", "03/10/2019 13:00:00 PM", "1/02/2024 01:00:00 AM",
              " 03/10/2019 02:30:00 AM", "2019-03-10 02:30:00", "not recorded", None, "03/10/2019 00:30:00 AM",
              "03/10/2019 02:30:00 AM\n", "03/10/2019 02:30:00 AM\r"]
    got = _one_col(spark, values, parse_report_time)
    assert got == [None, dt.datetime(2019, 3, 10, 0, 0), dt.datetime(2019, 3, 10, 12, 0),
                   dt.datetime(2019, 3, 10, 2, 30)] + [None] * 10


def test_time_round_trip(spark):
    values = ["03/10/2019 02:30:00 AM", "12/31/2020 11:59:59 PM", "01/01/2021 12:00:00 AM"]
    got = _one_col(spark, values, lambda c: format_report_time(parse_report_time(c)))
    assert got == values


def test_tidy_category(spark):
    got = _one_col(spark, [" theft ", "Theft\t\tfrom  car", "NON - CRIMINAL"], tidy_category)
    assert got == ["THEFT", "THEFT FROM CAR", "NON - CRIMINAL"]
