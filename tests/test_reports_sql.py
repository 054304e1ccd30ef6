"""Reports compared with their checking SQL run by DuckDB on the same tables."""

import math

import pytest

from geoincidents.plans import incidents, reports

from conftest import duck

CASES = [
    (reports.crime_type_counts, reports.CRIME_TYPE_COUNTS_SQL),
    (reports.range_report, reports.RANGE_REPORT_SQL),
    (reports.zone_category_counts, reports.ZONE_CATEGORY_COUNTS_SQL),
    (reports.top_categories_per_zone, reports.TOP_CATEGORIES_PER_ZONE_SQL),
    (incidents.incident_time_parse, incidents.INCIDENT_TIME_PARSE_SQL),
    (incidents.day_range_filter, incidents.DAY_RANGE_FILTER_SQL),
    (incidents.instant_range_filter, incidents.INSTANT_RANGE_FILTER_SQL),
]


def _norm(rows):
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
                  key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_checking_sql(spark, odd_dir, job, sql):
    got = _norm(job(spark, odd_dir).collect())
    want = _norm(duck(odd_dir).execute(sql).fetchall())
    assert got == want


def test_zone_totals_sum_to_prepared_rows(spark, small_dir):
    totals = reports.zone_totals_with_empty_zones(spark, small_dir)
    from geoincidents.plans.prepare import prepared_rows
    assert totals.count() == 283
    assert totals.agg({"TotalCrimes": "sum"}).first()[0] == prepared_rows(spark, small_dir).count()
