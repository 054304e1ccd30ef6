"""Reports over prepared incidents: counts by zone, category and time.

Every report reads the prepared rows (one per report row and containing
zone), so rows on shared borders and repeated rows are counted each time they
occur. Aggregations run as partial then final hash aggregates, so a hot zone or
category is combined in every task before anything is shuffled; windows run
only over the aggregated counts, never over raw rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoincidents.functions.text import is_clean_flag
from geoincidents.functions.timeparse import format_report_time, parse_report_time
from geoincidents.operators.filters import bbox, day_range, instant_range
from geoincidents.plans.prepare import prepared_rows
from geoincidents.plans.sql_common import sql_prepared, sql_time
from geoincidents.session import fresh_folder
from geoincidents.sources import tables
from geoincidents.sources.sinks import write_report_csv

# Sample parameters of the category and zone date-range reports.
CATEGORY_RANGE = ("03/15/2018", "03/15/2019")
# Sample parameters of the box and time-range report (start, end, x_min, y_min, x_max, y_max).
RANGE_REPORT = ("01/01/2019", "01/01/2020", -101.26, 38.82, -101.20, 38.87)


def with_event_time(prepared: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add ``event_time`` (wall-clock timestamp) parsed from the report time text."""
    return prepared.withColumn("event_time", parse_report_time(date_col))


def dated(prepared: DataFrame) -> DataFrame:
    """Prepared rows whose time reads, with ``event_time`` added."""
    return with_event_time(prepared).where(F.col("event_time").isNotNull())


def _persist_and_write_csv(df: DataFrame, out: str) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    write_report_csv(df, out)
    return df


# ---------------------------------------------------------------- zone totals

def zone_totals(prepared: DataFrame) -> DataFrame:
    """Prepared rows per zone code: ``ZIPCode, TotalCrimes``."""
    return prepared.groupBy("ZIPCode").agg(F.count("*").alias("TotalCrimes"))


def zone_totals_with_outline(prepared: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone totals with each zone's outline attached; zones without rows are absent.

    Counting happens before the join, so only one row per zone meets the layer.
    """
    totals = zone_totals(prepared)
    outlines = zones.select(F.col("ZCTA5CE10").alias("ZIPCode"), "geometry")
    return totals.join(outlines, "ZIPCode").select("ZIPCode", "geometry", "TotalCrimes")


def zone_crime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone totals with outlines, also exported as one shapefile set."""
    from geoincidents.sources.shapefile import write_shapefile

    zones = tables.zone_boundaries(spark, data_dir)
    result = zone_totals_with_outline(prepared_rows(spark, data_dir), zones)
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    write_shapefile(result, fresh_folder(spark, "zone-totals"), geometry="geometry", files=1)
    return result


def zone_totals_with_empty_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every zone of the layer, zero where no row falls."""
    zones = tables.zone_boundaries(spark, data_dir).select(F.col("ZCTA5CE10").alias("ZIPCode"))
    totals = zone_totals(prepared_rows(spark, data_dir))
    return (zones.join(totals, "ZIPCode", "left")
            .select("ZIPCode", F.coalesce("TotalCrimes", F.lit(0)).cast("bigint").alias("TotalCrimes")))


def zone_totals_in_date_range(spark: SparkSession, data_dir: str,
                              start: str = CATEGORY_RANGE[0], end: str = CATEGORY_RANGE[1]) -> DataFrame:
    """Zone totals of rows whose event day lies in the range, both ends in full."""
    rows = dated(prepared_rows(spark, data_dir)).where(day_range("event_time", start, end))
    return zone_totals(rows)


def zone_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows per zone and exact offense category."""
    return (prepared_rows(spark, data_dir).groupBy("ZIPCode", "PrimaryType")
            .agg(F.count("*").alias("incidents")))


def zone_crime_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per square kilometre of recorded land for every zone with land."""
    zones = (tables.zone_boundaries(spark, data_dir).where(F.col("ALAND10") > 0)
             .select(F.col("ZCTA5CE10").alias("ZIPCode"), "ALAND10"))
    totals = zone_totals(prepared_rows(spark, data_dir))
    land = F.col("ALAND10") / F.lit(1_000_000.0)
    incidents = F.coalesce("TotalCrimes", F.lit(0)).cast("bigint")
    return zones.join(totals, "ZIPCode", "left").select(
        "ZIPCode", incidents.alias("incidents"), land.alias("land_km2"),
        (incidents / land).alias("per_km2"))


# ------------------------------------------------------------- category counts

def category_counts(prepared: DataFrame, start, end) -> DataFrame:
    """Rows per exact ``PrimaryType`` whose event day lies in the range."""
    rows = dated(prepared).where(day_range("event_time", start, end))
    return rows.groupBy("PrimaryType").agg(F.count("*").alias("count"))


def crime_type_counts(spark: SparkSession, data_dir: str, start: str = CATEGORY_RANGE[0],
                      end: str = CATEGORY_RANGE[1], out: str | None = None) -> DataFrame:
    """Category counts over a day range, written as one CSV file with a header."""
    result = category_counts(prepared_rows(spark, data_dir), start, end)
    return _persist_and_write_csv(result, out or fresh_folder(spark, "crime-type-counts"))


def category_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event year (from the parsed time) and category."""
    return (dated(prepared_rows(spark, data_dir))
            .groupBy(F.year("event_time").alias("year"), "PrimaryType")
            .agg(F.count("*").alias("incidents")))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category, ISO weekday (1 Monday) and hour of day."""
    t = F.col("event_time")
    return (dated(prepared_rows(spark, data_dir))
            .groupBy("PrimaryType",
                     ((F.dayofweek(t) + 5) % 7 + 1).alias("weekday"),
                     F.hour(t).alias("hour"))
            .agg(F.count("*").alias("incidents")))


# ---------------------------------------------------------------- range report

def range_report_rows(prepared: DataFrame, start, end, x_min: float, y_min: float,
                      x_max: float, y_max: float, include_end_day: bool = False) -> DataFrame:
    """Rows in the box and time range: ``X, Y, CaseNumber, CrimeTimestamp``.

    The box is tested first: it is a plain comparison on stored doubles and
    is pushed to the scan of a stored prepared table.
    """
    rows = with_event_time(prepared.where(bbox("x", "y", x_min, y_min, x_max, y_max)))
    window = (day_range("event_time", start, end) if include_end_day
              else instant_range("event_time", start, end))
    return rows.where(window).select(
        F.col("x").alias("X"), F.col("y").alias("Y"), "CaseNumber",
        format_report_time("event_time").alias("CrimeTimestamp"))


def range_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Box and time range report with the end day kept only at midnight; one CSV file."""
    result = range_report_rows(prepared_rows(spark, data_dir), *RANGE_REPORT)
    return _persist_and_write_csv(result, out or fresh_folder(spark, "range-report"))


def range_report_include_end_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Box and time range report with the whole end day kept; one CSV file."""
    result = range_report_rows(prepared_rows(spark, data_dir), *RANGE_REPORT, include_end_day=True)
    return _persist_and_write_csv(result, out or fresh_folder(spark, "range-report-full-days"))


# --------------------------------------------------------------- time trends

def _zone_period_counts(prepared: DataFrame, period) -> DataFrame:
    return (dated(prepared).groupBy("ZIPCode", period.alias("period"))
            .agg(F.count("*").alias("incidents")))


def _with_previous(counts: DataFrame, previous_period) -> DataFrame:
    """Join each (zone, period) count to the same zone's count one period earlier."""
    prev = counts.select("ZIPCode", F.col("period").alias("prev_period"),
                         F.col("incidents").alias("prev_incidents"))
    joined = counts.withColumn("prev_period", previous_period).join(
        prev, ["ZIPCode", "prev_period"], "left")
    return joined.withColumn("prev_incidents", F.coalesce("prev_incidents", F.lit(0)).cast("bigint"))


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's yearly count beside the year before, with the percent change."""
    counts = _zone_period_counts(prepared_rows(spark, data_dir), F.year("event_time"))
    joined = _with_previous(counts, F.col("period") - 1)
    return joined.select(
        "ZIPCode", F.col("period").alias("year"), "incidents", "prev_incidents",
        F.when(F.col("prev_incidents") > 0,
               100.0 * (F.col("incidents") - F.col("prev_incidents")) / F.col("prev_incidents"))
        .alias("pct_change"))


def monthly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's monthly count beside the month just before, and the change."""
    month = F.trunc(F.to_date("event_time"), "month")
    counts = _zone_period_counts(prepared_rows(spark, data_dir), month)
    joined = _with_previous(counts, F.add_months("period", -1))
    return joined.select(
        "ZIPCode", F.date_format("period", "yyyy-MM").alias("month"), "incidents",
        "prev_incidents", (F.col("incidents") - F.col("prev_incidents")).alias("change"))


def rolling_28_day_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's daily count and its count over the 28 days ending that day."""
    daily = _zone_period_counts(prepared_rows(spark, data_dir), F.to_date("event_time"))
    w = (Window.partitionBy("ZIPCode").orderBy(F.unix_date("period"))
         .rangeBetween(-27, 0))
    return daily.select("ZIPCode", F.col("period").alias("day"), "incidents",
                        F.sum("incidents").over(w).cast("bigint").alias("incidents_28d"))


def zone_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by count within each event year; ties share a rank."""
    counts = _zone_period_counts(prepared_rows(spark, data_dir), F.year("event_time"))
    w = Window.partitionBy("period").orderBy(F.desc("incidents"))
    return counts.select(F.col("period").alias("year"), "ZIPCode", "incidents",
                         F.rank().over(w).alias("rank"))


def top_categories_per_zone(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most frequent categories per zone, ties kept."""
    counts = (prepared_rows(spark, data_dir).where(F.col("PrimaryType").isNotNull())
              .groupBy("ZIPCode", "PrimaryType").agg(F.count("*").alias("incidents")))
    w = Window.partitionBy("ZIPCode").orderBy(F.desc("incidents"))
    return (counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("ZIPCode", "PrimaryType", "incidents", "rank"))


# ------------------------------------------------------------------- shares

def _share(df: DataFrame, keys: list, flag: str, total: str, hits: str, share: str) -> DataFrame:
    return (df.where(is_clean_flag(flag)).groupBy(*keys)
            .agg(F.count("*").alias(total), F.count_if(F.col(flag) == "true").alias(hits))
            .withColumn(share, F.col(hits) / F.col(total)))


def arrest_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean-labelled rows with an arrest, per category."""
    return _share(prepared_rows(spark, data_dir), ["PrimaryType"], "Arrest",
                  "labelled", "arrests", "arrest_rate")


def arrest_rate_by_zone_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean-labelled, dated rows with an arrest, per zone and event year."""
    rows = dated(prepared_rows(spark, data_dir)).withColumn("year", F.year("event_time"))
    return _share(rows, ["ZIPCode", "year"], "Arrest", "labelled", "arrests", "arrest_rate")


def domestic_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of domestic incidents per kind of place."""
    return _share(prepared_rows(spark, data_dir), ["LocationDescription"], "Domestic",
                  "incidents", "domestic", "domestic_share")


# ------------------------------------------------------------------ sketches

def approx_distinct_blocks_per_zone(spark: SparkSession, data_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct blocks per zone."""
    return prepared_rows(spark, data_dir).groupBy("ZIPCode").agg(
        F.count("*").alias("incidents"),
        F.approx_count_distinct("Block", rsd).cast("bigint").alias("approx_blocks"))


# ------------------------------------------------------------------- export

def prepared_partitioned_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write prepared rows partitioned by event year and month; report rows per partition.

    Only the partitions present in the new data are replaced (dynamic
    partition overwrite), so a later run for a few months leaves the others.
    Rows without a readable time go to the null partition.
    """
    out = out or fresh_folder(spark, "prepared-by-month")
    t = parse_report_time("Date")
    rows = prepared_rows(spark, data_dir).withColumns(
        {"year": F.year(t), "month": F.month(t)})
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        (rows.repartition("year", "month").write.mode("overwrite").option("compression", "snappy")
         .partitionBy("year", "month").parquet(out))
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(out)
    return back.groupBy(F.col("year").cast("int").alias("year"),
                        F.col("month").cast("int").alias("month")).agg(F.count("*").alias("rows"))


# ---------------------------------------------------------------- SQL views

def query_views(spark: SparkSession, views: dict[str, DataFrame], sql: str,
                args: dict | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run SQL with bound parameters.

    Values are bound by name (``:start``), never spliced into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


# Category counts per zone over a day range, through the ``prepared`` view
# (prepared rows with their parsed ``event_time``).
PREPARED_VIEW_QUERY = """
SELECT ZIPCode, PrimaryType, count(*) AS incidents
FROM prepared
WHERE to_date(event_time) BETWEEN :start AND :end
GROUP BY ZIPCode, PrimaryType
"""


def prepared_view_sql(spark: SparkSession, data_dir: str, start: str = "2018-03-15",
                      end: str = "2019-03-15") -> DataFrame:
    """Run a parameterised SQL report over the prepared rows registered as a view."""
    import datetime as dt
    view = with_event_time(prepared_rows(spark, data_dir))
    return query_views(spark, {"prepared": view}, PREPARED_VIEW_QUERY,
                       {"start": dt.date.fromisoformat(start), "end": dt.date.fromisoformat(end)})


# ------------------------------------------------------------------ samples

SAMPLE_SEED = 12345
SAMPLE_SHARE = 0.01


def stratified_incident_sample(spark: SparkSession, data_dir: str, share: float = SAMPLE_SHARE,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded Bernoulli sample of prepared rows, the same share in every category.

    Each prepared row is kept when a seeded hash of its source position (file
    and row index) and zone falls under ``share``: independent per row,
    repeatable on a rerun, and unaffected by partitioning. Every category is
    sampled at the same rate, so the sample is stratified by construction
    without listing categories on the driver.
    """
    from geoincidents.plans.prepare import prepare

    raw = tables.crime_reports(spark, data_dir).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    rows = prepare(raw, tables.zone_boundaries(spark, data_dir), keep=["_file", "_row"])
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), "_file", "_row", "ZIPCode"), F.lit(scale))
    return rows.where(draw < F.lit(int(share * scale))).select("ID", "PrimaryType", "ZIPCode")


# ------------------------------------------------------- checking SQL (DuckDB)

# Zone totals without outlines, over the prepared rows.
ZONE_TOTALS_SQL = f"""
WITH {sql_prepared()}
SELECT ZIPCode, count(*) AS TotalCrimes FROM prepared GROUP BY ZIPCode
"""

# Category counts over the sample day range.
CRIME_TYPE_COUNTS_SQL = f"""
WITH {sql_prepared()}
SELECT PrimaryType, count(*) AS count FROM prepared
WHERE CAST({sql_time('Date')} AS DATE) BETWEEN DATE '2018-03-15' AND DATE '2019-03-15'
GROUP BY PrimaryType
"""

# Box and time-range report, end day kept only at midnight.
RANGE_REPORT_SQL = f"""
WITH {sql_prepared()}
SELECT x AS X, y AS Y, CaseNumber, strftime({sql_time('Date')}, '%m/%d/%Y %I:%M:%S %p') AS CrimeTimestamp
FROM prepared
WHERE {sql_time('Date')} BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2020-01-01 00:00:00'
  AND x BETWEEN -101.26 AND -101.20 AND y BETWEEN 38.82 AND 38.87
"""

# Counts per zone and category.
ZONE_CATEGORY_COUNTS_SQL = f"""
WITH {sql_prepared()}
SELECT ZIPCode, PrimaryType, count(*) AS incidents FROM prepared GROUP BY ZIPCode, PrimaryType
"""

# Top three categories per zone, ties kept.
TOP_CATEGORIES_PER_ZONE_SQL = f"""
WITH {sql_prepared()}, c AS (
  SELECT ZIPCode, PrimaryType, count(*) AS incidents FROM prepared
  WHERE PrimaryType IS NOT NULL GROUP BY ZIPCode, PrimaryType)
SELECT ZIPCode, PrimaryType, incidents, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY ZIPCode ORDER BY incidents DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""
