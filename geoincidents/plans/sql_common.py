"""Shared DuckDB SQL fragments for the jobs' checking SQL.

Each job's checking SQL states what it returns over the stored tables
(registered as views under their table names); the tests run it in DuckDB to
check the Spark jobs against an independent engine.
"""

# Longitude or latitude text read as a double: plain number, NaN or Infinity, else NULL.
def sql_double(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|NaN|Infinity)\\s*') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


# Report time text read strictly as MM/dd/yyyy hh:mm:ss AM, else NULL.
def sql_time(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AP]M') "
            f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END)")


# Integer text with optional spaces, sign and one decimal point, truncated toward zero.
def sql_int(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') "
            f"AND TRY_CAST(regexp_extract({col}, '^\\s*([+-]?)', 1) || coalesce(nullif(regexp_extract({col}, '^\\s*[+-]?(\\d*)', 1), ''), '0') AS HUGEINT) "
            f"BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(TRY_CAST(regexp_extract({col}, '^\\s*([+-]?)', 1) || coalesce(nullif(regexp_extract({col}, '^\\s*[+-]?(\\d*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END)")


def sql_finite(col: str) -> str:
    return f"({col} IS NOT NULL AND isfinite({col}))"


# Every (report row, zone) pair whose point lies in or on the zone, by brute force over edges.
def sql_point_zone_pairs(points: str) -> str:
    """Pairs of ``points`` rows (with rid, x, y) and containing zones: rid, zone."""
    return f"""
    edges AS (
      SELECT z.ZCTA5CE10 AS zone, r.ring[i].x AS ax, r.ring[i].y AS ay,
             r.ring[i + 1].x AS qx, r.ring[i + 1].y AS qy
      FROM zone_boundaries z, unnest(z.geometry) AS r(ring), unnest(range(1, len(r.ring))) AS t(i)
      WHERE z.geometry IS NOT NULL),
    boxes AS (SELECT zone, min(least(ax, qx)) x0, max(greatest(ax, qx)) x1,
                     min(least(ay, qy)) y0, max(greatest(ay, qy)) y1 FROM edges GROUP BY zone),
    cand AS (SELECT p.rid, p.x, p.y, b.zone FROM {points} p JOIN boxes b
             ON p.x BETWEEN b.x0 AND b.x1 AND p.y BETWEEN b.y0 AND b.y1),
    tests AS (
      SELECT c.rid, c.zone,
        bool_or((qx - ax) * (c.y - ay) - (qy - ay) * (c.x - ax) = 0
                AND c.x BETWEEN least(ax, qx) AND greatest(ax, qx)
                AND c.y BETWEEN least(ay, qy) AND greatest(ay, qy)) AS on_edge,
        sum(CASE WHEN (ay > c.y) <> (qy > c.y)
                  AND (((qx - ax) * (c.y - ay) - (qy - ay) * (c.x - ax)) > 0) = (qy > ay)
                 THEN 1 ELSE 0 END) AS crossings
      FROM cand c JOIN edges e ON e.zone = c.zone
      GROUP BY c.rid, c.zone),
    pairs AS (SELECT rid, zone FROM tests WHERE on_edge OR crossings % 2 = 1)
    """


def sql_prepared() -> str:
    """CTE ``prepared``: typed report rows paired with each containing zone (22 columns)."""
    return f"""
    typed AS (
      SELECT row_number() OVER () AS rid,
        {sql_double('longitude')} AS x, {sql_double('latitude')} AS y, {sql_int('id')} AS ID,
        case_number AS CaseNumber, occurred_at AS Date, block AS Block, iucr AS IUCR,
        primary_type AS PrimaryType, description AS Description,
        location_description AS LocationDescription, arrest AS Arrest, domestic AS Domestic,
        beat AS Beat, district AS District, ward AS Ward, {sql_int('community_area')} AS CommunityArea,
        fbi_code AS FBICode, {sql_int('x_coordinate')} AS XCoordinate, y_coordinate AS YCoordinate,
        incident_year AS Year, updated_on AS UpdatedOn
      FROM crime_reports),
    points AS (SELECT * FROM typed WHERE {sql_finite('x')} AND {sql_finite('y')}),
    {sql_point_zone_pairs('points')},
    prepared AS (
      SELECT p.* EXCLUDE (rid), pairs.zone AS ZIPCode FROM pairs JOIN points p USING (rid))
    """
