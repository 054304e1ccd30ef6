"""Point-in-polygon join of located rows against a zone layer.

Spark has no spatial join, and a bare containment condition plans as a nested
loop. This operator turns it into an equi-join on grid cells (filter and
refine, as in partition-based spatial merge joins):

* Every zone is cut into the square grid cells its bounding box covers. A cell
  that no edge of the zone touches is either wholly inside the zone (kept as a
  *full* cell that needs no test) or wholly outside (dropped).
* A boundary cell carries only the edges a horizontal ray from one of its
  points can meet: edges in the cell's row band on the ray's side. The side
  (left or right) with fewer edges is chosen per cell.
* Each point computes its one cell, so a (point, zone) pair meets at most once
  and nothing needs de-duplication. The join is an ordinary equi-join that
  Catalyst plans as a broadcast hash join when the cell index is measured to
  be small, or as a shuffled join with AQE skew splitting otherwise.

Containment is the even-odd rule over all rings, with ring edges and vertices
counting as inside, so holes, separate parts and any ring direction work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoincidents.functions.casts import is_finite
from geoincidents.functions.geometry import (
    EDGE_TYPE, on_any_edge, outline_edges, ray_crossings,
)

# Largest measured cell index that is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# Upper bound on the number of (zone, cell) rows before the grid is made coarser.
DEFAULT_MAX_CELLS = 4_000_000
# Grid cells per median zone extent.
DEFAULT_CELLS_PER_ZONE = 8

_KEY = "_zone"


@dataclass
class ZoneIndex:
    """Grid-cell index of a zone layer, ready to join points against."""

    cells: DataFrame
    cell_size: float
    bbox: tuple[float, float, float, float] | None
    broadcast: bool
    cell_rows: int
    edge_entries: int

    def release(self) -> None:
        self.cells.unpersist()


def layer_edges(zones: DataFrame, key: str = "ZCTA5CE10", geometry: str = "geometry") -> DataFrame:
    """One row per zone edge: ``_zone`` and the edge ``e``; null outlines give none."""
    return (zones.where(F.col(geometry).isNotNull())
            .select(F.col(key).alias(_KEY), F.explode(outline_edges(geometry)).alias("e")))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def least_cell_size(area: float, perimeter: float, most_cells: int) -> float:
    """Cell side at which boxes of this total area and half perimeter overlap ``most_cells`` cells, four per box aside.

    Boxes overlap at most ``area / s**2 + 2 * perimeter / s`` further cells of
    side ``s``; the side that makes this ``most_cells`` solves a quadratic.
    """
    return (perimeter + math.sqrt(perimeter ** 2 + area * most_cells)) / most_cells


def build_zone_index(zones: DataFrame, key: str = "ZCTA5CE10", geometry: str = "geometry",
                     cell_size: float | None = None, max_cells: int = DEFAULT_MAX_CELLS,
                     broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> ZoneIndex:
    """Build the cell index of a zone layer.

    The cell size defaults to about an eighth of the median zone extent, or to
    the size at which zones reach into at most ``max_cells`` cells besides
    their own. Two small
    aggregations over the layer fix the grid and measure the index; the index
    is broadcast only when its measured size is under ``broadcast_limit``.
    """
    edges = layer_edges(zones, key, geometry).select(
        _KEY, "e",
        F.least("e.ax", "e.bx").alias("minx"), F.greatest("e.ax", "e.bx").alias("maxx"),
        F.least("e.ay", "e.by").alias("miny"), F.greatest("e.ay", "e.by").alias("maxy"),
    )
    boxes = edges.groupBy(_KEY).agg(
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"),
    )
    w = F.col("maxx") - F.col("minx")
    h = F.col("maxy") - F.col("miny")
    stats = boxes.agg(
        F.percentile_approx(F.greatest(w, h), 0.5).alias("median"),
        F.min("minx"), F.min("miny"), F.max("maxx"), F.max("maxy"),
        F.sum(w * h).alias("area"), F.sum(w + h).alias("perimeter"), F.count("*").alias("zones"),
    ).first()
    bbox = None if stats[1] is None else (stats[1], stats[2], stats[3], stats[4])
    if cell_size is None:
        median = stats[0] or 0.0
        cell_size = median / DEFAULT_CELLS_PER_ZONE if median > 0 else 1e-3
        cell_size = max(cell_size, least_cell_size(stats[5] or 0.0, stats[6] or 0.0, max(max_cells, stats[7] or 0)))
    s = float(cell_size)
    cells = _cell_index(edges, s).persist(StorageLevel.MEMORY_AND_DISK)
    measured = cells.agg(F.count("*"), F.sum(F.size("edges"))).first()
    rows, entries = int(measured[0] or 0), int(measured[1] or 0)
    est_bytes = rows * 64 + entries * 48
    return ZoneIndex(cells=cells, cell_size=s, bbox=bbox, broadcast=est_bytes <= broadcast_limit,
                     cell_rows=rows, edge_entries=entries)


def _cell_index(edges: DataFrame, s: float) -> DataFrame:
    """(zone, cell) rows: full cells, and boundary cells with their ray edges.

    * Boundary cells are the cells each edge's box overlaps.
    * A boundary cell lists the edges of its row band on the ray's side,
      except edges that span the whole band and lie wholly on that side: a
      ray from any point of the cell crosses those, so only their count's
      parity is kept.
    * Full cells are found per zone and row from the sorted crossings of the
      row's centre line: cells whose centre lies between the 1st and 2nd,
      3rd and 4th ... crossing are inside, unless they are boundary cells.
    """
    e = edges.select(
        _KEY, "e", "minx", "maxx", "miny", "maxy",
        _cell(F.col("minx"), s).alias("ex0"), _cell(F.col("maxx"), s).alias("ex1"),
        _cell(F.col("miny"), s).alias("ey0"), _cell(F.col("maxy"), s).alias("ey1"),
    )
    band = e.withColumn("cy", F.explode(F.sequence("ey0", "ey1")))
    boundary = (band.select(_KEY, "cy", F.explode(F.sequence("ex0", "ex1")).alias("cx"))
                .distinct())

    spans = (F.col("ey0") < F.col("cy")) & (F.col("cy") < F.col("ey1"))
    right_always = spans & (F.col("ex0") > F.col("cx"))
    left_always = spans & (F.col("ex1") < F.col("cx"))
    border = boundary.join(band.drop("minx", "maxx", "miny", "maxy"), [_KEY, "cy"]).groupBy(
        _KEY, "cx", "cy").agg(
        F.count_if(right_always).alias("right_const"),
        F.collect_list(F.when((F.col("ex1") >= F.col("cx")) & ~right_always, F.col("e"))).alias("right"),
        F.count_if(left_always).alias("left_const"),
        F.collect_list(F.when((F.col("ex0") <= F.col("cx")) & ~left_always, F.col("e"))).alias("left"),
    )
    use_left = F.size("left") < F.size("right")
    border = border.select(
        _KEY, "cx", "cy", F.lit(False).alias("full"), use_left.alias("leftward"),
        F.when(use_left, F.col("left_const") % 2 == 1)
         .otherwise(F.col("right_const") % 2 == 1).alias("odd"),
        F.when(use_left, F.col("left")).otherwise(F.col("right")).alias("edges"),
    )

    centre = (F.col("cy").cast("double") + 0.5) * F.lit(s)
    ax, ay, bx, by = (F.col("e")[k] for k in ("ax", "ay", "bx", "by"))
    crossing = ax + (centre - ay) * (bx - ax) / (by - ay)
    xs = (band.where((ay > centre) != (by > centre))
          .groupBy(_KEY, "cy").agg(F.array_sort(F.collect_list(crossing)).alias("xs")))
    spans_inside = xs.where(F.size("xs") >= 2).select(
        _KEY, "cy",
        F.explode(F.transform(F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
                              lambda i: F.struct(F.col("xs")[2 * i].alias("a"),
                                                 F.col("xs")[2 * i + 1].alias("b")))).alias("iv"),
    )
    first = F.ceil(F.col("iv.a") / F.lit(s) - 0.5).cast("long")
    last = F.floor(F.col("iv.b") / F.lit(s) - 0.5).cast("long")
    inside = spans_inside.where(first <= last).select(
        _KEY, "cy", F.explode(F.sequence(first, last)).alias("cx"))
    full = inside.join(boundary, [_KEY, "cx", "cy"], "left_anti").select(
        _KEY, "cx", "cy", F.lit(True).alias("full"), F.lit(False).alias("leftward"),
        F.lit(False).alias("odd"), F.array().cast(f"array<{EDGE_TYPE}>").alias("edges"))
    return border.unionByName(full)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the scan yields fewer partitions.

    Small inputs stored as one row group arrive in one partition; the per-row
    geometry tests would then run in one task. Large inputs already have more
    partitions than slots and are left alone, so they pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def join_points(points: DataFrame, index: ZoneIndex, x: str = "x", y: str = "y",
                zone_col: str = "ZIPCode") -> DataFrame:
    """Inner join of points to every zone containing them (boundary included).

    Rows with a null, NaN or infinite coordinate, or outside the layer's
    bounding box, match nothing. The result keeps all point columns and adds
    ``zone_col``.
    """
    s = index.cell_size
    px, py = F.col(x), F.col(y)
    if index.bbox is None:
        return points.limit(0).withColumn(zone_col, F.lit(None).cast("string"))
    minx, miny, maxx, maxy = index.bbox
    located = spread(points.where(
        is_finite(px) & is_finite(py)
        & px.between(minx, maxx) & py.between(miny, maxy)
    )).withColumns({"_cx": _cell(px, s), "_cy": _cell(py, s)})
    cells = index.cells.withColumnsRenamed({"cx": "_cx", "cy": "_cy"})
    if index.broadcast:
        cells = F.broadcast(cells)
    crossings = ray_crossings(F.col("edges"), px, py, F.col("leftward"))
    hit = F.col("full") | on_any_edge(F.col("edges"), px, py) | (
        (crossings % 2 == 1) != F.col("odd"))
    joined = located.join(cells, ["_cx", "_cy"]).where(hit)
    return joined.select(*[F.col(c) for c in points.columns], F.col(_KEY).alias(zone_col))


def points_in_zones(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y",
                    zone_col: str = "ZIPCode", key: str = "ZCTA5CE10",
                    geometry: str = "geometry", **index_options) -> DataFrame:
    """Build the zone index and join the points against it in one call."""
    index = build_zone_index(zones, key, geometry, **index_options)
    return join_points(points, index, x, y, zone_col)
