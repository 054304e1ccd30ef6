"""Touching zones.

Two zones touch when their closed areas (inside by the even-odd rule, plus
ring edges) share a point. That happens exactly when an edge of one meets an
edge of the other (crossing, touching or overlapping), or when one zone lies
wholly inside the other, which a vertex of every ring tests. Edges meet only
inside a common grid cell, so edge pairs are formed per cell of a grid sized
to the layer's edges, never across the whole layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoincidents.operators.spatial_join import build_zone_index, join_points, layer_edges, least_cell_size

MAX_EDGE_CELLS = 2_000_000


def _orient(p: Column, q: Column, rx: Column, ry: Column, px: Column, py: Column) -> Column:
    return F.signum((p - px) * (ry - py) - (q - py) * (rx - px))


def segments_meet(a: Column, b: Column) -> Column:
    """True when two closed segments share at least one point."""
    o1 = _orient(a["bx"], a["by"], b["ax"], b["ay"], a["ax"], a["ay"])
    o2 = _orient(a["bx"], a["by"], b["bx"], b["by"], a["ax"], a["ay"])
    o3 = _orient(b["bx"], b["by"], a["ax"], a["ay"], b["ax"], b["ay"])
    o4 = _orient(b["bx"], b["by"], a["bx"], a["by"], b["ax"], b["ay"])
    boxes = ((F.least(a["ax"], a["bx"]) <= F.greatest(b["ax"], b["bx"]))
             & (F.least(b["ax"], b["bx"]) <= F.greatest(a["ax"], a["bx"]))
             & (F.least(a["ay"], a["by"]) <= F.greatest(b["ay"], b["by"]))
             & (F.least(b["ay"], b["by"]) <= F.greatest(a["ay"], a["by"])))
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    return F.when(collinear, boxes).otherwise(boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0))


def zone_links(zones: DataFrame, key: str = "ZCTA5CE10", geometry: str = "geometry") -> DataFrame:
    """Unordered pairs of distinct touching zones: ``zone_a < zone_b``."""
    located = zones.where(F.col(geometry).isNotNull())
    edges = layer_edges(located, key, geometry).select(
        "_zone", "e", F.least("e.ax", "e.bx").alias("minx"), F.greatest("e.ax", "e.bx").alias("maxx"),
        F.least("e.ay", "e.by").alias("miny"), F.greatest("e.ay", "e.by").alias("maxy"))
    w = F.col("maxx") - F.col("minx")
    h = F.col("maxy") - F.col("miny")
    st = edges.agg(F.percentile_approx(F.greatest(w, h), 0.5), F.sum(w * h), F.sum(w + h),
                   F.count("*")).first()
    s = max(4.0 * (st[0] or 0.0), 1e-9, least_cell_size(st[1] or 0.0, st[2] or 0.0, max(MAX_EDGE_CELLS, st[3] or 0)))

    def cell(v):
        return F.floor(v / F.lit(s)).cast("long")

    in_cells = edges.select(
        "_zone", "e",
        F.explode(F.sequence(cell(F.col("minx")), cell(F.col("maxx")))).alias("cx"),
        F.sequence(cell(F.col("miny")), cell(F.col("maxy"))).alias("cys"),
    ).select("_zone", "e", "cx", F.explode("cys").alias("cy"))
    left = in_cells.select(F.col("_zone").alias("zone_a"), F.col("e").alias("ea"), "cx", "cy")
    right = in_cells.select(F.col("_zone").alias("zone_b"), F.col("e").alias("eb"), "cx", "cy")
    touching = (left.join(right, ["cx", "cy"])
                .where((F.col("zone_a") < F.col("zone_b")) & segments_meet(F.col("ea"), F.col("eb")))
                .select("zone_a", "zone_b"))

    # One vertex of every ring, tested for containment in the other zones.
    vertices = located.select(F.col(key).alias("_owner"), F.explode(geometry).alias("ring")) \
        .where(F.size("ring") > 0).select("_owner", F.col("ring")[0]["x"].alias("x"),
                                          F.col("ring")[0]["y"].alias("y"))
    inside = join_points(vertices, build_zone_index(located, key, geometry), "x", "y", "_in")
    nested = (inside.where(F.col("_owner") != F.col("_in"))
              .select(F.least("_owner", "_in").alias("zone_a"), F.greatest("_owner", "_in").alias("zone_b")))
    return touching.unionByName(nested).distinct()
