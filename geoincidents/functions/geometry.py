"""Planar geometry on the nested outline type, as Column expressions.

A zone outline is ``array<array<struct<x:double,y:double>>>``: a flat list of
closed rings (first vertex repeated last). Edges are
``struct<ax, ay, bx, by>``. The tests here use no division, so a point on an
edge or vertex is found exactly when the stored doubles put it there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_TYPE = "struct<ax:double,ay:double,bx:double,by:double>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex repeated last, if it is not already."""
    n = F.size(ring)
    return F.when((n > 1) & (ring[0] != ring[n - 1]), F.concat(ring, F.array(ring[0]))).otherwise(ring)


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring, as an array of edges."""
    r = closed_ring(ring)
    n = F.size(r)
    edges = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.struct(r[i]["x"].alias("ax"), r[i]["y"].alias("ay"),
                           r[i + 1]["x"].alias("bx"), r[i + 1]["y"].alias("by")),
    )
    return F.when(n >= 2, edges).otherwise(F.array().cast(f"array<{EDGE_TYPE}>"))


def outline_edges(geometry: str | Column) -> Column:
    """All edges of all rings of an outline (holes and parts included)."""
    g = _col(geometry)
    return F.flatten(F.transform(g, ring_edges))


def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])


def on_any_edge(edges: Column, x: Column, y: Column) -> Column:
    """True when the point lies on one of the edges (vertices included)."""
    return F.exists(
        edges,
        lambda e: (_cross(e, x, y) == 0)
        & (x >= F.least(e["ax"], e["bx"])) & (x <= F.greatest(e["ax"], e["bx"]))
        & (y >= F.least(e["ay"], e["by"])) & (y <= F.greatest(e["ay"], e["by"])),
    )


def ray_crossings(edges: Column, x: Column, y: Column, leftward: Column | bool = False) -> Column:
    """Number of edges a horizontal ray from the point crosses.

    The ray runs rightward, or leftward where ``leftward`` holds. An edge
    counts when it straddles the ray's height by the half-open rule and its
    crossing lies on the ray's side, decided by the sign of a cross product.
    """
    left = leftward if isinstance(leftward, Column) else F.lit(bool(leftward))

    def crosses(e: Column) -> Column:
        cross = _cross(e, x, y)
        upward = e["by"] > e["ay"]
        side = F.when(left, (cross < 0) == upward).otherwise((cross > 0) == upward)
        return ((e["ay"] > y) != (e["by"] > y)) & side

    return F.size(F.filter(edges, crosses))


def ring_inner_point(ring: Column) -> Column:
    """A point inside a ring and on none of its edges, as ``struct<x, y>``; null for a flat ring.

    It lies halfway between the first two edges that meet a horizontal line
    below the ring's second lowest vertex height.
    """
    heights = F.array_sort(F.array_distinct(F.transform(ring, lambda p: p["y"])))
    height = (F.get(heights, F.lit(0)) + F.get(heights, F.lit(1))) / 2

    def at(y: Column) -> Column:
        met = F.filter(ring_edges(ring), lambda e: (e["ay"] > y) != (e["by"] > y))
        xs = F.transform(met, lambda e: e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"]))
        first = F.slice(F.array_sort(xs), 1, 2)
        return F.struct((F.aggregate(first, F.lit(0.0), lambda total, x: total + x) / 2).alias("x"), y.alias("y"))

    # As a lambda's variable the height is worked out once, not for every edge.
    return F.when(F.size(heights) > 1, F.get(F.transform(F.array(height), at), F.lit(0)))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a ring, positive when anticlockwise."""
    edges = ring_edges(ring)
    twice = F.aggregate(edges, F.lit(0.0),
                        lambda acc, e: acc + (e["ax"] * e["by"] - e["bx"] * e["ay"]))
    return twice / 2.0


def ring_length(ring: Column) -> Column:
    """Summed length of a ring's edges."""
    edges = ring_edges(ring)
    return F.aggregate(edges, F.lit(0.0),
                       lambda acc, e: acc + F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"]))


def point_segment_distance(e: Column, x: Column, y: Column) -> Column:
    """Planar distance from a point to a closed segment."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), ((x - e["ax"]) * dx + (y - e["ay"]) * dy) / len2))).otherwise(F.lit(0.0))
    return F.hypot(x - (e["ax"] + t * dx), y - (e["ay"] + t * dy))
