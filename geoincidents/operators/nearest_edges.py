"""Nearest zone of a point, by planar distance to the zones' ring edges.

Edges are indexed on a ladder of grids whose cell side doubles per level.
At each level a point looks at its own cell and the eight around it; a best
distance no larger than that level's cell side is final, because every edge
that close lies in those nine cells. Points still open move to the next,
coarser level; once the cell side reaches a point's distance to its nearest
edge, that edge is among the nine cells, so every point is resolved exactly.
Only open points are carried between levels, and each level's open set is
checkpointed to cut the lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoincidents.functions.casts import is_finite
from geoincidents.functions.geometry import point_segment_distance
from geoincidents.operators.spatial_join import layer_edges
from geoincidents.session import checkpoint_root

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
POINTS = 1_000
"""Points that a task compares with the edges around them; far ones meet most edges of the layer."""


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("long")


def nearest_zone(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y",
                 key: str = "ZCTA5CE10", geometry: str = "geometry",
                 base_cell: float | None = None) -> DataFrame:
    """Add ``ZIPCode`` (nearest zone, ties to the smallest code) and ``distance``.

    Points without finite coordinates have no nearest zone and are left out.
    """
    edges = layer_edges(zones, key, geometry).select(
        F.col("_zone"), "e",
        F.least("e.ax", "e.bx").alias("minx"), F.greatest("e.ax", "e.bx").alias("maxx"),
        F.least("e.ay", "e.by").alias("miny"), F.greatest("e.ay", "e.by").alias("maxy"))
    ext = edges.agg(F.min("minx"), F.min("miny"), F.max("maxx"), F.max("maxy"),
                    F.percentile_approx(F.greatest(F.col("maxx") - F.col("minx"),
                                                   F.col("maxy") - F.col("miny")), 0.5)).first()
    if ext[0] is None:
        return points.withColumns({"ZIPCode": F.lit(None).cast("string"),
                                   "distance": F.lit(None).cast("double")})
    span = max(ext[2] - ext[0], ext[3] - ext[1], 1e-9)
    # Start near the typical zone size; far points climb the ladder quickly.
    size = base_cell or max(4 * (ext[4] or 0.0), span / 4096)
    cols = points.columns
    checkpoint_root(points.sparkSession)
    # Stored before use, so that a row keeps its number in every later join.
    open_pts = (points.where(is_finite(F.col(x)) & is_finite(F.col(y)))
                .withColumn("_pid", F.monotonically_increasing_id()).checkpoint())
    results, left = [], max(1, open_pts.count())
    for level in itertools.count():
        s = size * (2 ** level)
        cells = edges.select(
            "_zone", "e",
            F.explode(F.sequence(_cell(F.col("minx"), s), _cell(F.col("maxx"), s))).alias("cx"),
            F.sequence(_cell(F.col("miny"), s), _cell(F.col("maxy"), s)).alias("cys"),
        ).select("_zone", "e", "cx", F.explode("cys").alias("cy"))
        probes = open_pts.repartition(-(-left // POINTS), "_pid").select(
            "_pid", x, y,
            F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                for dx, dy in NEIGHBOURS])).alias("n"),
        ).select("_pid", x, y, (_cell(F.col(x), s) + F.col("n.dx")).alias("cx"),
                 (_cell(F.col(y), s) + F.col("n.dy")).alias("cy"))
        dist = probes.join(cells, ["cx", "cy"]).select(
            "_pid", "_zone", point_segment_distance(F.col("e"), F.col(x), F.col(y)).alias("d"))
        # First by zone, which takes no sorting of all pairs.
        best = dist.groupBy("_pid", "_zone").agg(F.min("d").alias("d")).groupBy("_pid").agg(
            F.min_by(F.struct("d", "_zone"), F.struct("d", "_zone")).alias("b"))
        best = (best.select("_pid", F.col("b.d").alias("distance"), F.col("b._zone").alias("ZIPCode"))
                .where(F.col("distance") <= F.lit(s)).checkpoint())
        done = open_pts.join(best, "_pid")
        results.append(done.select(*cols, "ZIPCode", "distance"))
        open_pts = open_pts.join(best.select("_pid"), "_pid", "left_anti").checkpoint()
        left = open_pts.count()
        if not left:
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
