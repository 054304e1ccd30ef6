"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoincidents.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """For links (u, v) with every u's smallest neighbour or itself: (v, least)."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has the long columns ``a`` and ``b`` in any order and number.
    Each round joins every node's larger neighbours to its smallest one
    (large-star), then its smaller ones (small-star), until only stars are
    left. Nothing but the number of links comes to the driver, and a node with
    very many neighbours is aggregated in parts.
    """
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
                   .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                links.select("u", "u").distinct())
        before = state
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_star(both).where("v > u").select(F.col("least").alias("u"), "v").distinct())
        # From here u is the larger end: each node and its smaller neighbours.
        down = large.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v"))
        stars = _star(down)
        small = (stars.select("v", "least").union(stars.select(F.col("u").alias("v"), "least"))
                 .where("v <> least").select(F.col("least").alias("u"), "v").distinct())
        links = stored(small, "links")
