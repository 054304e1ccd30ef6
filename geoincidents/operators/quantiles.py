"""Exact and approximate per-group quantiles without gathering a group.

``exact_lower_quantiles`` returns, per group, the smallest value v such that at
least a fraction p of the group's values are <= v. A sort or percentile
aggregate per group would hold a whole group in one task, so instead:

1. ``percentile_approx`` (a bounded-memory sketch combined across tasks)
   brackets each target rank within a narrow value range;
2. one aggregate counts, per group, the values below the bracket, and checks
   that the bracket really holds the target rank (else it widens to all
   values for that group, so the answer stays exact);
3. only the few values inside a bracket are ranked, and the k-th is picked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20000


def exact_lower_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                          accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group: ``keys``, ``n`` and one column per name in ``probs``.

    ``keys`` must name at least one column; a null key value is its own group.
    """
    eps = 2.0 / accuracy
    names = list(probs)
    lows = [max(0.0, probs[n] - eps) for n in names]
    highs = [min(1.0, probs[n] + eps) for n in names]
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    sketch = vals.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
    )
    targets = sketch.select(
        *keys, "n",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(n) for n in names]).alias("name"),
            F.array(*[F.ceil(F.lit(probs[n]) * F.col("n")) for n in names]).alias("k"),
            F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))).alias("t"),
    ).select(*keys, "n", "t.name", F.greatest(F.col("t.k"), F.lit(1)).alias("k"), "t.lo", "t.hi")

    # Count values below / up to each bracket; widen brackets that miss their rank.
    counted = (join_on_keys(vals, targets, keys)
               .groupBy(*keys, "n", "name", "k", "lo", "hi")
               .agg(F.count_if(F.col("_v") < F.col("lo")).alias("below"),
                    F.count_if(F.col("_v") <= F.col("hi")).alias("upto")))
    ok = (F.col("below") < F.col("k")) & (F.col("upto") >= F.col("k"))
    brackets = counted.select(
        *keys, "name", "k",
        F.when(ok, F.col("lo")).otherwise(F.lit(-math.inf)).alias("lo"),
        F.when(ok, F.col("hi")).otherwise(F.lit(math.inf)).alias("hi"),
        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    inside = (join_on_keys(vals, brackets, keys)
              .where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))))
    w = Window.partitionBy(*keys, "name").orderBy("_v")
    picked = (inside.withColumn("_rank", F.row_number().over(w) + F.col("below"))
              .where(F.col("_rank") == F.col("k"))
              .groupBy(*keys).pivot("name", names).agg(F.first("_v")))
    return join_on_keys(sketch.select(*keys, "n"), picked, keys, "left")


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null group is a group)."""
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
