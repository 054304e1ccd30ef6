"""Per-group operators checked against brute force on skewed, made-up groups."""

import datetime as dt
import math
import random

from geoincidents.operators.quantiles import exact_lower_quantiles


def test_exact_quantiles_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(30000)]
    rows += [("small", float(v)) for v in (5, 1, 1, 9)] + [(None, 2.0), (None, 3.0), ("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in
           exact_lower_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, accuracy=50).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g] == (n, vals[max(1, math.ceil(0.5 * n)) - 1], vals[max(1, math.ceil(0.9 * n)) - 1])
