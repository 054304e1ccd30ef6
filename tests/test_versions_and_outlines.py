"""Which version of an incident wins, and areas of zones whose rings touch."""

import itertools

import numpy as np
import pytest

from geoincidents.plans.feed import bulk_versions, current_versions, merge_feed
from geoincidents.sources.feed import typed_feed_records
from geoincidents.sources.incidents import RAW_COLUMNS
from geoincidents.sources.shapefile import _ring_area2, orient_rings


def _raw(spark, rows):
    """Made-up report rows: id, update day in January, longitude, and for feed records file and line."""
    out = []
    for id_, day, x, *place in rows:
        values = {"id": id_, "updated_on": day and f"01/{day:02d}/2024 01:00:00 AM", "longitude": x, "latitude": "41.0"}
        out.append(tuple(values.get(c) for c in RAW_COLUMNS) + tuple(place))
    fields = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(out, fields + (", file_name string, line_no int" if len(rows[0]) > 3 else ""))


BULK = [("1", 2, None), ("2", 1, "5.0"), ("3", None, "5.0"), ("4", 3, "5.0")]
FEED = [("1", 1, "6.0", "a.csv", 2), ("2", 1, "7.0", "b.csv", 2), ("2", 1, "8.0", "a.csv", 9),
        ("3", None, "6.0", "a.csv", 3), ("4", None, "6.0", "b.csv", 3), ("5", 1, "9.0", "a.csv", 4)]


@pytest.mark.parametrize("portions", [[FEED], [FEED[1:2], FEED[2:], FEED[:1]], [[row] for row in reversed(FEED)]])
def test_latest_version_wins_in_any_order(spark, portions):
    stored = current_versions(bulk_versions(_raw(spark, BULK)))
    for portion in portions:
        stored = merge_feed(stored, typed_feed_records(_raw(spark, portion)))
    # The newest version of 1 has no point, and an older one must not come back.
    assert {r.ID: r.x for r in stored.collect()} == {1: None, 2: 7.0, 3: 6.0, 4: 5.0, 5: 9.0}


def _box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


OUTLINES = {
    "hole at the top": ([_box(0, 0, 5, 4), _box(1, 2, 2, 4)], 18),
    "hole at the bottom": ([_box(0, 0, 5, 4), _box(1, 0, 2, 2)], 18),
    "hole at the left": ([_box(0, 0, 5, 4), _box(0, 1, 2, 2)], 18),
    "hole at the right": ([_box(0, 0, 5, 4), _box(3, 1, 5, 2)], 18),
    "parts at a corner": ([_box(0, 0, 1, 1), _box(1, 1, 2, 2)], 2),
    "island in a hole": ([_box(0, 0, 6, 6), _box(1, 1, 5, 5), _box(2, 2, 3, 5)], 23),
}


def _variants(rings):
    """All rings from every first vertex and in both directions, closed."""
    turned = [[r[i:] + r[:i] for r in (ring, ring[::-1]) for i in range(len(r))] for ring in rings]
    for choice in itertools.product(*turned):
        yield [[(float(x), float(y)) for x, y in r + r[:1]] for r in choice]


def test_written_rings_turn_by_their_depth():
    for outline, area in OUTLINES.values():
        for rings in _variants(outline):
            turned = orient_rings([np.array(r) for r in rings])
            assert -sum(_ring_area2(r) for r in turned) / 2 == area
