"""Version histories against plain Python. The rows are made up."""

import datetime as dt
import random

from geoincidents.plans.feed import VERSION_COLUMNS
from geoincidents.plans.history import as_of, extend_history, incident_version_history, version_history
from geoincidents.sources.incidents import TYPED_SCHEMA


def _versions(spark, rows):
    names = [field.split()[0] for field in TYPED_SCHEMA.split(", ")]
    full = [tuple({"ID": i, "UpdatedOn": at, "Arrest": arrest}.get(name) for name in names) + source for i, at, arrest, source in rows]
    return spark.createDataFrame(full, TYPED_SCHEMA + ", from_feed boolean, file_name string, line_no int").select(*VERSION_COLUMNS)


def _rows():
    draw = random.Random(3)
    days = [f"01/{day:02d}/2024 12:00:00 {half}" for day in range(1, 9) for half in ("AM", "PM")]
    rows = []
    for n in range(120):
        source = (True, draw.choice(["a.csv", "b.csv"]), n) if n % 3 else (False, None, None)
        # A row's place in the extract or feed decides its values, as copies are equal.
        rows.append((draw.randrange(9), draw.choice(days), f"v{n}" if n % 3 else "bulk", source))
    return rows + rows[:7] + [(None, days[0], "x", (False, None, None)), (1, "not recorded", "x", (True, "z.csv", 1)), (1, None, "x", (True, "z.csv", 2))]


def _expected(rows):
    best = {}
    for i, at, arrest, (from_feed, file_name, line_no) in rows:
        if i is not None and at and at[0].isdigit():
            key = (i, dt.datetime.strptime(at, "%m/%d/%Y %I:%M:%S %p"))
            best[key] = max(best.get(key, ((), "")), ((from_feed, file_name or "", line_no or 0), arrest))
    times = sorted(best)
    return {(i, at, best[i, at][1], next((t for j, t in times if j == i and t > at), None)) for i, at in times}


def _found(history):
    rows = [(r.ID, r.valid_from, r.Arrest, r.valid_to) for r in history.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_periods_join_up_in_any_order_of_arrival(spark):
    rows = _rows()
    want = _expected(rows)
    assert _found(version_history(_versions(spark, rows))) == want
    random.Random(1).shuffle(rows)
    history = version_history(_versions(spark, rows[:40]))
    for start in range(40, len(rows), 45):
        history = extend_history(history, _versions(spark, rows[start:start + 45])).checkpoint()
    assert _found(history) == want
    moment = dt.datetime(2024, 1, 5, 12)
    assert _found(as_of(history, moment)) == {row for row in want if row[1] <= moment and (row[3] is None or row[3] > moment)}


def test_stored_history(spark, odd_dir):
    history = incident_version_history(spark, odd_dir).select("ID", "valid_from", "valid_to").toPandas().sort_values(["ID", "valid_from"])
    following = history.groupby("ID")["valid_from"].shift(-1)
    assert len(history) > 0 and (following.eq(history["valid_to"]) | following.isna() & history["valid_to"].isna()).all()
    assert not history.duplicated(["ID", "valid_from"]).any()
