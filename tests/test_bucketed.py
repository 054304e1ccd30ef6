"""Merges into a table of buckets. All rows are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

from geoincidents.plans.feed import VERSION_COLUMNS, current_versions, incident_upsert_from_feed, merge_feed, merge_log, monthly_feed_merges
from geoincidents.sources.bucketed import BucketedTable
from geoincidents.sources.incidents import TYPED_SCHEMA

from conftest import rows_of


def _newest(stored, arrived):
    return stored.unionByName(arrived).groupBy("ID").agg(F.max("v").alias("v"))


def _folders(table):
    return {bucket: folder for bucket, (folder, _) in table._manifest().items()}


def test_merge_rewrites_touched_buckets_only(spark, tmp_path):
    root = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        BucketedTable(spark, root).read()
    BucketedTable(spark, root).replace(spark.range(500).selectExpr("id AS ID", "0L AS v"), buckets=16)
    table, want = BucketedTable(spark, root), {i: 0 for i in range(500)}
    first, reader = _folders(table), table.read()
    for step, ids in enumerate(([3, 600], [3, 4], [], [3]), 1):
        was = _folders(table)
        arrived = spark.createDataFrame([(i, step) for i in ids], "ID long, v long")
        before, after = table.merge(arrived, _newest)
        assert {r.ID: r.v for r in before.collect()} == {r.ID: want[r.ID] for r in before.collect()}
        want.update(dict.fromkeys(ids, step))
        assert {r.ID: r.v for r in table.read().collect()} == want
        assert all(want[r.ID] == r.v for r in after.collect()) and set(ids) <= {r.ID for r in after.collect()}
        assert sum(was[b] != now for b, now in _folders(table).items()) <= len(ids)
    # Readers keep files of an earlier run; of the files that this object replaced only the last ones are left.
    assert reader.count() == 500
    held = [f"data/{w}/{b}" for w in os.listdir(f"{root}/data") for b in os.listdir(f"{root}/data/{w}") if b.startswith("bucket=")]
    assert set(_folders(table).values()) | set(first.values()) - {None} <= {*held, None}
    assert len(held) <= len(set(first.values()) | set(_folders(table).values())) + 1


def test_empty_table(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"))
    table.replace(spark.createDataFrame([], "ID long, v long"))
    assert table.read().count() == 0 and table.read().columns == ["ID", "v"]
    table.merge(spark.createDataFrame([(None, 1), (2, 1)], "ID long, v long"), _newest)
    assert rows_of(table.read()) == [(2, 1), (None, 1)]


@pytest.mark.parametrize("limits", [{"sent_keys": 4}, {"most_merges": 1}, {"most_keys": 5}])
def test_many_merges_add_up(spark, tmp_path, limits):
    table, draw, want = BucketedTable(spark, str(tmp_path / "table"), **limits), random.Random(4), {None: 0} | {i: 0 for i in range(200)}
    table.replace(spark.createDataFrame(list(want.items()), "ID int, v long"), buckets=4)
    for step in range(1, 4):
        ids = draw.sample([None, *range(300)], 2 + step)
        before, after = table.merge(spark.createDataFrame([(i, step) for i in ids], "ID int, v long"), _newest)
        assert {r.ID: r.v for r in before.collect()}.items() <= want.items()
        want.update(dict.fromkeys(ids, step))
        assert {r.ID: r.v for r in after.collect()}.items() <= want.items()
        assert rows_of(BucketedTable(spark, table.root).read()) == sorted(want.items(), key=repr)


def test_text_keys(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"))
    table.replace(spark.createDataFrame([("a", 0), ("0", 0), (None, 0)], "ID string, v long"), buckets=4)
    for step, key in enumerate(["a", None], 1):
        table.merge(spark.createDataFrame([(key, step)], "ID string, v long"), _newest)
    assert rows_of(table.read()) == [("0", 0), ("a", 1), (None, 2)]


def test_small_merge_writes_only_rows_of_its_keys(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(5000).selectExpr("id AS ID", "0L AS v"), buckets=4)
    was = {file for folder, _, files in os.walk(table.root) for file in files if "/data/" in folder}
    table.merge(spark.createDataFrame([(i, 1) for i in range(0, 5000, 500)], "ID long, v long"), _newest)
    new = [f"{folder}/{file}" for folder, _, files in os.walk(table.root) for file in files
           if "/data/" in folder and file.endswith(".parquet") and file not in was]
    assert all(spark.read.parquet(file).count() <= 10 for file in new) and new
    assert table.read().count() == 5000


def test_merge_log_against_plain_python(spark, tmp_path):
    names = [field.split()[0] for field in TYPED_SCHEMA.split(", ")]
    draw = random.Random(6)

    def versions(rows):
        full = [tuple({"ID": i, "UpdatedOn": at}.get(name) for name in names) + source for i, at, source in rows]
        return spark.createDataFrame(full, TYPED_SCHEMA + ", from_feed boolean, file_name string, line_no int").select(*VERSION_COLUMNS)

    day = lambda: draw.choice([None, "unknown"] + [f"01/{d:02d}/2024 01:00:00 AM" for d in range(1, 6)])
    rank = lambda at, source: (bool(at) and at[0] == "0", at if at and at[0] == "0" else "", source[0], source[1] or "", source[2] or 0)
    bulk = [(i, day(), (False, None, None)) for i in range(30)]
    table, held = BucketedTable(spark, str(tmp_path / "table")), {i: rank(at, source) for i, at, source in bulk}
    table.replace(current_versions(versions(bulk)), buckets=4)
    for month in ("01", "02", "03"):
        batch = [(draw.choice([None, *range(60)]), day(), (True, f"{draw.choice('ab')}{month}", n)) for n in range(40)]
        arrived = versions(batch).drop("from_feed")
        before, after = table.merge(arrived, merge_feed)
        known, ids = set(held), {i for i, _, _ in batch} - {None}
        for i, at, source in batch:
            held[i] = max(held.get(i, ()), rank(at, source))
        updated = sum(held[i][3][1:] == month for i in ids & known)
        assert tuple(merge_log(arrived, before, after).first()) == (40, len(ids - known), updated, len(ids & known) - updated)


def test_monthly_merges_end_with_the_whole_feed_merged(spark, odd_dir, tmp_path):
    log = monthly_feed_merges(spark, odd_dir, str(tmp_path / "monthly")).collect()
    incident_upsert_from_feed(spark, odd_dir, str(tmp_path / "whole"))
    # As text, since NaN does not equal itself.
    stored = [list(map(repr, rows_of(BucketedTable(spark, str(tmp_path / name)).read()))) for name in ("monthly", "whole")]
    assert stored[0] == stored[1] and len(log) > 0 and all(row.records >= row.inserted + row.updated + row.unchanged > 0 for row in log)
