"""Shapefile sets: a file assembled byte by byte, round trips and name limits."""

import os
import struct
import tempfile

import pytest
from geoincidents.sources.shapefile import ShapefileError, read_shapefile, write_shapefile


def _handmade_set(folder):
    """One square polygon record and one null record, built from the format description."""
    pts = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]  # clockwise outer ring
    poly = struct.pack("<i4d2i", 5, 0.0, 0.0, 1.0, 1.0, 1, 5) + struct.pack("<i", 0) \
        + b"".join(struct.pack("<2d", x, y) for x, y in pts)
    null = struct.pack("<i", 0)
    recs = [struct.pack(">2i", 1, len(poly) // 2) + poly, struct.pack(">2i", 2, len(null) // 2) + null]
    body = b"".join(recs)

    def header(words):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i", 1000, 5) \
            + struct.pack("<8d", 0.0, 0.0, 1.0, 1.0, 0, 0, 0, 0)

    shp = header(50 + len(body) // 2) + body
    shx = header(50 + 8) + struct.pack(">2i", 50, len(poly) // 2) \
        + struct.pack(">2i", 50 + 4 + len(poly) // 2, len(null) // 2)
    fields = [(b"ZCTA5CE10", b"C", 5, 0), (b"ALAND10", b"N", 12, 0)]
    dbf = struct.pack("<4BIHH20x", 3, 120, 1, 1, 2, 32 + 32 * len(fields) + 1, 1 + 5 + 12)
    dbf += b"".join(struct.pack("<11sc4xBB14x", n, t, l, d) for n, t, l, d in fields) + b"\r"
    dbf += b" 00601" + b"123".rjust(12) + b" 00602" + b" " * 12 + b"\x1a"
    for ext, data in (("shp", shp), ("shx", shx), ("dbf", dbf)):
        with open(os.path.join(folder, f"zones.{ext}"), "wb") as fh:
            fh.write(data)


def test_reads_handmade_set(spark):
    folder = tempfile.mkdtemp(prefix="shp-")
    _handmade_set(folder)
    rows = sorted(read_shapefile(spark, folder).collect())
    assert rows[0]["ZCTA5CE10"] == "00601" and rows[0]["ALAND10"] == 123
    assert [(p["x"], p["y"]) for p in rows[0]["geometry"][0]] == [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
    assert rows[1]["ZCTA5CE10"] == "00602" and rows[1]["ALAND10"] is None and rows[1]["geometry"] is None


def test_round_trip_many_tasks_and_zip(spark, small_dir):
    layer = spark.read.parquet(f"{small_dir}/zone_boundaries.parquet")
    want = {r["ZCTA5CE10"]: r for r in layer.collect()}
    for zipped in (False, True):
        out = os.path.join(tempfile.mkdtemp(prefix="shp-"), "layer")
        write_shapefile(layer, out, files=3, zipped=zipped)
        back = read_shapefile(spark, out).collect()
        assert len(back) == len(want)
        for r in back:
            w = want[r["ZCTA5CE10"]]
            assert r["GEOID10"] == w["GEOID10"] and r["ALAND10"] == w["ALAND10"]
            if w["geometry"] is None:
                assert r["geometry"] is None
                continue
            got_rings = sorted(sorted((p["x"], p["y"]) for p in ring) for ring in r["geometry"])
            want_rings = sorted(sorted((p["x"], p["y"]) for p in ring) for ring in w["geometry"])
            assert got_rings == want_rings


def test_long_names_cut_and_collisions_fail(spark):
    df = spark.createDataFrame([("a", 3, None)], "ZIPCode string, TotalCrimes bigint, "
                               "geometry array<array<struct<x:double,y:double>>>")
    out = os.path.join(tempfile.mkdtemp(prefix="shp-"), "t")
    write_shapefile(df, out, files=1)
    assert read_shapefile(spark, out).columns == ["ZIPCode", "TotalCrime", "geometry"]
    clash = spark.createDataFrame([(1, 2, None)], "TotalCrimesA bigint, TotalCrimesB bigint, "
                                  "geometry array<array<struct<x:double,y:double>>>")
    with pytest.raises(Exception):
        write_shapefile(clash, os.path.join(tempfile.mkdtemp(prefix="shp-"), "t"), files=1)
    assert issubclass(ShapefileError, ValueError)
