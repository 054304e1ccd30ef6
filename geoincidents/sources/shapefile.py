"""Shapefile sets (``.shp``, ``.shx``, ``.dbf``) as a Spark data source.

Polygon (type 5) and null (type 0) shapes are supported, which is what a zone
boundary layer holds; any other shape type fails the read. The byte layout
follows the published ESRI Shapefile Technical Description and dBASE III.

Reading: each plain shapefile set is split into record ranges planned from
its index file, and each zipped set is one partition; executors decode their
ranges. Writing: every task writes one set under a temporary name, and the
sets are published together by renaming only when all tasks succeed.

Geometry is ``array<array<struct<x:double,y:double>>>``: a flat list of
closed rings. Outer rings are written clockwise and holes anticlockwise, as
the format requires; a ring's role comes from how many other rings of the
shape enclose it.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zipfile
import zlib
from dataclasses import dataclass
from typing import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from geoincidents.session import local_path

NULL_SHAPE = 0
POLYGON = 5
FILE_CODE = 9994
VERSION = 1000
DBF_NAME_LIMIT = 10
RECORDS_PER_PARTITION = 20_000

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
GEOMETRY_TYPE = ArrayType(ArrayType(POINT_TYPE))


class ShapefileError(ValueError):
    pass


# ------------------------------------------------------------------ geometry

def _ring_area2(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    x, y = pt
    a, b = ring[:-1], ring[1:]
    straddle = (a[:, 1] > y) != (b[:, 1] > y)
    cross = (b[:, 0] - a[:, 0]) * (y - a[:, 1]) - (b[:, 1] - a[:, 1]) * (x - a[:, 0])
    hits = straddle & ((cross > 0) == (b[:, 1] > a[:, 1]))
    return bool(np.count_nonzero(hits) % 2)


def _closed(ring: np.ndarray) -> np.ndarray:
    if len(ring) and not np.array_equal(ring[0], ring[-1]):
        ring = np.vstack([ring, ring[:1]])
    return ring


def _inner_point(ring: np.ndarray) -> np.ndarray | None:
    """A point inside a closed ring and on none of its edges; None for a flat ring."""
    heights = np.unique(ring[:, 1])
    if len(heights) < 2:
        return None
    y = heights[:2].mean()
    a, b = ring[:-1], ring[1:]
    met = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[met], b[met]
    xs = np.sort(a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]))
    return np.array([xs[:2].mean(), y]) if len(xs) > 1 else None


def orient_rings(rings: list[np.ndarray]) -> list[np.ndarray]:
    """Outer rings clockwise, holes anticlockwise, by the number of larger rings around each."""
    out = []
    areas = [abs(_ring_area2(ring)) for ring in rings]
    for i, ring in enumerate(rings):
        at = _inner_point(ring)
        depth = 0 if at is None else sum(1 for j, other in enumerate(rings)
                                         if (areas[j], j) > (areas[i], i) and _inside(at, other))
        clockwise = _ring_area2(ring) < 0
        want_clockwise = depth % 2 == 0
        out.append(ring if clockwise == want_clockwise else ring[::-1].copy())
    return out


# ------------------------------------------------------------------ encoding

def _shape_bytes(geometry) -> tuple[bytes, tuple[float, float, float, float] | None]:
    if geometry is None:
        return struct.pack("<i", NULL_SHAPE), None
    rings = [_closed(np.asarray([(p["x"], p["y"]) if isinstance(p, dict) else (p[0], p[1])
                                 for p in ring], dtype="<f8").reshape(-1, 2)) for ring in geometry]
    rings = orient_rings([r for r in rings if len(r)])
    if not rings:
        return struct.pack("<i", NULL_SHAPE), None
    pts = np.vstack(rings)
    box = (float(pts[:, 0].min()), float(pts[:, 1].min()), float(pts[:, 0].max()), float(pts[:, 1].max()))
    parts = np.cumsum([0] + [len(r) for r in rings[:-1]]).astype("<i4")
    body = struct.pack("<i4d2i", POLYGON, *box, len(rings), len(pts)) + parts.tobytes() + pts.tobytes()
    return body, box


def _file_header(shape_type: int, words: int, box) -> bytes:
    box = box or (0.0, 0.0, 0.0, 0.0)
    return (struct.pack(">7i", FILE_CODE, 0, 0, 0, 0, 0, words)
            + struct.pack("<2i", VERSION, shape_type) + struct.pack("<8d", *box, 0.0, 0.0, 0.0, 0.0))


@dataclass
class DbfField:
    name: str
    kind: str  # C, N, F, L, D
    length: int
    decimals: int = 0


def dbf_fields(schema: StructType, geometry: str) -> list[tuple[str, DbfField]]:
    """dBASE fields for the attribute columns; names cut to ten characters."""
    fields, seen = [], {}
    for f in schema.fields:
        if f.name == geometry:
            continue
        short = f.name[:DBF_NAME_LIMIT]
        if short.upper() in seen:
            raise ShapefileError(f"attribute names {seen[short.upper()]!r} and {f.name!r} "
                                 f"collide when cut to {DBF_NAME_LIMIT} characters")
        seen[short.upper()] = f.name
        t = f.dataType
        if isinstance(t, (LongType, IntegerType)):
            fields.append((f.name, DbfField(short, "N", 20)))
        elif isinstance(t, DoubleType):
            fields.append((f.name, DbfField(short, "F", 24, 15)))
        elif isinstance(t, BooleanType):
            fields.append((f.name, DbfField(short, "L", 1)))
        else:
            fields.append((f.name, DbfField(short, "C", 254)))
    return fields


def _dbf_value(field: DbfField, value) -> bytes:
    if value is None:
        return b" " * field.length
    if field.kind == "C":
        raw = str(value).encode("utf-8")
        if len(raw) > field.length:
            raise ShapefileError(f"a text of {len(raw)} bytes does not fit field {field.name}, which holds {field.length}")
        return raw.ljust(field.length, b" ")
    if field.kind == "L":
        return b"T" if value else b"F"
    if field.kind == "N":
        text = str(int(value))
    else:
        text = repr(float(value))
    if len(text) > field.length:
        raise ShapefileError(f"value {value!r} does not fit field {field.name}")
    return text.encode("ascii").rjust(field.length, b" ")


def encode_set(rows: list, schema: StructType, geometry: str) -> dict[str, bytes]:
    """Encode rows as the three members of one shapefile set."""
    fields = dbf_fields(schema, geometry)
    # Shrink character fields to the longest value so files stay small.
    sized = []
    for col, fld in fields:
        if fld.kind == "C":
            longest = max([len(str(r[col]).encode("utf-8")) for r in rows if r[col] is not None] or [1])
            fld = DbfField(fld.name, "C", max(1, min(254, longest)))
        sized.append((col, fld))
    shp_records, shx_records, offset = [], [], 50
    box = None
    for n, row in enumerate(rows, start=1):
        body, rbox = _shape_bytes(row[geometry])
        if rbox is not None:
            box = rbox if box is None else (min(box[0], rbox[0]), min(box[1], rbox[1]),
                                            max(box[2], rbox[2]), max(box[3], rbox[3]))
        words = len(body) // 2
        shp_records.append(struct.pack(">2i", n, words) + body)
        shx_records.append(struct.pack(">2i", offset, words))
        offset += 4 + words
    shp_body = b"".join(shp_records)
    shp = _file_header(POLYGON, 50 + len(shp_body) // 2, box) + shp_body
    shx = _file_header(POLYGON, 50 + 4 * len(rows), box) + b"".join(shx_records)

    rec_len = 1 + sum(f.length for _, f in sized)
    head_len = 32 + 32 * len(sized) + 1
    header = struct.pack("<4BIHH20x", 3, 95, 1, 1, len(rows), head_len, rec_len)
    descs = b"".join(struct.pack("<11sc4xBB14x", f.name.encode("ascii"), f.kind.encode("ascii"),
                                 f.length, f.decimals) for _, f in sized)
    records = b"".join(b" " + b"".join(_dbf_value(f, row[col]) for col, f in sized) for row in rows)
    dbf = header + descs + b"\r" + records + b"\x1a"
    return {"shp": shp, "shx": shx, "dbf": dbf}


# ------------------------------------------------------------------ decoding

def read_dbf_fields(dbf: bytes) -> list[DbfField]:
    head_len = struct.unpack_from("<H", dbf, 8)[0]
    fields, pos = [], 32
    while pos < head_len - 1 and dbf[pos] != 0x0D:
        name, kind, length, decimals = struct.unpack_from("<11sc4xBB", dbf, pos)
        fields.append(DbfField(name.split(b"\x00")[0].decode("ascii"), kind.decode("ascii"),
                               length, decimals))
        pos += 32
    return fields


def field_type(f: DbfField):
    if f.kind == "N":
        return LongType() if f.decimals == 0 else DoubleType()
    if f.kind == "F":
        return DoubleType()
    if f.kind == "L":
        return BooleanType()
    return StringType()


def _parse_value(f: DbfField, raw: bytes):
    if f.kind == "C":
        text = raw.decode("utf-8").rstrip(" ")
        return text if text else None
    text = raw.decode("ascii").strip()
    if not text or set(text) <= {"*", "?"}:
        return None
    if f.kind == "N" and f.decimals == 0:
        return int(float(text)) if ("." in text or "e" in text.lower()) else int(text)
    if f.kind in ("N", "F"):
        return float(text)
    if f.kind == "L":
        return text in ("T", "t", "Y", "y")
    return text


def decode_records(shp: bytes, shx: bytes, dbf: bytes, start: int, stop: int) -> Iterator[tuple]:
    """Yield (attributes..., geometry) for records ``start`` to ``stop - 1``."""
    fields = read_dbf_fields(dbf)
    head_len, rec_len = struct.unpack_from("<HH", dbf, 8)
    for i in range(start, stop):
        offset_words, _ = struct.unpack_from(">2i", shx, 100 + 8 * i)
        pos = offset_words * 2 + 8
        (kind,) = struct.unpack_from("<i", shp, pos)
        if kind == NULL_SHAPE:
            geometry = None
        elif kind == POLYGON:
            nparts, npoints = struct.unpack_from("<2i", shp, pos + 36)
            parts = list(struct.unpack_from(f"<{nparts}i", shp, pos + 44)) + [npoints]
            pts = np.frombuffer(shp, dtype="<f8", count=2 * npoints,
                                offset=pos + 44 + 4 * nparts).reshape(-1, 2)
            geometry = [[(float(x), float(y)) for x, y in pts[parts[k]:parts[k + 1]]]
                        for k in range(nparts)]
        else:
            raise ShapefileError(f"shape type {kind} is not supported; only polygons and null shapes")
        rec = dbf[head_len + i * rec_len: head_len + (i + 1) * rec_len]
        values, p = [], 1
        for f in fields:
            values.append(_parse_value(f, rec[p:p + f.length]))
            p += f.length
        yield (*values, geometry)


def shape_index(shp: bytes) -> bytes:
    """The index file of a set, made from the lengths in its shape file."""
    records, at = [], 100
    while at + 8 <= len(shp):
        (words,) = struct.unpack_from(">i", shp, at + 4)
        records.append(struct.pack(">2i", at // 2, words))
        at += 8 + 2 * words
    return bytes(100) + b"".join(records)


def unpack_set(archive: bytes) -> dict[str, bytes]:
    """The members of a zipped set by lower-case extension, each read whole; fails with ValueError."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as z:
            members = {name.rsplit(".", 1)[-1].lower(): z.read(name) for name in z.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError) as broken:
        raise ValueError(f"cannot be unpacked: {broken}") from broken
    for ext in ("shp", "dbf"):
        if ext not in members:
            raise ValueError(f"has no .{ext} file")
    return members


def record_count(shx_size: int) -> int:
    return (shx_size - 100) // 8


# ------------------------------------------------------------------ data source

def _sets(path: str) -> list[str]:
    path = local_path(path)
    if os.path.isfile(path):
        return [path]
    found = []
    for root, dirs, files in os.walk(path):
        dirs[:] = [d for d in dirs if not d.startswith(("_", "."))]
        for name in files:
            if name.startswith(("_", ".")):
                continue
            if name.lower().endswith((".shp", ".zip")):
                found.append(os.path.join(root, name))
    return sorted(found)


def _members(path: str) -> dict[str, bytes]:
    if path.lower().endswith(".zip"):
        with zipfile.ZipFile(path) as z:
            out = {}
            for name in z.namelist():
                ext = name.rsplit(".", 1)[-1].lower()
                if ext in ("shp", "shx", "dbf"):
                    out[ext] = z.read(name)
            return out
    stem = path[:-4]
    out = {}
    for ext in ("shp", "shx", "dbf"):
        for cand in (f"{stem}.{ext}", f"{stem}.{ext.upper()}"):
            if os.path.exists(cand):
                with open(cand, "rb") as fh:
                    out[ext] = fh.read()
                break
    return out


@dataclass
class SetRange(InputPartition):
    path: str
    start: int
    stop: int


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema

    def partitions(self):
        parts = []
        for p in _sets(self.path):
            if p.lower().endswith(".zip"):
                parts.append(SetRange(p, 0, -1))
                continue
            shx = p[:-4] + ".shx"
            n = record_count(os.path.getsize(shx))
            for s in range(0, n, RECORDS_PER_PARTITION):
                parts.append(SetRange(p, s, min(n, s + RECORDS_PER_PARTITION)))
        return parts or [SetRange("", 0, 0)]

    def read(self, partition: SetRange):
        if not partition.path or partition.stop == 0:
            return
        m = _members(partition.path)
        stop = partition.stop if partition.stop >= 0 else record_count(len(m["shx"]))
        names = [f.name for f in self.schema.fields]
        fields = read_dbf_fields(m["dbf"])
        if [f.name for f in fields] != names[:-1]:
            raise ShapefileError(f"{partition.path} has fields {[f.name for f in fields]}, "
                                 f"expected {names[:-1]}")
        for rec in decode_records(m["shp"], m["shx"], m["dbf"], partition.start, stop):
            *attrs, geometry = rec
            yield (*attrs, [[{"x": x, "y": y} for x, y in ring] for ring in geometry]
                   if geometry is not None else None)


@dataclass
class WrittenSet(WriterCommitMessage):
    temp: list[str]
    final: list[str]


class ShapefileWriter(DataSourceWriter):
    def __init__(self, path: str, schema: StructType, geometry: str, zipped: bool):
        self.path = local_path(path)
        self.schema = schema
        self.geometry = geometry
        self.zipped = zipped
        self.job = uuid.uuid4().hex[:8]
        dbf_fields(schema, geometry)  # fail early on colliding attribute names

    def write(self, iterator) -> WrittenSet:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        rows = [r.asDict(recursive=True) for r in iterator]
        temp_dir = os.path.join(self.path, f"_temporary-{self.job}")
        os.makedirs(temp_dir, exist_ok=True)
        stem = f"part-{part:05d}-{self.job}"
        if not rows:
            return WrittenSet([], [])
        members = encode_set(rows, self.schema, self.geometry)
        temp, final = [], []
        if self.zipped:
            t = os.path.join(temp_dir, f"{stem}-{attempt}.zip")
            with zipfile.ZipFile(t, "w", zipfile.ZIP_DEFLATED) as z:
                for ext, data in members.items():
                    z.writestr(f"{stem}.{ext}", data)
            temp.append(t)
            final.append(os.path.join(self.path, f"{stem}.zip"))
        else:
            for ext, data in members.items():
                t = os.path.join(temp_dir, f"{stem}-{attempt}.{ext}")
                with open(t, "wb") as fh:
                    fh.write(data)
                temp.append(t)
                final.append(os.path.join(self.path, f"{stem}.{ext}"))
        return WrittenSet(temp, final)

    def commit(self, messages) -> None:
        for m in messages:
            if m is None:
                continue
            for t, f in zip(m.temp, m.final):
                if os.path.exists(f):
                    raise ShapefileError(f"{f} already exists")
                os.replace(t, f)
        temp_dir = os.path.join(self.path, f"_temporary-{self.job}")
        if os.path.isdir(temp_dir) and not os.listdir(temp_dir):
            os.rmdir(temp_dir)

    def abort(self, messages) -> None:
        for m in messages:
            if m is None:
                continue
            for t in m.temp:
                if os.path.exists(t):
                    os.remove(t)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(path)`` and ``df.write.format("shapefile")``.

    Options: ``geometry`` (column name, default ``geometry``) and, for writes,
    ``zip`` (``true`` to write each set as one zip archive).
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def _path(self) -> str:
        path = self.options.get("path")
        if not path:
            raise ShapefileError("a path is required")
        return path

    def schema(self):
        sets = _sets(self._path())
        if not sets:
            raise ShapefileError(f"no shapefile sets under {self._path()}")
        fields = read_dbf_fields(_members(sets[0])["dbf"])
        geometry = self.options.get("geometry", "geometry")
        return StructType([StructField(f.name, field_type(f)) for f in fields]
                          + [StructField(geometry, GEOMETRY_TYPE)])

    def reader(self, schema: StructType):
        return ShapefileReader(self._path(), schema)

    def writer(self, schema: StructType, overwrite: bool):
        zipped = str(self.options.get("zip", "false")).lower() == "true"
        return ShapefileWriter(self._path(), schema, self.options.get("geometry", "geometry"), zipped)


def register(spark: SparkSession) -> None:
    """Register the ``shapefile`` format with the session (idempotent)."""
    from geoincidents.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ShapefileDataSource)


def read_shapefile(spark: SparkSession, path: str, geometry: str = "geometry") -> DataFrame:
    """Read every shapefile set (plain or zipped) under ``path`` in parallel."""
    register(spark)
    return spark.read.format("shapefile").option("geometry", geometry).load(path)


def write_shapefile(df: DataFrame, path: str, geometry: str = "geometry", files: int | None = None,
                    zipped: bool = False) -> None:
    """Write ``df`` as shapefile sets under ``path``: one set per partition.

    ``files`` repartitions first (1 gives a single set). Attribute names are
    cut to ten characters; a collision fails the write.
    """
    register(df.sparkSession)
    if files:
        df = df.repartition(files)
    (df.write.format("shapefile").mode("append").option("geometry", geometry)
     .option("zip", "true" if zipped else "false").save(path))
