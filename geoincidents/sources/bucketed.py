"""A table stored in buckets by key, to which a merge adds only the rows of the keys it touches.

The files lie under ``data``: those of the buckets, and for each merge since
they were written its keys and their rows, which hide all older rows of these
keys. A merge of very many keys rewrites the buckets that it touches instead,
and so does one that finds many merges waiting. A small manifest says which
folders make up the table now, and is published like any versioned table: a
reader sees either the old or the new manifest, and files that it names never
change.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, IntegralType, StructField, StructType

from geoincidents.sources import versioned

BUCKETS = 32
"""Choose as many as make a bucket about 1 GB large."""
MOST_MERGES = 32
"""Merges that wait until the buckets are rewritten."""
MOST_KEYS = 10_000_000
"""Keys of waiting merges, at most; with more of them buckets are rewritten."""
SENT_KEYS = 2_000_000
"""Keys that are sent to every task at once."""
MANIFEST = "bucket int, folder string, columns string, merges array<string>"


def _same_key(left: Column, right: Column, kind: DataType) -> Column:
    """Whether two keys are equal or both null; for integers in a form that Spark keeps in little memory."""
    if not isinstance(kind, IntegralType):
        return left.eqNullSafe(right)
    return ((F.coalesce(left, F.lit(0)) == F.coalesce(right, F.lit(0)))
            & (left.isNull().cast("int") == right.isNull().cast("int")))


class BucketedTable:
    """The table in folder ``root``, cut by a hash of the column ``key``.

    After a merge the files that it replaced stay for readers of the version
    before, and go with the next merge. Only files that this object wrote are
    ever removed; those of earlier runs are left to the storage's own rules.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "ID", most_merges: int = MOST_MERGES,
                 most_keys: int = MOST_KEYS, sent_keys: int = SENT_KEYS):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.most_merges, self.most_keys, self.sent_keys = most_merges, most_keys, sent_keys
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _place(self, buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(buckets))

    def _published(self) -> tuple[dict[int, tuple[str | None, str]], list[str]]:
        """The folder and columns of each bucket, and the folders of later merges, oldest first."""
        stored = versioned.read_current(self.spark, self.root)
        if stored is None:
            raise FileNotFoundError(f"no table in {self.root}")
        rows = [row.asDict() for row in stored.collect()]
        # Tables written before merges were kept apart have no such column.
        return {row["bucket"]: (row["folder"], row["columns"]) for row in rows}, rows[0].get("merges") or []

    def _manifest(self) -> dict[int, tuple[str | None, str]]:
        return self._published()[0]

    def _load(self, folders: Iterable[str | None], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders if folder]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _portions(self, keys: DataFrame, name: str) -> list[DataFrame]:
        """The distinct keys as column ``name``, in portions that are small enough to be sent to every task."""
        portions = max(1, -(-keys.count() // self.sent_keys))
        place = F.pmod(F.xxhash64(self.key), F.lit(portions))
        return [F.broadcast(keys.where(place == n).select(F.col(self.key).alias(name)).distinct()) for n in range(portions)]

    def _current(self, folders: Iterable[str | None], merges: list[str], schema: StructType,
                 wanted: DataFrame | None = None) -> DataFrame:
        """The rows in these buckets and of these merges that no later merge hides; only those of ``wanted`` keys, if given."""
        kind = schema[self.key].dataType
        portions = [] if wanted is None else self._portions(wanted, "_wanted")

        def chosen(rows: DataFrame) -> DataFrame:
            found = [rows.join(portion, _same_key(rows[self.key], F.col("_wanted"), kind), "left_semi") for portion in portions]
            return functools.reduce(DataFrame.unionByName, found) if found else rows

        stored = chosen(self._load(folders, schema))
        if not merges:
            return stored
        numbered = StructType([*schema.fields, StructField("_merge", IntegerType())])
        keys = chosen(self._load([f"{merge}/keys" for merge in merges], StructType([schema[self.key], numbered["_merge"]])))
        last = keys.groupBy(F.col(self.key).alias("_key")).agg(F.max("_merge").alias("_last"))
        changed = chosen(self._load([f"{merge}/rows" for merge in merges], numbered))
        for hidden in self._portions(keys, "_hidden"):
            stored = stored.join(hidden, _same_key(stored[self.key], F.col("_hidden"), kind), "left_anti")
        return (stored
                .unionByName(changed.join(last, _same_key(changed[self.key], F.col("_key"), kind)
                                          & (F.col("_merge") == F.col("_last")), "left_semi").drop("_merge")))

    def _write(self, rows: DataFrame, buckets: int) -> dict[int, str]:
        name = f"data/{uuid.uuid4().hex}"
        # Each task writes to the buckets of its rows; gathering a bucket in one task would send and sort all rows again.
        (rows.withColumn("bucket", self._place(buckets))
         .write.partitionBy("bucket").option("compression", "snappy").parquet(f"{self.root}/{name}"))
        written = {int(folder.split("=")[1]): f"{name}/{folder}"
                   for folder in versioned.folder_names(self.spark, f"{self.root}/{name}") if folder.startswith("bucket=")}
        self._own |= set(written.values())
        return written

    def _publish(self, manifest: dict[int, tuple[str | None, str]], merges: list[str]) -> None:
        rows = [(bucket, folder, columns, merges) for bucket, (folder, columns) in manifest.items()]
        versioned.publish(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), self.root)

    def _retire(self, folders: Iterable[str | None]) -> None:
        """Remove what the merge before replaced, and remember what this one did."""
        for folder in self._replaced:
            versioned.remove(self.spark, f"{self.root}/{folder}")
            self._own.discard(folder)
        self._replaced = [folder for folder in folders if folder in self._own]

    def replace(self, rows: DataFrame, buckets: int = BUCKETS) -> None:
        """Make ``rows`` the whole table."""
        written = self._write(rows, buckets)
        self._publish({bucket: (written.get(bucket), rows.schema.json()) for bucket in range(buckets)}, [])

    def read(self) -> DataFrame:
        """The table as last published."""
        manifest, merges = self._published()
        return self._current([folder for folder, _ in manifest.values()], merges, _schema(manifest))

    def merge(self, arrived: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        """Replace the rows of the arrived keys by ``combine(their rows, arrived)``; return their rows before and after.

        ``combine`` must keep the table's columns, and rows must keep their
        key. Rows of other keys may be among those that it gets and that are
        returned. ``arrived`` is read twice. Both results can be read until
        the next merge.
        """
        manifest, merges = self._published()
        schema, name = _schema(manifest), f"data/{uuid.uuid4().hex}"
        folders = {bucket: folder for bucket, (folder, _) in manifest.items()}
        (arrived.select(F.col(self.key).cast(schema[self.key].dataType)).distinct()
         .withColumn("_merge", F.lit(len(merges))).write.parquet(f"{self.root}/{name}/keys"))
        self._own |= {name, f"{name}/before"}
        keys = self._load([f"{name}/keys"], StructType([schema[self.key]]))
        count = keys.count()
        if not count:
            self._retire([name])
            return keys.sparkSession.createDataFrame([], schema), keys.sparkSession.createDataFrame([], schema)
        waiting = self._load([f"{merge}/keys" for merge in merges], keys.schema).count()
        if waiting + count > self.most_keys or len(merges) >= self.most_merges:
            return self._rewrite(manifest, [*merges, name], arrived, combine)
        self._current(folders.values(), merges, schema, keys).write.parquet(f"{self.root}/{name}/before")
        before = self._load([f"{name}/before"], schema)
        (combine(before, arrived).withColumn("_merge", F.lit(len(merges)))
         .write.option("compression", "snappy").parquet(f"{self.root}/{name}/rows"))
        self._publish(manifest, [*merges, name])
        self._retire([f"{name}/before"])
        return before, self._load([f"{name}/rows"], schema)

    def _rewrite(self, manifest: dict[int, tuple[str | None, str]], merges: list[str], arrived: DataFrame,
                 combine: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        """Merge by writing anew all buckets with keys of ``merges``, the last of which is only now arriving."""
        schema = _schema(manifest)
        keys = self._load([f"{merge}/keys" for merge in merges], StructType([schema[self.key]]))
        touched = [row[0] for row in keys.select(self._place(len(manifest))).distinct().collect()]
        old = [manifest[bucket][0] for bucket in touched]
        before = self._current(old, merges[:-1], schema)
        written = self._write(combine(before, arrived), len(manifest))
        new = {bucket: (written.get(bucket), manifest[bucket][1]) for bucket in touched}
        self._publish({**manifest, **new}, [])
        self._retire([*old, *merges])
        return before, self._load([folder for folder, _ in new.values()], schema)


def _schema(manifest: dict[int, tuple[str | None, str]]) -> StructType:
    return StructType.fromJson(json.loads(manifest[0][1]))
