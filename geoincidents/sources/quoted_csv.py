"""Parallel reading of CSV files whose quoted fields hold line breaks.

Spark reads such a file in one task, since a range of it does not show
whether it starts inside quotes. Here every range of lines first reports
whether its number of quotes is odd. Adding these up along each file tells
for all ranges how they start. Then every range puts its lines together to
records, and the few records that cross from one range to the next are joined
from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoincidents.session import fresh_folder, ship_package

OUTSIDE, INSIDE, FILE_START = 0, 1, 2
"""How a range of lines starts."""
WHOLE, FIRST, CLOSING, MIDDLE, OPEN = range(5)
"""What a row holds: a record, the first one of a file, or the end, an inner part or the beginning of one."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files, each with the range that Spark reads it in; a range's lines come in order."""
    # Named, the line feed is the only separator, and carriage returns stay in the text.
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _ranges(lines: DataFrame) -> DataFrame:
    """One row for each range: ``file``, ``start``, its number ``range``, how it starts, and whether it ends inside quotes."""
    quotes = F.sum(F.octet_length("value") - F.octet_length(F.translate("value", '"', ""))) % 2
    along = Window.partitionBy("file").orderBy("start")
    ends = F.sum("odd").over(along) % 2
    found = (lines.groupBy("file", "start").agg(quotes.alias("odd"))
             .select("file", "start", F.xxhash64("file", "start").alias("range"), (ends == 1).alias("ends_inside"),
                     F.when(F.row_number().over(along) == 1, FILE_START)
                     .otherwise((ends + F.col("odd")) % 2).cast("int").alias("state")))
    path = fresh_folder(lines.sparkSession, "csv-ranges")
    found.write.parquet(path)
    return lines.sparkSession.read.schema(found.schema).parquet(path)


def _row_batch(number: int, kinds: np.ndarray, records: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(records), number)), pa.array(kinds.astype(np.int32)), records],
                                      ["range", "kind", "record"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the lines of each range together to records and parts of records."""
    number, odd, kind, held = None, 0, WHOLE, []

    def rest() -> Iterator[pa.RecordBatch]:
        if held:
            lines = pa.concat_arrays(held)
            record = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")
            yield _row_batch(number, np.array([MIDDLE if kind == CLOSING else OPEN]), record)

    for batch in batches:
        numbers, states = batch["range"].to_numpy(), batch["state"].to_numpy()
        edges = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True]) if len(numbers) else []
        for start, end in zip(edges[:-1], edges[1:]):
            if numbers[start] != number:
                yield from rest()
                number, odd, held = int(numbers[start]), int(states[start] == INSIDE), []
                kind = {OUTSIDE: WHOLE, INSIDE: CLOSING, FILE_START: FIRST}[int(states[start])]
            lines = batch["value"].slice(start, end - start)
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + odd
            odd = int(quotes[-1] % 2)
            held.append(lines)
            ends = np.flatnonzero(quotes % 2 == 0)
            if len(ends):
                every = pa.concat_arrays(held)
                offsets = np.r_[0, ends + len(every) - len(lines) + 1].astype(np.int32)
                kinds = np.full(len(ends), WHOLE)
                kinds[0], kind = kind, WHOLE
                yield _row_batch(number, kinds, pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), every), "\n"))
                held = [every.slice(offsets[-1])] if offsets[-1] < len(every) else []
    yield from rest()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as ``record``, without each file's header; blank lines are left out.

    Quotes must only enclose fields or, doubled, stand inside enclosed ones.
    A record whose quotes are not closed by the end of its file is dropped.
    """
    ship_package(spark)
    lines = _lines(spark, path)
    ranges = _ranges(lines)

    def joined(chosen: DataFrame) -> DataFrame:
        # One row for each range that Spark planned, so this is smaller than the plan, and lines keep their order.
        return (lines.join(F.broadcast(chosen.select("file", "start", "range", "state")), ["file", "start"])
                .select("range", "state", "value").mapInArrow(_join_lines, "range long, kind int, record string"))

    crossing = ranges.where((F.col("state") == INSIDE) | F.col("ends_inside"))
    pieces = joined(crossing).where(F.col("kind") > FIRST).join(ranges.select("range", "file", "start"), "range")
    along = Window.partitionBy("file").orderBy("start", "kind")
    across = (pieces.withColumn("number", F.count_if(F.col("kind") == OPEN).over(along))
              .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "record"))).alias("parts"))
              .where(F.exists("parts", lambda part: part["kind"] == CLOSING))
              .select(F.array_join(F.col("parts.record"), "\n").alias("record")))
    records = joined(ranges).where(F.col("kind") == WHOLE).select("record").union(across)
    return (records.select(F.regexp_replace("record", r"\r\z", "").alias("record"))  # of line ends with two characters
            .where("record <> ''"))


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated files with a header and quoted fields of any content, every column as text.

    All files have the first one's header. Records with another number of
    fields are dropped. A field with nothing in it is null, and a quoted empty
    one is an empty text. Large files are read by many tasks.
    """
    names = spark.read.option("header", "true").csv(path).columns
    fields = ", ".join(f"c{n} string" for n in range(len(names)))
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad",
               "nullValue": "\u0000"}  # Spark's own null value, "", would take empty texts too
    # As rows of a generator the fields stay together; otherwise Spark parses a record anew for every use in a filter.
    parsed = read_records(spark, path).select(F.inline(F.array(F.from_csv("record", f"{fields}, bad string", options))))
    return parsed.where("bad IS NULL").select(*(F.col(f"c{n}").alias(name) for n, name in enumerate(names)))
