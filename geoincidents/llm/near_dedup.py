"""Near duplicates by MinHash: texts that share most of their word shingles.

A text's signature holds the minima of many universal hash functions over its
shingles. Texts whose signatures agree in a whole band meet in a bucket.

Buckets are searched so that a large group of copies is never paired with
itself. First every text is compared with one text that leads most of its
buckets, which joins most groups. Texts left outside their bucket's largest
component are compared with further leaders from it while that saves pairs.
At last all members of different components that still share buckets are
compared with each other, so no link is lost. Signatures choose the pairs, and
the full shingle sets confirm them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.components import connected_components
from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 48
BAND_ROWS = 5
AGREEING_BANDS = 2
"""Bands in which a pair must agree. At a similarity of 0.8 one pair in 7 million agrees in fewer."""
MARGIN = 5.5
"""Standard deviations by which a signature's estimate may fall short before a pair is dropped."""
PAIRS_PER_MEMBER = 0.5
"""While buckets would give more pairs than this for each member, further leaders are tried first."""
CACHED_WORDS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.cache: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        value = self.cache[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def __call__(self, text: str) -> np.ndarray:
        """The distinct shingles; a text with fewer words than a shingle is one, an empty one has none."""
        # Of bytes, these two take exactly A to Z, and white space.
        words = text.encode().lower().split()
        known = self.cache.get
        hashes = np.array([known(word) or self._hash(word) for word in words], np.uint64)
        n = max(1, len(hashes) - self.words + 1) if len(hashes) else 0
        shingles = np.full(n, min(len(hashes), self.words), np.uint64)
        for i in range(min(len(hashes), self.words)):
            shingles = _mixed(shingles * _ODD + hashes[i:i + n])
        return np.unique(shingles)


def signature(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """For each hash function ``(factor * x + term) >> 32`` its least value over the shingles."""
    least = np.full(len(factors), 2 ** 32 - 1, np.uint64)
    for at in range(0, len(shingles), 64):  # a part that stays in the cache
        values = (shingles[at:at + 64, None] * factors + terms) >> np.uint64(32)
        np.minimum(least, values.min(axis=0), out=least)
    return least.astype(np.uint32)


_SIGNED = "row long, id long, text_key long, n_shingles long, node long, bands array<long>, minima binary"
_SETS = "node long, leader long, shingles array<long>, minima binary"


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))


def _node(shingles: np.ndarray) -> int:
    """The number of a shingle set: 64 bits of a digest over all of it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sign(shingle_words: int, bands: int, band_rows: int, seed: int):
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 2 ** 63, bands * band_rows, np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draw.integers(0, 2 ** 63, bands * band_rows, np.uint64)
    columns = {"row": pa.int64(), "id": pa.int64(), "text_key": pa.int64(), "n_shingles": pa.int64(), "node": pa.int64(),
               "bands": pa.list_(pa.int64()), "minima": pa.binary()}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, row = Shingler(shingle_words), TaskContext.get().partitionId() << 33
        numbers, seen = np.arange(bands, dtype=np.uint64), set()
        for batch in batches:
            out = []
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("id", "text_key", "text"))):
                row += 1
                shingles = shingler(text)
                node = _node(shingles) if len(shingles) else None
                if node is None or node in seen:
                    out.append((row, doc_id, key, len(shingles), node, None, None))
                    continue
                seen.add(node)  # a task signs each set once
                minima = signature(shingles, factors, terms)
                keys = numbers.copy()
                for part in minima.reshape(bands, band_rows).T:
                    keys = _mixed(keys * _ODD + part)
                # The lowest byte of each minimum is enough to estimate the similarity.
                out.append((row, doc_id, key, len(shingles), node, keys.view(np.int64), minima.astype(np.uint8).tobytes()))
            if out:
                yield _batch(out, columns)
    return sign


def _shingle_sets(shingle_words: int):
    columns = {"node": pa.int64(), "leader": pa.int64(), "shingles": pa.list_(pa.int64()), "minima": pa.binary()}

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(shingle_words), set()
        for batch in batches:
            out = []
            for node, leader, text, minima in zip(*(batch[c].to_pylist() for c in ("node", "leader", "text", "minima"))):
                if node not in seen:
                    seen.add(node)
                    out.append((node, leader, shingler(text).view(np.int64), minima))
            if out:
                yield _batch(out, columns)
    return sets


def _agreeing(percent: float, margin: float):
    """Keep the pairs whose signatures allow the similarity."""
    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                        for c in ("minima_a", "minima_b"))
                goal = percent / 100
                least = goal - margin * np.sqrt(goal * (1 - goal) / a.shape[1])
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))
    return agreeing


def _alike(a: str, b: str, percent: float) -> Column:
    """Whether two shingle sets have the similarity; sizes that rule it out are tried first."""
    sizes = F.size(a), F.size(b)
    shared = F.size(F.array_intersect(a, b))
    possible = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return F.when(possible, 100 * shared >= percent * (sizes[0] + sizes[1] - shared)).otherwise(False)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: float = SIMILARITY_PERCENT,
                    bands: int = BANDS, band_rows: int = BAND_ROWS, seed: int = 11,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by near equality.

    A document's set holds its distinct shingles of ``shingle_words`` words (A
    to Z lower-cased, split at ASCII white space); with fewer words the whole
    sequence is the only shingle. Documents are linked if their sets' Jaccard
    similarity is at least ``percent``.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id of the group), ``kept`` (true for one row
    of each group, that with this id) and ``text_key`` (a hash of the id and
    the text). Texts without words, null ones
    included, are linked with nothing and kept. A null id counts as larger
    than all others. Of rows that repeat an id and a text one is kept. Other
    columns are not read.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.xxhash64(F.col(id_column).cast("long"), text).alias("text_key"))
    signed = stored(rows.mapInArrow(_sign(shingle_words, bands, band_rows, seed), _SIGNED), "signatures")

    # Members of the buckets that hold two sets or more.
    members = signed.select("node", F.explode("bands").alias("band"))
    several = (members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("size"))
               .where("first <> last").select("band", "size"))
    shared = stored(members.join(several, "band").distinct(), "buckets")
    # A set that meets many others stands near the middle of its group, and most of the group is like it.
    central = stored(shared.groupBy("node").agg(F.sum("size").alias("weight")), "set-weights")
    shared = stored(shared.select("band", "node").join(_leaders(shared, central, 0), "band"), "led-buckets")

    # The sets of all members, each with the leader that it meets most often.
    met = shared.where("node <> leader").groupBy("node", "leader").count()
    met = met.groupBy("node").agg(F.max(F.struct("count", "leader")).alias("most"))
    found = (shared.select("node").distinct().join(met, "node", "left")
             .select("node", F.when(F.col("most.count") >= AGREEING_BANDS, F.col("most.leader")).alias("leader")))
    wanted = stored(signed.where("bands IS NOT NULL").select("node", "text_key", "minima").join(found, "node"), "wanted-sets")
    sets = stored(rows.select("text_key", "text").join(wanted, "text_key").mapInArrow(_shingle_sets(shingle_words), _SETS), "shingle-sets")

    led = sets.where("leader IS NOT NULL").select("node", "leader", "shingles")
    leading = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others"))
    components = connected_components(led.join(leading, "leader").where(_alike("shingles", "others", percent))
                                      .select(F.col("node").alias("a"), F.col("leader").alias("b")))
    joined = _join_across(shared.select("band", "node"), central, components, sets, percent)

    named = (signed.select("row", "id", "text_key", "n_shingles", "node").join(joined, "node", "left")
             .withColumn("group", F.struct(F.when(F.col("node").isNull(), F.col("row")).alias("alone"),
                                           F.coalesce("component", "node").alias("component"))))
    named = named.select("row", "id", "text_key", "n_shingles", F.xxhash64("group").alias("group"))
    least = named.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("least"))
    return named.join(least, "group").select(
        F.col("id").alias(id_column), "n_shingles", F.col("least.id").alias("component_id"),
        (F.col("row") == F.col("least.row")).alias("kept"), "text_key")


def _leaders(buckets: DataFrame, central: DataFrame, turn: int) -> DataFrame:
    """A leader near the middle for each bucket, another one each ``turn``."""
    draw = 1 + turn * F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(1000)) / 1000
    return (buckets.join(central, "node").groupBy("band")
            .agg(F.max(F.struct((F.col("weight") * draw).alias("weight"), "node")).alias("most"))
            .select("band", F.col("most.node").alias("leader")))


def _widened(components: DataFrame, pairs: DataFrame, sets: DataFrame, percent: float) -> tuple[DataFrame, bool]:
    """The components after joining those whose sets in ``pairs`` (a, b) are alike, and whether any were."""
    full = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}"))
    of = lambda side: components.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    alike = pairs.join(full("a"), "a").join(full("b"), "b").where(_alike("set_a", "set_b", percent)).select("a", "b")
    links = stored(alike.join(of("a"), "a", "left").join(of("b"), "b", "left")
                   .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")), "new-links")
    if links.isEmpty():
        return components, False
    wider = connected_components(links)
    renamed = wider.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    return stored(components.join(renamed, "component", "left")
                  .select("node", F.coalesce("wider", "component").alias("component"))
                  .union(wider.join(components, "node", "left_anti")), "components"), True


def _join_across(buckets: DataFrame, central: DataFrame, components: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """Join the components that are linked through any bucket."""
    n_members, turn, going = buckets.count(), 0, True
    while True:
        labelled = stored(buckets.join(components, "node", "left")
                          .select("band", "node", F.coalesce("component", "node").alias("component")), "labelled-buckets")
        # Buckets within one component have nothing more to tell.
        mains = (labelled.groupBy("band", "component").count().groupBy("band")
                 .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("size"))
                 .where(F.col("size") > F.col("most.count"))
                 .select("band", F.col("most.component").alias("main"), "size", (F.col("size") - F.col("most.count")).alias("n_outside")))
        mixed = stored(labelled.join(mains, "band"), "mixed-buckets")
        outside = mixed.where("component <> main").select("band", F.col("node").alias("a"), F.col("component").alias("of_a"))
        n_pairs = mixed.where("component <> main").agg(F.sum("size")).first()[0] or 0
        if not going or n_pairs <= PAIRS_PER_MEMBER * n_members:
            break
        turn += 1
        leaders = _leaders(mixed.where("component = main"), central, turn).withColumnRenamed("leader", "b")
        met = outside.join(leaders, "band").groupBy("a", "b").count().where(F.col("count") >= AGREEING_BANDS)
        pairs = met.groupBy("a").agg(F.max(F.struct("count", "b")).alias("most")).select("a", F.col("most.b").alias("b"))
        components, going = _widened(components, pairs, sets, percent)

    other = mixed.select("band", F.col("node").alias("b"), F.col("component").alias("of_b"), "main")
    met = (outside.join(other, "band")
           .where((F.col("of_a") != F.col("of_b")) & ((F.col("of_b") == F.col("main")) | (F.col("a") < F.col("b"))))
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
           .groupBy("a", "b").count().where(F.col("count") >= AGREEING_BANDS))
    minima = lambda side: sets.select(F.col("node").alias(side), F.col("minima").alias(f"minima_{side}"))
    likely = stored(met.select("a", "b").join(minima("a"), "a").join(minima("b"), "b")
                    .mapInArrow(_agreeing(percent, MARGIN), "a long, b long"), "likely-pairs")
    return _widened(components, likely, sets, percent)[0]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
