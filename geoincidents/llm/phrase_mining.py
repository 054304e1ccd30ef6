"""Phrase collocations by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, over and over. Single
words are counted from the start. A longer phrase is counted from the scan
after both phrases that it has without its last or first word reached the
threshold, and for one full cycle of shards. So all lengths are counted side
by side, instead of one length in each pass.

The scans run on word codes and hashes and keep a bit for every hash that
reached the threshold. Hashes that meet by chance only let more phrases
through. One last pass over the texts counts those that are left exactly.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoincidents.llm.storage import discard, stored
from geoincidents.sources.tables import read_table

LEAST = 100
LONGEST = 5
TOP = 2000
SHARDS = 3
FILTER_BITS = 24
"""The filter has 2 ** FILTER_BITS bits for each length, whatever the size of the corpus. A fuller one lets more through."""
CHUNK_BYTES = 1 << 20
"""Text that is cut into words at a time."""
CODED_WORDS = 4096
"""Words of a stored row; only a longer document makes a larger one."""
COUNTED_WORDS = 1_000_000
"""Words whose phrases are counted together before they are sent."""
CACHED_WORDS = 200_000
HELD_PHRASES = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BUCKET = 1 << 15  # bits of one row of Spark's bitmaps

# Upper case becomes lower case, a tab a space, and what separates pieces a line feed.
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\v\f\r", bytes(range(97, 123)) + b" " + b"\n" * 10)


def cut_words(text: bytes) -> list[bytes]:
    """The words of a text in order, with a line feed between pieces."""
    return list(filter(None, text.translate(_LETTERS).replace(b"\n", b" \n ").split(b" ")))


class Coder:
    """Turns words into 32-bit codes, other ones for each language; 0 stands between pieces."""

    def __init__(self):
        self.known: dict[str, dict[bytes, int]] = {}

    def __call__(self, lang: str, words: list[bytes]) -> np.ndarray:
        if sum(map(len, self.known.values())) > CACHED_WORDS:
            self.known.clear()
        known = self.known.setdefault(lang, {b"\n": 0})
        seed = hashlib.blake2b(lang.encode(), digest_size=16).digest()
        for word in set(words).difference(known):
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=4, salt=seed).digest(), "little") or 1
        return np.fromiter(map(known.__getitem__, words), np.uint32, len(words))


def _chunks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, bytes]]:
    """A batch's texts by language, joined into chunks of at least ``size`` bytes where there are enough."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for at in range(batch.num_rows):
        lang = batch["lang"][at].as_py()
        held.setdefault(lang, []).append(batch["text"][at].as_py())
        sizes[lang] += len(held[lang][-1])
        if sizes[lang] >= size:
            del sizes[lang]
            yield lang, b"\n".join(held.pop(lang))
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def _code(shards: int):
    """Coded words in rows of bounded size. A task's rows belong to one shard."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = Coder(), TaskContext.get().partitionId() % shards
        for batch in batches:
            rows = [coder(lang, cut_words(text)).tobytes() for lang, text in _chunks(batch, 6 * CODED_WORDS)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([shard] * len(rows), pa.int32()), pa.array(rows, pa.binary())], ["shard", "codes"])
    return code


class Filter:
    """For each length the hashes of phrases that reached the threshold, one bit each."""

    def __init__(self, bits: int, longest: int, members: np.ndarray | None = None):
        self.bits = bits
        self.members = np.zeros(longest << bits >> 3, np.uint8) if members is None else members

    def has(self, length: int, keys: np.ndarray) -> np.ndarray:
        places = (keys >> np.uint64(64 - self.bits)).astype(np.int64) + ((length - 1) << self.bits)
        return (self.members[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def phrase_keys(codes: np.ndarray, known: Filter, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the starts of phrases whose parts are known, their hashes, and those of both parts."""
    starts = np.flatnonzero(codes)
    keys = codes[starts].astype(np.uint64) * _ODD
    keys ^= keys >> np.uint64(29)
    keys *= _ODD
    yield 1, starts, keys, keys[:0]
    for length in range(2, longest + 1):
        part = known.has(length - 1, keys)
        starts, keys = starts[part], keys[part]
        both = np.flatnonzero(starts[1:] == starts[:-1] + 1)
        parts = np.stack([keys[both], keys[both + 1]])
        starts = starts[both]
        keys = (parts[0] ^ (parts[0] >> np.uint64(31))) * _ODD + parts[1]
        keys ^= keys >> np.uint64(32)
        keys *= _ODD
        yield length, starts, keys, parts


def _scan(known: Filter, fresh: Filter, longest: int, with_words: bool):
    """Count the phrases that became active within the last cycle."""
    def counted(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for length, _, keys, parts in phrase_keys(codes, known, longest):
            if length > 1:
                keys = keys[fresh.has(length - 1, parts[0]) | fresh.has(length - 1, parts[1])]
            elif not with_words:
                continue
            found, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), length, np.int32)), pa.array(found.view(np.int64)),
                                              pa.array(counts)], ["length", "key", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for codes in batch["codes"]:
                held += [np.frombuffer(codes.as_buffer(), np.uint32), np.zeros(1, np.uint32)]
                size += len(held[-2])
                if size >= COUNTED_WORDS:
                    yield from counted(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield from counted(np.concatenate(held))
    return scan


def _reached(counts: DataFrame, bits: int, longest: int) -> np.ndarray:
    """The filter bits of the phrases that reached the threshold in the last scan; their number is fixed."""
    place = F.shiftrightunsigned("key", 64 - bits) + F.shiftleft((F.col("length") - 1).cast("long"), bits)
    found = (counts.where("reached").select(place.alias("place"))
             .groupBy(F.floor(F.col("place") / _BUCKET).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.col("place") % _BUCKET).alias("bits")))
    members = np.zeros(max(longest << bits, _BUCKET) >> 3, np.uint8)
    for bucket, part in found.toLocalIterator():
        members[bucket * _BUCKET >> 3:(bucket + 1) * _BUCKET >> 3] = np.frombuffer(part, np.uint8)
    return members


def find_frequent(coded: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS,
                  bits: int = FILTER_BITS) -> Filter:
    """Scan the shards until every phrase that became active was counted for a full cycle."""
    spark = coded.sparkSession
    known, cycle, counts, step = Filter(bits, longest), [], None, 0
    while step < shards or any(part.any() for part in cycle):
        fresh = Filter(bits, longest, np.bitwise_or.reduce(cycle) if cycle else None)
        sent = spark.sparkContext.broadcast((known, fresh))

        def scan(batches, sent=sent, with_words=step < shards):
            return _scan(*sent.value, longest, with_words)(batches)

        now = (coded.where(F.col("shard") == step % shards).mapInArrow(scan, "length int, key long, n long")
               .withColumns({"before": F.lit(0).cast("long"), "first": F.lit(step)}))
        if counts is not None:
            # Phrases first met a cycle ago are complete.
            now = now.union(counts.where(F.col("first") > step - shards).select(
                "length", "key", F.lit(0).cast("long"), F.col("n"), "first"))
        merged = (now.groupBy("length", "key").agg(F.sum("n").alias("now"), F.sum("before").alias("before"), F.min("first").alias("first"))
                  .select("length", "key", (F.col("now") + F.col("before")).alias("n"), "first",
                          ((F.col("before") < least) & (F.col("now") + F.col("before") >= least)).alias("reached")))
        last, counts = counts, stored(merged, "phrase-counts")
        if last is not None:
            discard(last)
        sent.destroy()
        cycle = [*cycle[-shards + 1:], _reached(counts, bits, longest)] if shards > 1 else [_reached(counts, bits, longest)]
        known = Filter(bits, longest, known.members | cycle[-1])
        step += 1
    discard(counts)
    return known


def _count_exactly(sent, longest: int):
    """Occurrences by language of the phrases in the filter, and under the empty phrase those of all words."""
    def rows(held: Counter) -> pa.RecordBatch:
        keys = list(held)
        return pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in keys], pa.string()),
                                           pa.array([phrase.decode() for _, phrase in keys], pa.string()),
                                           pa.array(list(held.values()), pa.int64())], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, coder, held = sent.value, Coder(), Counter()
        for batch in batches:
            for lang, text in _chunks(batch, CHUNK_BYTES):
                words = cut_words(text)
                codes = coder(lang, words)
                held[lang, b""] += int(np.count_nonzero(codes))
                for length, starts, keys, _ in phrase_keys(codes, known, longest):
                    starts = starts[known.has(length, keys)]
                    phrases = zip(*(map(words.__getitem__, (starts + at).tolist()) for at in range(length)))
                    for phrase, n in Counter(phrases).items():
                        held[lang, b" ".join(phrase)] += n
                if len(held) > HELD_PHRASES:
                    yield rows(held)
                    held.clear()
        if held:
            yield rows(held)
    return count


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS,
                  lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words with ``least`` occurrences or more.

    Words are joined by spaces. The empty phrase has the number of all words.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"))
    coded = stored(rows.mapInArrow(_code(shards), "shard int, codes binary"), "coded-words")
    known = find_frequent(coded, least, longest, shards)
    discard(coded)
    sent = docs.sparkSession.sparkContext.broadcast(known)
    return (rows.mapInArrow(_count_exactly(sent, longest), "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, shards: int = SHARDS,
                      lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The phrases of each language whose words stand together most unexpectedly.

    A to Z are lower-cased; ``.,;:!?`` and line ends separate pieces, and
    spaces and tabs words. A phrase of 2 to ``longest`` words with ``a``
    occurrences, ``least`` or more, is cut after each word; with ``l`` and
    ``r`` occurrences of both parts and ``n`` words in the language a cut
    scores ``floor(1000 * a * n / (l * r))``. The lowest cut counts, of equal
    ones the first. A phrase that never occurs outside one longer phrase is
    left out. Returns ``lang, rank, phrase, a, l, r, n, score``, the ``top``
    phrases of each language; ties go to the more frequent one, then to the
    first in byte order.

    A null language is ``und``, null texts count as empty, repeated rows count
    each time, and other columns are not read. An empty table gives an empty
    result.
    """
    counts = stored(count_phrases(docs, least, longest, shards, lang_column, text_column), "frequent-phrases")
    words = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    long = words.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # Every shorter phrase inside a longer one, with the most frequent of these.
    inner = (long.where(F.size("words") > 2)
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("within")))
    kept = (long.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("within") < F.col("n"), F.lit(True)))
            .select("lang", "phrase", "words", F.col("n").alias("a")))

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    of = lambda phrase, name: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(name))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Decimals of 38 digits hold these products where longs do not.
    score = F.expr("1000BD * CAST(a AS decimal(17, 0)) * CAST(total AS decimal(17, 0))"
                   " div (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(19, 0)))")
    best = (scored.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
