"""Packing tokenised documents into sequences of a fixed length.

Lots of pieces are first packed best-fit, longest first. Sequences that are
nearly full are final; all others go on as items to the next level, where
groups of lots pack them again, until one group is left or none fits another.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
LOT_PIECES = 200_000
"""Pieces that are packed together, which bounds a task's memory."""
NEARLY_FULL = 0.99
"""Sequences filled to this share are final; the room in them is hardly ever worth another round."""
LOT_BITS = 20
"""Each lot numbers its sequences within 2 ** LOT_BITS numbers, so a number tells the lot."""
FAN_IN = 16
CACHED_WORDS = 1_000_000
PART_CHARS = 1_000_000

_PIECES = "row long, id long, piece int, start long, length long, ids_crc32 long"
_PLACES = "row long, piece int, sequence long, offset long, fill long"
_MOVES = "sequence long, into long, shift long, fill long, node long"


def _parts(rows: Iterable[tuple[object, str]]) -> Iterator[list[tuple[object, str]]]:
    """Rows in parts of bounded text, whose new words are encoded together."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[1])
        if size > PART_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple:
    """A worker's tokenizer and the words it has encoded, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json), {}


def _token_pieces(tokenizer_json: str, end_token: int, capacity: int):
    """For each text: its pieces with their token counts and checksums.

    White space separates tokens, so a text's ids are those of its words in
    order, and each distinct word is encoded once.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = _encoder(tokenizer_json)
        end = struct.pack("<I", end_token)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids_and_texts = zip(batch["id"].to_pylist(), batch["text"].to_pylist())
            out = []
            for part in _parts(ids_and_texts):
                split = [(doc_id, text.replace("\n", " ").split(" ")) for doc_id, text in part]
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                new = list(set().union(*(words for _, words in split)).difference(cache))
                for word, code in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    cache[word] = struct.pack(f"<{len(code.ids)}I", *code.ids)
                for doc_id, words in split:
                    row += 1
                    ids = b"".join(map(cache.__getitem__, words)) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        out.append((row, doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                    ["row", "id", "piece", "start", "length", "ids_crc32"])
    return pieces


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise texts and cut those over ``capacity`` tokens: row, id, piece, start, length, ids_crc32."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    return rows.mapInArrow(_token_pieces(tokenizer_json, end_token, capacity), _PIECES)


def best_fit(lengths: Iterable[tuple[int, object]], capacity: int) -> list[tuple[int, list[tuple[object, int]]]]:
    """Pack (length, item) pairs, longest first, each where the least room is left.

    Returns for each bin its fill and its items with their offsets.
    """
    bins: list[tuple[int, list[tuple[object, int]]]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has r free places
    for length, item in sorted(lengths, key=lambda x: -x[0]):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            fill, items = bins[at]
        else:
            at, fill, items = len(bins), 0, []
            bins.append((0, items))
        items.append((item, fill))
        bins[at] = (fill + length, items)
        room = capacity - fill - length
        by_room[room].append(at)
        rooms |= 1 << room
    return bins


def _open_fill(fill: int, capacity: int) -> int | None:
    """The fill of a sequence that goes on to the next level."""
    return fill if fill < NEARLY_FULL * capacity else None


def _pack_pieces(capacity: int, lot: int):
    """Places of a partition's pieces; the row that starts an underfull sequence also has its fill."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33

        def placed(items: list) -> pd.DataFrame:
            nonlocal number
            rows = []
            for at, (fill, members) in enumerate(best_fit(items, capacity), number):
                rows.extend((row, piece, at, offset, None if offset else _open_fill(fill, capacity)) for (row, piece), offset in members)
            number += 1 << LOT_BITS
            return pd.DataFrame(rows, columns=["row", "piece", "sequence", "offset", "fill"]).astype({"fill": "Int64"})

        held: list = []
        for frame in frames:
            held.extend(zip(frame["length"].tolist(), zip(frame["row"].tolist(), frame["piece"].tolist())))
            while len(held) >= lot:
                yield placed(held[:lot])
                held = held[lot:]
        if held:
            yield placed(held)
    return pack


def _merge_sequences(capacity: int):
    """Pack a group's underfull sequences into each other, as items that stay whole."""
    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = [(sequence, members[0][0], offset, None if offset else _open_fill(fill, capacity), key[0])
                for fill, members in best_fit(zip(group["fill"].tolist(), group["sequence"].tolist()), capacity)
                for sequence, offset in members]
        return pd.DataFrame(rows, columns=["sequence", "into", "shift", "fill", "node"]).astype({"fill": "Int64"})
    return merge


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lot: int = LOT_PIECES, fan_in: int = FAN_IN) -> DataFrame:
    """Give every row of ``pieces`` (see ``token_pieces``) a ``sequence_id`` and an ``offset`` in it.

    No sequence exceeds ``capacity`` and none has gaps. At most about ``lot``
    items are packed together; where more are underfull, they stay in several
    groups, dealt anew in each round. ``pieces`` is read more than once: store
    it first.
    """
    spread = pieces.select("row", "piece", "length").repartition(F.xxhash64("row", "piece"))
    places = stored(spread.mapInPandas(_pack_pieces(capacity, lot), _PLACES), "packed-pieces")
    packed = places.select("row", "piece", "sequence", "offset")
    waiting = places.where("fill IS NOT NULL").select("sequence", "fill", F.shiftright("sequence", LOT_BITS).alias("node"))
    left, groups = waiting.agg(F.count("*"), F.countDistinct("node")).first()
    before = left + 1
    while groups > 1 and (left < before or left <= lot):
        fewer = max(-(-groups // fan_in), -(-left // lot))
        # Dealt out one by one, and otherwise than in the round before, so that groups are of even size.
        moves = stored(waiting.withColumn("node", F.pmod(F.xxhash64("sequence", F.lit(left)), F.lit(fewer))).groupBy("node")
                       .applyInPandas(_merge_sequences(capacity), _MOVES), "merged-sequences")
        packed = (packed.join(moves.select("sequence", "into", "shift"), "sequence", "left")
                  .select("row", "piece", F.coalesce("into", "sequence").alias("sequence"),
                          (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))
        waiting = moves.where("fill IS NOT NULL").select(F.col("into").alias("sequence"), "fill", "node")
        before = left
        left, groups = waiting.agg(F.count("*"), F.countDistinct("node")).first()
    return pieces.join(packed.withColumnRenamed("sequence", "sequence_id"), ["row", "piece"])


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens
    never span white space. Every document ends with ``end_token``; only a
    longer one is cut, into pieces of ``capacity``. Returns one row per piece:
    the id column, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``.

    A null text counts as empty and is packed as the end token alone. Null and
    repeated ids are packed like others, each row by itself. Other columns are
    not read; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, capacity, end_token, id_column, text_column), "token-pieces")
    return (pack_pieces(pieces, capacity)
            .select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
