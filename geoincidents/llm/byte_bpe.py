"""Byte-level BPE encoding and decoding with a finite-state transducer.

The merges of a vocabulary are compiled into a transducer that reads a word's
bytes once, from left to right. A state stands for all tokens that may be under
way, which the longest one determines; states and moves are made when a text
first needs them. At each place exactly one of the tokens that end there can
be the last of an encoding: a sequence of tokens is the BPE encoding of its
bytes if each two neighbours are that of theirs. Tokens under way reach back
only so far, so after a bounded lookahead all of them agree on the tokens
before, and these are written.

Decoding feeds the tokens' bytes, part by part, to an incremental UTF-8
decoder, which keeps an unfinished character for the next part.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.sources.tables import read_table

# How the rank files' public vocabularies cut a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
"""Encoded words that a worker keeps; then it starts anew."""
MOST_PAIRS = 1_000_000
"""Pairs of neighbours that a transducer remembers; then it starts anew."""
LOOKAHEAD = 256
"""Bytes after which the tokens that are certain are written. Shorter words are written at their end."""
BATCH_BYTES = 4 << 20
"""Ids or texts that are handed back at a time."""
DECODED_TOKENS = 1 << 16
"""Tokens that are decoded at a time."""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids from a rank file's content: one base64 token and its id a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


NEVER = 1 << 40
"""The rank of a pair that does not merge."""


class Transducer:
    """Encodes words by the ranks of their tokens; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begin = max(self.tokens) + 1
        """Stands before the first token of a word."""
        self.tokens[self.begin] = b""
        self.begun = {token[:n] for token in ranks for n in range(1, len(token))}
        self.merges: dict[bytes, tuple[list[int], list[bytes], list[bytes]]] = {b"": ([NEVER], [b""], [b""])}
        self.neighbours: dict[int, bool] = {}
        self.states = [b""]
        self.numbers = {b"": 0}
        self.moves: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}

    def _merges(self, token: bytes) -> tuple[list[int], list[bytes], list[bytes]]:
        """How a token's bytes merge by themselves: before each merge its rank, the first part and the last one.

        The lowest rank merges first, of equal ones the leftmost.
        """
        found = self.merges.get(token)
        if found is None:
            parts, ranks, first, last = [token[i:i + 1] for i in range(len(token))], [], [], []
            rank = 0
            while rank < NEVER:
                rank, at = min(((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                               default=(NEVER, 0))
                ranks.append(rank)
                first.append(parts[0])
                last.append(parts[-1])
                if rank < NEVER:
                    parts[at:at + 2] = [parts[at] + parts[at + 1]]
            found = self.merges[token] = ranks, first, last
        return found

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether merging the bytes of both gives these two tokens; ``before`` is empty at the beginning of a word."""
        left, _, ends = self._merges(before)
        right, starts, _ = self._merges(token)
        i = j = 0
        while True:
            # Both sides merge by themselves until a pair across their border comes first.
            across = self.ranks.get(ends[i] + starts[j], NEVER) if before else NEVER
            if across < left[i] and across <= right[j]:
                return False
            if left[i] == right[j] == NEVER:
                return ends[i] == before and starts[j] == token
            if left[i] <= right[j]:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Make the move from a state by a byte: the next state, and the length and id of each token that can end here."""
        read = self.states[state] + bytes((byte,))
        ended = tuple((len(read) - at, self.ranks[read[at:]]) for at in range(len(read)) if read[at:] in self.ranks)
        under_way = next((read[at:] for at in range(len(read)) if read[at:] in self.begun), b"")
        if under_way not in self.numbers:
            self.numbers[under_way] = len(self.states)
            self.states.append(under_way)
        move = self.moves[state << 8 | byte] = self.numbers[under_way], ended
        return move

    def _certain(self, state: int, ends: list[int]) -> int:
        """The last place that lies on the way to every place where a token under way can have started."""
        read, last = self.states[state], len(ends) - 1
        settled = last
        for length in range(1, len(read) + 1):
            at = last - length
            if read[-length:] in self.begun:
                while at != settled:
                    if at > settled:
                        at -= len(self.tokens[ends[at]])
                    else:
                        settled -= len(self.tokens[ends[settled]])
        return settled

    def _written(self, ends: list[int], at: int) -> list[int]:
        """The ids of the tokens on the way to a place."""
        ids = []
        while at:
            ids.append(ends[at])
            at -= len(self.tokens[ends[at]])
        return ids[::-1]

    def encode(self, word: bytes) -> list[int]:
        """The ids of a word of any length, in time proportional to it."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        if len(self.neighbours) > MOST_PAIRS:
            self.neighbours.clear()
        moves, neighbours = self.moves, self.neighbours
        ids: list[int] = []
        state, ends = 0, [self.begin]  # for each place since the last token written the token that ends there
        for byte in word:
            state, ended = moves.get(state << 8 | byte) or self._move(state, byte)
            for length, token in ended:
                if length <= len(ends):
                    pair = ends[-length] << 32 | token
                    follows = neighbours.get(pair)
                    if follows is None:
                        before = self.tokens[ends[-length]]
                        follows = neighbours[pair] = self._follows(before, self.tokens[token])
                    if follows:
                        ends.append(token)
                        break
            if len(ends) > LOOKAHEAD:
                settled = self._certain(state, ends)
                ids += self._written(ends, settled)
                del ends[:settled]
        return ids + self._written(ends, len(ends) - 1)


@functools.lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> tuple[Transducer, dict[str, bytes]]:
    """A worker's transducer and the words it has encoded, kept from task to task."""
    return Transducer(parse_ranks(rank_file)), {}


def _encode(rank_file: bytes, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, known = _encoder(rank_file)
        split = regex.compile(pattern).findall

        def ids(text: str) -> bytes:
            words = split(text)
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in set(words).difference(known):
                found = transducer.encode(word.encode())
                known[word] = struct.pack(f"<{len(found)}I", *found)
            return b"".join(map(known.__getitem__, words))

        for batch in batches:
            start, size, out = 0, 0, []
            for at in range(batch.num_rows):
                out.append(ids(batch["text"][at].as_py()))
                size += len(out[-1])
                if size >= BATCH_BYTES or at == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([batch["id"].slice(start, len(out)), pa.array(out, pa.binary())], ["id", "ids"])
                    start, size, out = at + 1, 0, []
    return encode


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: the id column and ``ids``, little-endian unsigned 32-bit token ids.

    ``rank_file`` is the content of a file of base64 tokens and ranks. The
    matches of ``pattern`` are encoded one by one, and special tokens count as
    ordinary text. A null text counts as empty and has no ids. Null ids and
    repeated rows are kept as they are, other columns are not read, and an
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    return (docs.select(F.col(id_column).cast("long").alias("id"), text)
            .mapInArrow(_encode(rank_file, pattern), "id long, ids binary").withColumnRenamed("id", id_column))


def decode_parts(parts: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Decode ids that arrive in parts. Bytes that are no UTF-8 become replacement characters."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield decoder.decode(b"".join(map(tokens.__getitem__, part.tolist())))
    yield decoder.decode(b"", final=True)


def _decode(rank_file: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
        for batch in batches:
            start, size, out = 0, 0, []
            for at in range(batch.num_rows):
                found = np.frombuffer(batch["ids"][at].as_py() or b"", "<u4")
                parts = (found[at:at + DECODED_TOKENS] for at in range(0, len(found), DECODED_TOKENS))
                out.append("".join(decode_parts(parts, tokens)))
                size += len(out[-1])
                if size >= BATCH_BYTES or at == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([*batch.slice(start, len(out)).columns, pa.array(out, pa.string())],
                                                     [*batch.schema.names, "text"])
                    start, size, out = at + 1, 0, []
    return decode


def decode_texts(encoded: DataFrame, rank_file: bytes, id_column: str = "doc_id") -> DataFrame:
    """Decode the result of ``encode_texts``: the id column, ``ids`` and ``text``. Null ``ids`` give an empty text."""
    return (encoded.select(F.col(id_column).alias("id"), "ids")
            .mapInArrow(_decode(rank_file), "id long, ids binary, text string").withColumnRenamed("id", id_column))


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number and digest of its tokens, and the digest of what they decode to."""
    ranks = read_ranks()
    decoded = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
