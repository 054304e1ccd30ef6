"""Exact duplicates found with compressed radix trees of whole texts.

Every scan task inserts its texts into a radix tree and numbers the distinct
ones, so that a text copied a million times leaves the task once. The
distinct texts then go to the partition that owns their length and content
hash, where a second tree decides equality byte by byte and each end node
holds the row that stays. No hash decides equality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TREE_BYTES = 96 << 20
"""Text bytes that one tree may hold before it gives up a part of itself."""
NODE_BYTES = 300
"""What a node costs in memory besides its text."""

_LOCAL = "slot long, row long, id long, n long, text string, text_key long"
_OWNED = "slot long, keep_row long, keep_id long, group_size long, text_sha256 string"


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, value=None):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.value = value


def _shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """A compressed radix tree from byte strings to values."""

    def __init__(self):
        self.root = _Node(b"")
        self.n_bytes = 0

    def end_node(self, text: bytes) -> _Node:
        """The node at which ``text`` ends, made where it is missing."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.n_bytes += len(child.label) + NODE_BYTES
                return child
            if not text.startswith(child.label, at):
                shared = _shared_length(child.label, text[at:at + len(child.label)])
                upper = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                self.n_bytes += NODE_BYTES
                child = upper
            node, at = child, at + len(child.label)
        return node

    def take(self) -> Iterator[tuple[bytes, object]]:
        """Remove and yield all texts with their values."""
        root, self.root, self.n_bytes = self.root, _Node(b""), 0
        yield from _walk(root, b"")

    def take_largest_branch(self) -> Iterator[tuple[bytes, object]]:
        """Remove the largest subtree below the first fork and yield its texts with their values."""
        node, prefix = self.root, b""
        while len(node.children) == 1 and node.value is None:
            node = next(iter(node.children.values()))
            prefix += node.label
        if not node.children:
            yield from self.take()
            return
        sizes = {first: _size(child) for first, child in node.children.items()}
        first = max(sizes, key=sizes.get)
        child = node.children.pop(first)
        self.n_bytes -= sizes[first]
        yield from _walk(child, prefix)


def _size(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        total += len(node.label) + NODE_BYTES
        stack.extend(node.children.values())
    return total


def _walk(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, object]]:
    stack = [(top, prefix)]
    while stack:
        node, before = stack.pop()
        text = before + node.label
        if node.value is not None:
            yield text, node.value
        stack.extend((child, text) for child in node.children.values())


def _better(a: tuple, b: tuple, largest: bool) -> bool:
    """Whether (id, row) ``a`` stays rather than ``b``: by id, null last, then the earlier row."""
    if a[0] == b[0]:
        return a[1] < b[1]
    if a[0] is None or b[0] is None:
        return b[0] is None
    return (a[0] > b[0]) == largest


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _number_texts(largest: bool, tree_bytes: int):
    """A task's rows, each with the number of its text; each distinct text once, with its best row."""
    names = ["slot", "row", "id", "n", "text", "text_key"]
    types = [pa.int64()] * 4 + [pa.string(), pa.int64()]

    def held(items: Iterable[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, (slot, best, n) in items:
            rows.append((slot, best[1], best[0], n, text.decode(), None))
            size += len(text)
            if size > 4 << 20:
                yield _batch(rows, names, types)
                rows, size = [], 0
        if rows:
            yield _batch(rows, names, types)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = RadixTree()
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            members = []
            for doc_id, text, key in zip(*(batch[c].to_pylist() for c in ("id", "text", "text_key"))):
                at += 1
                node = tree.end_node(text.encode())
                if node.value is None:
                    node.value = [at, (doc_id, at), 0]
                value = node.value
                value[2] += 1
                if _better((doc_id, at), value[1], largest):
                    value[1] = (doc_id, at)
                members.append((value[0], at, doc_id, None, None, key))
                if tree.n_bytes > tree_bytes:
                    yield from held(tree.take_largest_branch())
            yield _batch(members, names, types)
        yield from held(tree.take())

    return number


def _own_texts(largest: bool, tree_bytes: int):
    """For the texts of an owning partition, ordered by length and hash: the row that stays for each number."""
    names = ["slot", "keep_row", "keep_id", "group_size", "text_sha256"]
    types = [pa.int64()] * 4 + [pa.string()]

    def decided(tree: RadixTree) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, (slots, best, n, digest) in tree.take():
            rows.extend((slot, best[1], best[0], n, digest) for slot in slots)
        if rows:
            yield _batch(rows, names, types)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, last = RadixTree(), None
        for batch in batches:
            for slot, row, doc_id, n, text, length, key, digest in zip(*(batch[c].to_pylist() for c in (
                    "slot", "row", "id", "n", "text", "length", "hash", "digest"))):
                if (length, key) != last and tree.n_bytes > tree_bytes:
                    yield from decided(tree)  # no later text can equal one of these
                last = (length, key)
                node = tree.end_node(text.encode())
                if node.value is None:
                    node.value = [[], (doc_id, row), 0, digest]
                value = node.value
                value[0].append(slot)
                value[2] += n
                if _better((doc_id, row), value[1], largest):
                    value[1] = (doc_id, row)
        yield from decided(tree)

    return own


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "largest", tree_bytes: int = TREE_BYTES) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A to Z.

    Returns one row per input row: the id column, ``keep_id`` (id of the row
    that stays, the group's largest or smallest as ``keep`` says),
    ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text) and
    ``text_key`` (a hash of the id and the text as they are).

    A null text counts as empty, and empty texts equal each other. A null id
    stays only if its whole group has none. Of rows that repeat an id and a
    text exactly one is kept. Other columns are not read; an empty table gives
    an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    largest = keep == "largest"
    text = F.translate(F.coalesce(F.col(text_column).cast("string"), F.lit("")), UPPER, UPPER.lower())
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"),
                       F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string")).alias("text_key"))
    local = stored(rows.mapInArrow(_number_texts(largest, tree_bytes), _LOCAL), "distinct-texts")
    owned = (local.where("text IS NOT NULL")
             .withColumns({"length": F.octet_length("text"), "hash": F.xxhash64("text"),
                           "digest": F.sha2(F.col("text").cast("binary"), 256)})
             .repartition("length", "hash").sortWithinPartitions("length", "hash")
             .mapInArrow(_own_texts(largest, tree_bytes), _OWNED))
    return (local.where("text IS NULL").select("slot", "row", "id", "text_key").join(owned, "slot")
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "text_key"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays; the newest (largest id) of equal texts does."""
    return exact_copies(read_table(spark, data_dir, "documents"))
