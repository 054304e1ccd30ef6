"""Removal of repeated passages with suffix arrays.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Equal strings are found in four steps:

1. Every 50-byte string has an anchor, the part of 28 bytes in it with the
   least hash. Equal strings have equal anchors, so only anchors that several
   documents share are looked at further.
2. What surrounds such an anchor is first compared by digests of 64 bits, next
   to those of the anchor. Where they agree, all but the first are repeats.
3. Surroundings that differ go to the partition that owns their anchor. There
   they form shards; a suffix array of each shard brings equal strings
   together, and common prefixes tell where they end. Shards of one anchor are
   merged by binary search.
4. The strings found earlier elsewhere become spans, which are cut out.

What a task can decide among its own documents it does not send, so a
passage that a third of all documents share costs one row for each batch.
Documents go through the steps in groups of bounded size. What a step finds is
sent once for a group, not for each document, since a document's anchors are
spread over more and more places as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.sources.tables import read_table

MATCH_BYTES = 50
ANCHOR_BYTES = 28
CHUNK_BYTES = 1 << 20
"""Text that is searched for anchors at a time."""
SHARD_BYTES = 4 << 20
"""Text of one suffix array."""
BUCKET_BYTES = 16 << 20
"""Corpus text whose anchors are compared in one bucket."""
GROUP_BYTES = 4 << 20
"""Text of the documents that go through the steps together."""

_LOW = np.uint64(0xFFFFFFFF)
_ODD_A, _ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LAST = 2 ** 63 - 1

_SHIPPED = "bucket long, groups array<long>, counts array<int>, marks binary"
_MARKED = "group long, marks binary"
_DIGESTS = "bucket long, orders array<long>, homes array<long>, counts array<int>, digests binary"
_COMPARED = "group long, spans binary, open binary"
_AROUND = "anchor long, order long, home long, start long, around binary"
_SPANS = "group long, spans binary"
_CUT = "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"

_DIGEST = np.dtype([("mark", "<u4"), ("digest", "<u8"), ("start", "<u4"), ("size", "u1")])
_OPEN = np.dtype([("doc", "<u4"), ("anchor", "<i8"), ("start", "<u4"), ("size", "u1")])
_SPAN = np.dtype([("doc", "<u4"), ("start", "<u4"), ("stop", "<u4")])


def _words(text: np.ndarray) -> np.ndarray:
    """At every place the 8 bytes from there on as one number, zeros after the end."""
    padded = np.r_[text, np.zeros(8, np.uint8)]
    return np.ndarray(len(text), "<u8", padded, strides=(1,))


def find_anchors(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of documents that stand one after the other in ``text``.

    Returns for each anchor its document's place, a hash of its bytes, and the
    first and last start of the strings that it is the anchor of.
    """
    n = len(text) - MATCH_BYTES + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    words, m = _words(text), len(text) - ANCHOR_BYTES + 1
    hashes = words[:m] * _ODD_A
    for at in (8, 16, ANCHOR_BYTES - 8):
        hashes ^= hashes >> np.uint64(31)
        hashes += words[at:at + m]
        hashes *= _ODD_B
    hashes ^= hashes >> np.uint64(32)
    # The lower half holds the place, so that of equal hashes the first wins wherever the string stands.
    least = (hashes << np.uint64(32)) | np.arange(m, dtype=np.uint64)
    width, within = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while 2 * width <= within:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < within:
        least = np.minimum(least[:width - within], least[within - width:])
    ends = np.cumsum(lengths)
    starts = np.flatnonzero(np.arange(n) + MATCH_BYTES <= np.repeat(ends, lengths)[:n])
    if not len(starts):
        return find_anchors(text[:0], lengths)
    places = (least[starts] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    return np.searchsorted(ends, first, side="right"), hashes[places[new]], first, last


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Documents in chunks of bounded size (or single ones): first place, text and lengths."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        yield at, np.frombuffer(b"".join(texts[at:end]), np.uint8), np.array([len(t) for t in texts[at:end]], np.int64)
        at = end


def _marks(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number in the upper half, the rest of the hash in the lower."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (hashes & _LOW)


def _shared(marks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each mark: whether two documents or more have it; and the places at which it occurs first."""
    order = np.argsort(marks)
    marks, docs = marks[order], docs[order]
    new = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]]) if len(marks) else np.zeros(0, np.int64)
    shared = np.zeros(len(marks), bool)
    if len(marks):
        several = np.minimum.reduceat(docs, new) != np.maximum.reduceat(docs, new)
        shared[order] = np.repeat(several, np.diff(np.r_[new, len(marks)]))
    return shared, order[new]


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal values starts and ends."""
    edges = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, np.int64)
    return zip(edges[:-1].tolist(), edges[1:].tolist())


def _by_group(groups: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    groups, values = groups[order], values[order]
    for start, end in _runs(groups):
        yield int(groups[start]), values[start:end]


def _by_bucket(marks: np.ndarray, docs: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    """For each bucket its number, its documents (or groups), how many values each has, and the values."""
    buckets = (marks >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((docs, buckets))
    buckets, docs, values = buckets[order], docs[order], values[order]
    for start, end in _runs(buckets):
        own, counts = np.unique(docs[start:end], return_counts=True)
        yield int(buckets[start]), own, counts, values[start:end].tobytes()


def _table(rows: list[tuple], names: str, types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)],
                                      names.split())


def _numbers(texts: pa.Table) -> np.ndarray:
    """A number for each document of a group, the same in whatever order they come; equal rows share it."""
    orders, keys = texts["order"].to_numpy(), texts["key"].to_numpy()
    by = np.lexsort((keys, orders))
    numbers = np.zeros(len(by), np.int64)
    numbers[by[1:]] = np.cumsum((orders[by[1:]] != orders[by[:-1]]) | (keys[by[1:]] != keys[by[:-1]]))
    return numbers


def _joined(column: pa.ChunkedArray, field: str, dtype: np.dtype) -> np.ndarray:
    """One array of what the rows sent to a group hold in ``field``."""
    return np.frombuffer(b"".join(part[field] for parts in column.to_pylist() for part in parts or []), dtype)


def _ship_anchors(buckets: int):
    """Anchors by bucket: each once for a batch. Those shared within it are known and pass by, in buckets below 0."""
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            found = [(docs + at, _marks(hashes, buckets)) for at, text, lengths in _chunks(batch["text"].to_pylist())
                     for docs, hashes, _, _ in [find_anchors(text, lengths)]]
            if not found:
                continue
            docs, marks = (np.concatenate(x) for x in zip(*found))
            shared, first = _shared(marks, docs)
            rows = [(-1 - group, [group], [len(own)], own.tobytes()) for group, marked
                    in _by_group(groups[docs[shared]], marks[shared].astype(np.uint32)) for own in [np.unique(marked)]]
            rows += _by_bucket(marks[first], groups[docs[first]], marks[first].astype(np.uint32))
            if rows:
                yield _table(rows, "bucket groups counts marks", types)
    return ship


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each bucket, which come one after the other; rows in buckets below 0 as they come."""
    last, held = None, []
    for batch in batches:
        passing = []
        for bucket, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if bucket < 0:
                passing.append(row)
                continue
            if bucket != last and held:
                yield last, held
                held = []
            last = bucket
            held.append(tuple(np.array(x, np.int64) for x in row[:-1]) + (row[-1],))
        if passing:
            yield -1, passing
    if held:
        yield last, held


def _compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by bucket: for each group the marks that several documents have."""
    for bucket, held in _in_buckets(batches):
        if bucket < 0:
            rows = [(row[0][0], row[2]) for row in held]
        else:
            groups, counts = (np.concatenate(x) for x in list(zip(*held))[:2])
            marks = np.frombuffer(b"".join(row[2] for row in held), np.uint32)
            # A row has a mark once, so a mark that is there twice is from two batches.
            shared, _ = _shared(marks, np.repeat(np.arange(len(held)), [len(row[2]) // 4 for row in held]))
            rows = [(group, np.unique(own).tobytes()) for group, own in _by_group(np.repeat(groups, counts)[shared], marks[shared])]
        if rows:
            yield _table(rows, "group marks", [pa.int64(), pa.binary()])


def _digests(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each surrounding. Of its 50 to 72 bytes the first 48 and the last 24 are read, which are all."""
    words, mixed = _words(text), (stop - start).astype(np.uint64)
    for at in (*(start + i for i in range(0, 48, 8)), stop - 24, stop - 16, stop - 8):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD_A + words[at]
        mixed *= _ODD_B
    return mixed ^ (mixed >> np.uint64(32))


def _compare_digests(marks: np.ndarray, digests: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each surrounding: whether a smaller id has the same; else whether another id has the anchor with a different one."""
    repeated, still_open = np.zeros(len(marks), bool), np.zeros(len(marks), bool)
    if len(marks):
        by = np.lexsort((orders, digests, marks))
        marks, digests, orders = marks[by], digests[by], orders[by]
        other_mark = np.r_[True, marks[1:] != marks[:-1]]
        new = other_mark | np.r_[True, digests[1:] != digests[:-1]]
        least = orders[new][np.cumsum(new) - 1]
        at = np.flatnonzero(other_mark)
        several = np.minimum.reduceat(least, at) != np.maximum.reduceat(least, at)
        repeated[by] = orders > least
        still_open[by] = (orders == least) & several[np.cumsum(other_mark) - 1]
    return repeated, still_open


def _joined_spans(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Spans in any order as maximal runs, ordered by document."""
    starts, stops = (docs.astype(np.int64) << 32) + starts, (docs.astype(np.int64) << 32) + stops
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > stops[:-1]][:len(starts)])
    runs = np.empty(len(new), _SPAN)
    runs["doc"], runs["start"] = starts[new] >> 32, starts[new] & 0xFFFFFFFF
    runs["stop"] = stops[np.r_[new[1:], len(stops)][:len(new)] - 1] & 0xFFFFFFFF
    return runs


def _digest_spans(docs: np.ndarray, found: np.ndarray) -> np.ndarray:
    return _joined_spans(docs, found["start"], found["start"].astype(np.int64) + found["size"])


def _ship_digests(buckets: int):
    """Digests of what surrounds a group's shared anchors, by bucket. Spans decided within it pass by, in buckets below 0."""
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]

    def ship(texts: pa.Table, marked: pa.Table) -> pa.Table:
        # Marks come back without their bucket. An anchor let through by that costs a row and no more.
        listed = np.unique(np.frombuffer(b"".join(marked["marks"].to_pylist()), np.uint32))
        rows: list[tuple] = []
        if len(listed):
            orders, parts = texts["order"].to_numpy(), []
            group = texts["group"][0].as_py()
            homes = (group << 32) + _numbers(texts)
            for at, text, lengths in _chunks(texts["text"].to_pylist()):
                docs, hashes, first, last = find_anchors(text, lengths)
                marks = _marks(hashes, buckets)
                used = np.isin(marks.astype(np.uint32), listed)
                docs, marks, first, stop = docs[used], marks[used], first[used], last[used] + MATCH_BYTES
                found = np.empty(len(docs), _DIGEST)
                found["mark"], found["digest"] = marks & _LOW, _digests(text, first, stop)
                found["start"], found["size"] = first - (np.cumsum(lengths) - lengths)[docs], stop - first
                parts.append((docs + at, marks, found))
            docs, marks, found = (np.concatenate(x) for x in zip(*parts))
            gone, _ = _compare_digests(marks, found["digest"], orders[docs])
            if gone.any():
                spans = _digest_spans(homes[docs[gone]] & 0xFFFFFFFF, found[gone])
                rows.append((-1 - group, [], [group], [], spans.tobytes()))
            rows += [(bucket, orders[own], homes[own], counts, values) for bucket, own, counts, values
                     in _by_bucket(marks[~gone], docs[~gone], found[~gone])]
        return pa.Table.from_batches([_table(rows, "bucket orders homes counts digests", types)])
    return ship


def _decide_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by bucket: for each group the spans that are decided, and the surroundings still to compare."""
    for bucket, held in _in_buckets(batches):
        if bucket < 0:
            rows = [(row[1][0], row[3], b"") for row in held]
        else:
            orders, homes, counts = (np.concatenate(x) for x in list(zip(*held))[:3])
            found = np.frombuffer(b"".join(row[3] for row in held), _DIGEST)
            docs = np.repeat(np.arange(len(orders)), counts)
            gone, still_open = _compare_digests(found["mark"], found["digest"], orders[docs])
            spans = _digest_spans(docs[gone], found[gone])
            left = np.empty(int(still_open.sum()), _OPEN)
            left["doc"], left["anchor"] = docs[still_open], found["mark"][still_open].astype(np.int64) | (bucket << 32)
            left["start"], left["size"] = found["start"][still_open], found["size"][still_open]
            rows = []
            for values, row in ((spans, lambda group, own: (group, own, b"")), (left, lambda group, own: (group, b"", own))):
                at = homes[values["doc"]]
                values["doc"] = at & 0xFFFFFFFF
                rows += [row(group, own.tobytes()) for group, own in _by_group(at >> 32, values)]
        if rows:
            yield _table(rows, "group spans open", [pa.int64(), pa.binary(), pa.binary()])


def _surroundings(texts: pa.Table, found: pa.Table) -> pa.Table:
    """The text of a group's surroundings that are still to compare."""
    rows: list[tuple] = []
    left = _joined(found["found"], "open", _OPEN)
    if len(left):
        numbers, orders, whole = _numbers(texts), texts["order"].to_pylist(), texts["text"].to_pylist()
        at = dict(zip(numbers.tolist(), range(len(numbers))))  # of equal rows one will do
        home = texts["group"][0].as_py() << 32
        rows = [(anchor, orders[at[doc]], home + doc, start, whole[at[doc]][start:start + size])
                for doc, anchor, start, size in left.tolist()]
    return pa.Table.from_batches([_table(rows, "anchor order home start around", [pa.int64()] * 4 + [pa.binary()])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` in the order of the strings that start there, compared up to ``depth`` bytes or more.

    Larsson and Sadakane's refinement: places that agree so far form groups
    with a rank, and a group is ordered by the ranks at its members' ends, so
    the length compared doubles each time. Places alone in their group rest.
    """
    keys = _words(text).byteswap()
    order = np.argsort(keys)
    ranks = np.empty(len(text) + 1, np.int64)
    ranks[-1] = -1

    def rank(places: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Give sorted places the rank of their group's first slot; return which are not alone."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        ranks[places] = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        return ~(new & np.r_[new[1:], True])

    slots = np.arange(len(text))
    slots = slots[rank(order, keys[order], slots)]
    length = 8
    while length < depth and len(slots):
        places = order[slots]
        keys = (ranks[places].astype(np.uint64) << np.uint64(32)) | \
            (ranks[np.minimum(places + length, len(text))] + 1).astype(np.uint64)
        by_key = np.argsort(keys)
        places, keys = places[by_key], keys[by_key]
        order[slots] = places
        slots = slots[rank(places, keys, slots)]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, begins: np.ndarray, longest: int, limit: int) -> np.ndarray:
    """For each place of ``order`` the bytes, up to ``limit``, that it shares with the place before it.

    Kasai's method: if a place and its neighbour both move on by one byte, so
    that they are neighbours again, their common prefix shrinks by that byte
    and need not be compared anew. All parts of the text, which start at
    ``begins`` and have at most ``longest`` bytes, are gone through side by side.
    """
    before = np.full(len(text), len(text))
    before[order[1:]] = order[:-1]
    padded = np.r_[text, np.zeros(limit + 1, np.uint8)]
    ends = np.r_[begins[1:], len(text)]
    lengths, now = np.zeros(len(text), np.int64), np.zeros(len(begins), np.int64)
    other = np.full(len(begins), -2)
    for step in range(longest):
        inside = begins + step < ends
        begins, ends, now, last = begins[inside], ends[inside], now[inside], other[inside]
        at = begins + step
        other = before[at]
        now = np.where(other == last + 1, np.maximum(now - 1, 0), 0)
        going = np.flatnonzero(other < len(text))
        now[other >= len(text)] = 0
        while len(going):
            ahead = now[going]
            same = (ahead < limit) & (at[going] + ahead < len(text)) & (other[going] + ahead < len(text))
            same &= padded[at[going] + ahead] == padded[other[going] + ahead]
            going = going[same]
            now[going] += 1
        lengths[at] = now
    return lengths[order]


def _first_orders(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One shard: the distinct strings in order with the smallest id order of each; for all strings their place among these, and their starts."""
    text = np.frombuffer(b"".join(row[4] for row in rows), np.uint8)
    lengths = np.array([len(row[4]) for row in rows])
    ends = np.cumsum(lengths)
    order = suffix_array(text, MATCH_BYTES)
    shared = common_prefixes(text, order, ends - lengths, int(lengths.max()), MATCH_BYTES)
    of = np.repeat(np.arange(len(rows)), lengths)
    groups = np.cumsum(shared < MATCH_BYTES) - 1
    whole = order + MATCH_BYTES <= ends[of[order]]  # strings that do not run into the next surroundings
    order, groups = order[whole], groups[whole]
    new = np.r_[True, groups[1:] != groups[:-1]]
    least = np.minimum.reduceat(np.array([row[1] for row in rows])[of[order]], np.flatnonzero(new))
    string = np.empty(len(text), np.int64)
    string[order] = np.cumsum(new) - 1
    starts = np.sort(order)
    strings = np.lib.stride_tricks.sliding_window_view(text, MATCH_BYTES)[order[new]]
    return np.ascontiguousarray(strings).view(f"S{MATCH_BYTES}")[:, 0], least, string[starts], starts


def _earlier_spans(rows: list[tuple]) -> Iterator[tuple]:
    """The parts of surroundings that start in a document with a smaller id; all rows of an anchor come together."""
    shards, held, size = [], [], 0
    for row in rows:
        held.append(row)
        size += len(row[4])
        if size >= SHARD_BYTES:
            shards.append(held)
            held, size = [], 0
    shards += [held] if held else []
    found = [_first_orders(shard) for shard in shards]
    for i, (strings, least, _, _) in enumerate(found):
        for others, theirs, _, _ in found[:i]:
            # Both lists are in order: a binary search finds each string of one in the other.
            at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
            same = np.flatnonzero(others[at] == strings)
            least[same] = theirs[at[same]] = np.minimum(least[same], theirs[at[same]])
    for i in range(len(found) - 2, -1, -1):  # what later shards learned from each other
        strings, least = found[i][:2]
        for others, theirs, _, _ in found[i + 1:]:
            at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
            same = np.flatnonzero(others[at] == strings)
            least[same] = np.minimum(least[same], theirs[at[same]])
    for shard, (_, least, string, starts) in zip(shards, found):
        lengths = np.array([len(row[4]) for row in shard])
        of = np.repeat(np.arange(len(shard)), lengths)[starts]
        gone = least[string] < np.array([row[1] for row in shard])[of]
        of, starts = of[gone], starts[gone] - (np.cumsum(lengths) - lengths)[of[gone]]
        if len(of):
            new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (starts[1:] != starts[:-1] + 1)])
            for row, first, last in zip(of[new].tolist(), starts[new].tolist(), starts[np.r_[new[1:], len(of)] - 1].tolist()):
                _, _, home, at, _ = shard[row]
                yield home, at + first, at + last + MATCH_BYTES


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings ordered by anchor to spans; those of one anchor stay together."""
    def spans(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if held and (found := list(_earlier_spans(held))):
            homes, starts, stops = np.array(found, np.int64).T
            rows = []
            for group, own in _by_group(homes >> 32, np.stack([homes & 0xFFFFFFFF, starts, stops], axis=1)):
                rows.append((group, _joined_spans(*own.T).tobytes()))
            yield _table(rows, "group spans", [pa.int64(), pa.binary()])

    last, held, size = None, [], 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "order", "home", "start", "around"))):
            if row[0] != last and size >= SHARD_BYTES:
                yield from spans(held)
                held, size = [], 0
            last = row[0]
            held.append(row)
            size += len(row[4])
    yield from spans(held)


def _cut(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Merge the spans of a group's documents and take them out of the texts."""
    spans = np.concatenate([_joined(found[name], "spans", _SPAN) for name in ("found", "late")])
    spans = _joined_spans(spans["doc"], spans["start"], spans["stop"])
    numbers, merged = _numbers(texts), spans[["start", "stop"]].tolist()
    first, last = (np.searchsorted(spans["doc"], numbers, side).tolist() for side in ("left", "right"))
    rows = []
    for doc_id, text, a, b in zip(texts["id"].to_pylist(), texts["text"].to_pylist(), first, last):
        edges = [0, *(x for span in merged[a:b] for x in span), len(text)]
        rows.append((doc_id, len(text), [{"start": start, "stop": stop} for start, stop in merged[a:b]],
                     b"".join(text[start:stop] for start, stop in zip(edges[::2], edges[1::2]))))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.Table.from_batches([_table(rows, "id n_bytes removed kept", [pa.int64(), pa.int64(), pa.list_(span), pa.binary()])])


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove what stands in a document with a smaller id, in strings of 50 bytes or more.

    Texts count as UTF-8 bytes and are judged as they came, not as they are
    left. Returns one row per input row: the id column, ``n_bytes``,
    ``removed`` (the maximal runs taken out, ``start`` to before ``stop``) and
    ``kept`` (the other bytes, which may end within a character).

    A null text counts as empty. A null id counts as larger than all others.
    Rows with equal ids never lose text to each other. Other columns are not
    read; an empty table gives an empty result. Rows that repeat both an id and
    its text are held in memory together.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    doc_id = F.col(id_column).cast("long")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets, groups = 1 + size // BUCKET_BYTES, 1 + size // GROUP_BYTES
    key = F.xxhash64(doc_id, text)
    rows = docs.select(F.pmod(key, F.lit(groups)).cast("long").alias("group"), doc_id.alias("id"),
                       F.coalesce(doc_id, F.lit(_LAST)).alias("order"), key.alias("key"), text.alias("text"))
    # All steps want the same columns of the texts by the same group, so Spark shuffles them once.
    texts = lambda: rows.groupBy("group")
    marked = (rows.select("group", "text").mapInArrow(_ship_anchors(buckets), _SHIPPED)
              .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare_anchors, _MARKED))
    found = (texts().cogroup(marked.groupBy("group")).applyInArrow(_ship_digests(buckets), _DIGESTS)
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_decide_digests, _COMPARED)
             .groupBy("group").agg(F.collect_list(F.struct("spans", "open")).alias("found")))
    late = (texts().cogroup(found.groupBy("group")).applyInArrow(_surroundings, _AROUND)
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_resolve, _SPANS)
            .groupBy("group").agg(F.collect_list(F.struct("spans")).alias("late")))
    return (texts().cogroup(found.join(late, "group", "left").groupBy("group")).applyInArrow(_cut, _CUT)
            .withColumnRenamed("id", id_column))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much repeats an earlier one, and the digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
