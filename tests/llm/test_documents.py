"""Operators on documents against plain calculations, over made-up texts with odd rows."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geoincidents.llm import suffix_dedup
from geoincidents.llm.exact_dedup import RadixTree, exact_copies
from geoincidents.llm.license_scan import scan_licenses
from geoincidents.llm.near_dedup import near_duplicates
from geoincidents.llm.packing import best_fit, pack_documents, pack_pieces, read_tokenizer
from geoincidents.llm.quality import fit_quality, score_quality
from geoincidents.llm.source_mixing import mix_sources, poisson_inverse
from geoincidents.llm.suffix_dedup import common_prefixes, cut_repeated_passages, suffix_array

SCHEMA = "doc_id long, text string, source string, kept boolean, score string, copy_no string, `order` int"
WORDS = [f"w{i}" for i in range(300)]


def _rows():
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice(WORDS, n)) for n in (5, 40, 60, 80, 120, 400)]
    passage = "A passage of more than fifty bytes that several documents hold, word for word. "
    texts += [texts[3] + " end", texts[3].upper(), texts[4].replace(texts[4].split()[3], "other"),
              passage + texts[1], texts[2] + passage, passage * 3, "é" * 70 + texts[0], "x" + "é" * 70,
              "word " * 30_000, None, "", " \n ", "One", "one", "Released under the MIT License.\nMIT license",
              "a\x00b<|endoftext|> l'été  MIT LICENSE apache license"]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, True, "x", "y", 1) for i, text in enumerate(texts)]
    return rows + [rows[3], (None, texts[3], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def named(docs):
    """The rows whose ids are there and unique."""
    return docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).checkpoint()


@pytest.fixture(scope="module")
def texts(named):
    return {r.doc_id: r.text or "" for r in named.collect()}


def test_radix_tree_keeps_every_text():
    tree, texts = RadixTree(), [b"", b"a", b"ab", b"abc", b"abd", b"b" * 999, b"b" * 998 + b"c"]
    for n, text in enumerate(texts * 2):
        tree.end_node(text).value = n
    part = dict(tree.take_largest_branch())
    rest = dict(tree.take())
    assert part and {**part, **rest} == {text: n + len(texts) for n, text in enumerate(texts)}


@pytest.mark.parametrize("tree_bytes", [1 << 20, 100])
@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(docs, tree_bytes, keep):
    lower = lambda text: (text or "").encode().lower()
    groups = {}
    for doc_id, text, *_ in _rows():
        groups.setdefault(lower(text), []).append(doc_id)
    best = max if keep == "largest" else min
    want = sorted((str(i), str(best((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text).hexdigest())
                  for text, ids in groups.items() for i in ids)
    got = exact_copies(docs, keep=keep, tree_bytes=tree_bytes).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(t).hexdigest(): 1 for t in groups})


def test_near_duplicates(named, texts):
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates(named, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates_keep_one_of_repeated_rows(docs):
    got = near_duplicates(docs, shingle_words=2)
    assert got.count() == len(_rows())
    assert got.where("doc_id = 3 AND kept").count() == 1


def test_suffix_array_and_prefixes():
    draw = np.random.default_rng(1)
    text = np.r_[draw.integers(97, 100, 3000), np.full(200, 97), draw.integers(97, 100, 50)].astype(np.uint8)
    raw, order = text.tobytes(), suffix_array(text, 64)
    cut = [raw[i:i + 64] for i in order]
    assert cut == sorted(cut) and sorted(order) == list(range(len(raw)))
    begins = np.arange(0, len(raw), 130)
    want = [0] + [len(os.path.commonprefix([a[:50], b[:50]])) for a, b in zip(cut, cut[1:])]
    assert common_prefixes(text, order, begins, 130, 50).tolist() == want


def test_cut_repeated_passages(named, texts):
    first, want = {}, {}
    for i in sorted(texts):
        raw = texts[i].encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at:at + 50], i) < i:
                gone[at:at + 50] = True
        want[i] = (len(raw), np.frombuffer(raw, np.uint8)[~gone].tobytes(), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()))
    got = cut_repeated_passages(named).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in got} == want
    assert any(runs for *_, runs in want.values())


def test_cut_repeated_passages_in_many_groups(named, monkeypatch):
    cut = lambda: sorted((r.doc_id, bytes(r.kept), r.removed) for r in cut_repeated_passages(named).collect())
    whole = cut()
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 30_000)
    assert cut() == whole


def test_shared_anchors_come_back_once_for_a_group():
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice(WORDS, 200)).encode() for _ in range(100)]
    batch = pa.RecordBatch.from_pydict({"group": [i % 2 for i in range(100)], "text": texts})
    shipped = pa.Table.from_batches(suffix_dedup._ship_anchors(16)(iter([batch, batch]))).sort_by("bucket")
    compared = pa.Table.from_batches(suffix_dedup._compare_anchors(iter(shipped.combine_chunks().to_batches())))
    assert 0 < compared.num_rows <= 16 * 2


def test_licenses(named, texts):
    got = {r.doc_id: r for r in scan_licenses(named).collect()}
    assert len(got) == len(texts)
    notice, named_twice = got[20], got[21]
    assert (notice.n_words, notice.n_base, notice.first_word, notice.last_word, notice.labels) == (7, 2, 3, 5, "mit")
    assert (named_twice.n_base, named_twice.base_labels, named_twice.score) == (2, "apache,mit", 1.0)
    assert (got[15].n_words, got[15].labels, got[15].first_word, got[15].score) == (0, "", None, 0.0)


def test_license_notices_wrapped_anywhere(spark):
    # Made-up documents around the words of a real notice.
    words = "Permission is hereby granted, free of charge, to any person obtaining a copy".split()
    texts = [" ".join(words[:at]) + "\n" + " ".join(words[at:]) for at in range(1, len(words))]
    texts += ["\n# ".join(words)] + ["other " * n + "\n".join(words) + " more" * n for n in (20, 27, 28, 40, 55)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).collect()] == ["mit"] * len(texts)


def test_license_notices_that_differ_in_one_word(spark):
    full = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    # Made-up documents with the wording of real notices.
    want = {"Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by-sa",
            "Released under the BSD License.": "bsd", "Released under the MIT License.": "mit", "Released under the MIT": "mit",
            "Licensed under the Eclipse License, Version 2.0": "", full.format(""): "cc-by",
            full.format("-ShareAlike"): "cc-by-sa", full.format("-NonCommercial"): "cc-by-nc",
            "\n".join([full.format("-NonCommercial")] * 3): "cc-by-nc",
            full.format("") + ".\n" + full.format("-NonCommercial"): "cc-by,cc-by-nc"}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(want)} == want


def test_packing(named, texts):
    from tokenizers import Tokenizer

    tokenizer, want = Tokenizer.from_str(read_tokenizer()), {}
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 512):
            part = ids[at:at + 512]
            want[i, at // 512] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    got = pack_documents(named, read_tokenizer(), capacity=512).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1


@pytest.mark.parametrize("partitions, lot", [(1, 50), (6, 50), (1, 10_000)])
def test_packing_of_many_lots(spark, monkeypatch, partitions, lot):
    monkeypatch.setattr("geoincidents.llm.packing.FAN_IN", 3)
    lengths = np.random.default_rng(8).integers(1, 300, 900).tolist() + [513] * 40 + [1000] * 5
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "row long, piece int, length long").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = pack_pieces(pieces, capacity=1000, lot=lot).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((r.row, r.length) for r in got) == list(enumerate(lengths))
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    # No two sequences with room to spare would still fit together.
    spare = sorted(fill for fill in ends.values() if fill < 990)
    assert max(ends.values()) <= 1000 and (len(spare) < 2 or sum(spare[:2]) > 1000)


def test_best_fit_fills_the_tightest_bin():
    assert [fill for fill, _ in best_fit([(6, "a"), (5, "b"), (4, "c"), (5, "d")], 10)] == [10, 10]


def test_mixing(docs, spark):
    u = (np.arange(100_000) + 0.5) / 100_000
    for rate in (0.3, 4.0, 900.0):
        counts = poisson_inverse(u, rate)
        assert abs(counts.mean() - rate) < 0.01 * rate and abs(counts.var() - rate) < 0.03 * rate
    weights = spark.createDataFrame([("s1", 1.0), (None, 0.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, repetitions=3.0).collect()
    assert {r.source for r in mixed} == {"s1"} and set(mixed[0].asDict()) == set(docs.columns)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(2), weights, repetitions=3.0).collect()))


def test_quality_on_held_out_rows(spark):
    # Made-up texts: running words are good, one word over and over is not.
    draw = np.random.default_rng(2)
    good = [" ".join(draw.choice(WORDS, 60)) for _ in range(400)]
    bad = [" ".join([draw.choice(WORDS)] * 60) for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 500, 2)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).where("doc_id % 2 = 1").collect()
    assert np.mean([r.predicted == (r.doc_id < 400) for r in scored]) > 0.97


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_copies(none), near_duplicates(none), cut_repeated_passages(none), scan_licenses(none),
                   pack_documents(none, read_tokenizer()), mix_sources(none), score_quality(none, fit_quality(none, labels))):
        assert result.count() == 0
