"""Byte-level BPE against the tokenizer library, over made-up texts with odd rows."""

import numpy as np
import pytest
import tiktoken

from geoincidents.llm.byte_bpe import SPLIT_PATTERN, Transducer, decode_parts, decode_texts, encode_texts, parse_ranks, read_ranks

SCHEMA = "doc_id long, text string, ids string, id string"


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_ranks())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_encodes_any_bytes(ranks, library):
    draw, tokens, own = np.random.default_rng(1), list(ranks), Transducer(ranks)
    words = ["".join(draw.choice(list(letters), n)) for letters in ("ab", " etaoinshr", "é中ßx'", "=-") for n in range(1, 60)]
    words += [b"".join(tokens[i] for i in draw.integers(0, len(tokens), 3)).decode("utf-8", "ignore") for _ in range(2000)]
    words += ["a" * 50_000, " " * 999, "0" * 333]
    for word in filter(None, words):
        assert own.encode(word.encode()) == library._encode_single_piece(word), word


def test_texts_come_back(spark, library):
    texts = [None, "", " ", "I'll say: it's 12,345 o'clock", "zwei  Wörter\r\n\n\tél niño 中文字 👩‍👩‍👧 <|endoftext|>", "a\x00b\x1c c\x85d",
             "word " * 30_000, "x" * 100_000]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[3], (None, "null id", None, None)], SCHEMA).repartition(3)
    got = decode_texts(encode_texts(docs, read_ranks()), read_ranks()).collect()
    want = [(r[0], np.array(library.encode_ordinary(r[1] or ""), "<u4").tobytes(), r[1] or "") for r in docs.collect()]
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in got), key=str) == sorted(want, key=str)
    assert encode_texts(docs.limit(0), read_ranks()).count() == 0


def test_decoding_keeps_unfinished_characters(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    ids = np.array([ranks[bytes([byte])] for byte in "é👩x".encode()])
    assert list(decode_parts(np.split(ids, range(1, len(ids))), tokens)) == ["", "é", "", "", "", "👩", "x", ""]
    assert "".join(decode_parts([ids[:1], ids[-1:], ids[:1]], tokens)) == "�x�"
