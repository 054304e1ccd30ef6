"""Archives, URL rules and vector search over made-up rows."""

import hashlib

import numpy as np

from geoincidents.llm.url_filter import RULES_SQL, judge_urls
from geoincidents.llm.vector_search import top_inner_products
from geoincidents.llm.warc import page_records, read_archives, write_archives


def test_archive_round_trip(spark, tmp_path):
    # Blank lines and record heads inside payloads must not end a record.
    rows = [(1, None, None), (2, "http://a\r\n\r\nWARC/1.1", "x\r\n\r\ny\r\n"), (3, "u", "\r\n\r\n\r\n"),
            (4, "u", "é" * 3000 + "\r\n"), (5, "u", "é" * 3000 + "\r\n"), (6, "u", "ab\r\n\r\r\n\r\n" * 500), (7, "", "\r")]
    path = str(tmp_path / "archives")
    write_archives(page_records(spark.createDataFrame(rows, "page_id long, url string, html string"), chunk_bytes=700), path)
    want = {i: (len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(), "response", None) for i, _, t in rows}
    want[4] = (*want[4][:2], "revisit", 5)
    assert {r.page_id: tuple(r)[1:] for r in read_archives(spark, path).collect()} == want


def test_url_rules(spark):
    urls = {"http://a.NET/x": ("a.net", "/x", "net/", "block"), "http://net": ("net", "", None, "allow"),
            "http://b.example.net/en/?q": ("b.example.net", "/en/", "example.net/en/", "allow"),
            "http://anet/": ("anet", "/", None, "allow"), "https://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://" + "a." * 5000 + "net/": ("a." * 5000 + "net", "/", "net/", "block")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    got = judge_urls(pages, spark.sql(RULES_SQL)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *w)) for i, w in enumerate(urls.values()) for _ in "ab")
    assert judge_urls(pages.limit(0), spark.sql(RULES_SQL)).count() == 0


def test_vector_search(spark):
    draw = np.random.default_rng(4)
    vectors = {i: [float(x) for x in draw.normal(0, 0.2, 6)] for i in range(90)}
    vectors |= {90: vectors[0], 91: vectors[0], 92: [0.0] * 6, 93: [1e15] * 6}
    odd = [(94, None), (95, [None] * 6), (96, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = top_inner_products(df, df.where("vec_id % 20 = 0 OR vec_id = 93"), k=5, block_rows=16).collect()
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    want = []
    for q in [*range(0, 93, 20), 93]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == sorted(want)
