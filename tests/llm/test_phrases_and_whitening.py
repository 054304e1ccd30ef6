"""Collocations and whitening against plain calculations, over made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest

from geoincidents.llm.phrase_mining import mine_collocations
from geoincidents.llm.whitening import fit_whitening, identity_error, whiten_vectors, whole_vectors

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _collocations(rows, least, longest, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    counts = {key: n for key, n in counts.items() if n >= least}
    within = Counter()
    for (lang, phrase), n in counts.items():
        for k in range(2, len(phrase)):
            for i in range(len(phrase) - k + 1):
                within[lang, phrase[i:i + k]] = max(n, within[lang, phrase[i:i + k]])
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and within[lang, phrase] < a:
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, phrases in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1))


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations(spark, shards):
    draw = np.random.default_rng(5)
    words = ["New", "york", "city", "é", "É", "a\x1cb", "hall", "the", "of", "x" * 2000]
    texts = [" ".join(draw.choice(words, 60)) for _ in range(60)]
    texts += ["new york city hall of the, New\tYork  city hall"] * 9 + ["the the the the the the", None, "", " \t ", "one.two", "hall\nof;the"]
    rows = [(("en", "fr", None)[i % 3], text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string, n int").repartition(7)
    got = mine_collocations(docs, least=6, longest=4, top=40, shards=shards)
    want = _collocations([row[:2] for row in rows], 6, 4, 40)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert mine_collocations(docs).count() == 0


def test_products_beyond_64_bits(spark):
    # 3,000,000 equal words: 1000 * a * n passes 2 ** 53, and all counts are large.
    docs = spark.createDataFrame([("en", "w " * 100_000)] * 30, "lang string, text string")
    a, n = 30 * 99_999, 3_000_000
    row = mine_collocations(docs, longest=2).first()
    assert tuple(row) == ("en", 1, "w w", a, n, n, n, 1000 * a * n // (n * n))


def _whitened(spark, vectors, **options):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, x string").repartition(3)
    x = whole_vectors(df).cache()
    fitted = fit_whitening(x, **options)
    return fitted, {r.id: r for r in whiten_vectors(x, fitted).collect()}, identity_error(x, fitted)


def test_whitening(spark):
    draw = np.random.default_rng(6)
    rows = draw.normal(0, 0.2, (300, 12)) * np.r_[3, 2, 2, np.ones(9)]
    odd = [(900, None, None), (901, [None] * 12, None), (902, [float("nan")] * 12, None), (903, [float("inf")] * 12, None)]
    fitted, got, error = _whitened(spark, [(i, row.tolist(), "") for i, row in enumerate(rows)] + odd)
    x = np.floor(1024 * rows).astype(np.int64) + 100_000
    away = len(x) * x - x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (away / len(x)) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = np.array([got[i].whitened for i in range(len(x))])
    assert set(got) == set(range(300)) and error < 1e-10
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert [got[i].deviation for i in range(len(x))] == (away ** 2).sum(axis=1).tolist()
    assert np.allclose(fitted.variances / fitted.total, variances[::-1][:8] / variances.sum())


def test_whitening_of_equal_deviations_and_few_directions(spark):
    # Four corners of a square: two equal deviations, and six dimensions without any.
    corners = [[a, b] + [0.5] * 6 for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    fitted, got, error = _whitened(spark, [(i, corner, "") for i, corner in enumerate(corners * 3)])
    assert len(fitted.variances) == 2 and np.allclose(fitted.variances, 1024 ** 2) and error < 1e-10
    assert all(abs(np.square(r.whitened).sum() - 2) < 1e-9 for r in got.values())


def test_whitening_of_one_vector_and_of_none(spark):
    fitted, got, error = _whitened(spark, [(1, [0.1, 0.2], ""), (None, [0.1, 0.2], "")])
    assert len(fitted.variances) == 0 and {r.deviation for r in got.values()} == {0} and error == 0
    assert _whitened(spark, [])[1] == {}
