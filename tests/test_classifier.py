"""Classifier text features: tokens, hashed buckets, label order and split."""

from pyspark.sql import functions as F

from geoincidents.operators import classifier as clf


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference 32-bit MurmurHash3 (x86), written from the published algorithm."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_token_rules(spark):
    df = spark.createDataFrame([("A  B",), (" A",), ("A ",), ("",)], "combinedText string")
    got = [r.tokens for r in clf.tokenizer().transform(df).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""]]


def test_buckets_match_murmur3(spark):
    words = ["view", "purchase", "click", "error", "signup", "", "théft", "grand,"]
    df = spark.createDataFrame([(w,) for w in words], "token string")
    got = {r.token: r.bucket for r in clf.token_buckets(df).collect()}
    assert got == {w: murmur3_32(w.encode("utf-8")) % 1000 for w in words}
    assert [got[w] for w in ["view", "purchase", "click", "error", "signup"]] == [293, 664, 451, 207, 469]


def test_split_is_stable_and_per_incident(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("int").alias("ID"))
    a = df.withColumn("t", clf.in_test("ID"))
    b = df.repartition(7).withColumn("t", clf.in_test("ID"))
    share = a.where("t").count() / 20000
    assert 0.19 <= share <= 0.21
    assert sorted(a.collect()) == sorted(b.collect())


def test_confusion_zero_denominators(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    r = clf.confusion(scored, 1.0).first()
    assert (r.tp, r.fp, r.fn, r.tn, r.precision, r.recall) == (0, 0, 0, 2, 0.0, 0.0)
