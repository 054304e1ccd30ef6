"""Exact nearest neighbours by inner product, one term at a time.

Vectors are scaled to integer weights, so scores are exact and ties are real
ties. Candidates lie in blocks, each an inverted index from term to weights.
A query adds, for each of its terms, that term's weighted postings to one
dense array of scores per block; the best of every block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoincidents.sources.tables import read_table

BLOCK_ROWS = 4096
"""Candidates whose scores one query holds at a time, and queries that visit a block together."""
SEARCH_TASKS = 20_000
"""Tasks that share all pairs of blocks, at most."""
EXACT = 2 ** 53
"""Integers below this are exact as doubles."""


def _postings(rows: pa.ListArray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]], int]:
    """Ids in ascending order; for each term its number, the places of the rows that have it and their weights; the largest weight."""
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    weights = rows.field("weights")
    lengths = np.diff(weights.offsets.to_numpy())
    flat = weights.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    row = np.repeat(np.arange(len(ids)), lengths)
    term = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = flat != 0
    row, term, flat = place[row[used]], term[used], flat[used]
    by_term = np.lexsort((row, term))
    row, term, flat = row[by_term], term[by_term], flat[by_term]
    starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(term)]
    return ids[order], [(int(term[a]), row[a:b], flat[a:b]) for a, b in zip(starts, ends)], \
        max((abs(int(x)) for x in (flat.min(initial=0), flat.max(initial=0))))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.r_[above, np.flatnonzero(scores == least)[:k - len(above)]]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                candidates, queries = batch["candidates"][at].values, batch["queries"][at].values
                ids, postings, most = _postings(candidates)
                asked = [w.values.to_numpy(zero_copy_only=False) for w in queries.field("weights")]
                # Sums stay exact as doubles, the fastest to add, unless weights are very large.
                bound = most * max((sum(map(abs, w.tolist())) for w in asked), default=0)
                kind = np.float64 if bound < EXACT else object
                postings = [(term, rows if len(rows) < len(ids) else slice(None), values.astype(kind))
                            for term, rows, values in postings]
                found = []
                for query_id, weights in zip(queries.field("id").to_pylist(), asked):
                    scores = np.zeros(len(ids), kind)
                    for term, rows, values in postings:
                        if term < len(weights) and weights[term]:
                            scores[rows] += values * kind(weights[term]) if kind is np.float64 else values * int(weights[term])
                    others = np.flatnonzero(ids != query_id)
                    chosen = others[_best(scores[others], k)]
                    best = scores[chosen] if kind is np.float64 else np.clip(scores[chosen], -2 ** 63, 2 ** 63 - 1)
                    found.append((np.full(len(chosen), query_id, np.int64), ids[chosen], best.astype(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     ["query_id", "vec_id", "score"])
    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0,
                       id_column: str = "vec_id", vector_column: str = "embedding",
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id and a
    query's own id is left out. Every query meets every block of candidates,
    so the work is the product of both sizes while no task holds more than
    two blocks.

    Rows with a null id, a null vector, or a null or non-finite component
    take no part. Missing trailing components count as 0, rows that repeat an
    id and a vector count once, and scores beyond a long are cut to its range.
    """
    def weighted(df: DataFrame) -> DataFrame:
        whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & F.col("v").isNotNull() & whole)
                .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("weights"))
                .distinct())

    def blocks(df: DataFrame, number: str, name: str) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // block_rows))
        block = F.pmod(F.xxhash64("id", "weights"), F.lit(n)).alias(number)
        return df.groupBy(block).agg(F.collect_list(F.struct("id", "weights")).alias(name)), n

    candidates, n = blocks(weighted(vectors), "block", "candidates")
    asked, m = blocks(weighted(queries), "part", "queries")
    visits = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")))
    found = (visits.join(candidates, "block").repartition(min(n * m, SEARCH_TASKS), "block", "part")
             .select("candidates", "queries")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
