"""Mixing sources to target weights by Poisson replication.

Every source gets the repetition rate that brings its share of the text to
its target weight. A document's number of copies is drawn from the Poisson
distribution with that mean, by inverting it at a number hashed from the
document and a seed; the copies are then shuffled over all output files.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table

TEMPER = 0.5
"""Without given weights a source weighs its share of the text to this power."""
SEED = 17


def poisson_inverse(u: np.ndarray, rate: float) -> np.ndarray:
    """The smallest counts whose cumulative Poisson probability reaches ``u`` (0 to 1)."""
    if rate <= 0:
        return np.zeros(len(u), np.int32)
    spread = 12 * math.sqrt(rate) + 30
    low = max(0, int(rate - spread))
    counts = range(low, int(rate + spread) + 1)
    chances = np.exp([k * math.log(rate) - rate - math.lgamma(k + 1) for k in counts])
    return (low + np.minimum(np.searchsorted(np.cumsum(chances), u), len(chances) - 1)).astype(np.int32)


def _copies(u: pd.Series, rate: pd.Series) -> pd.Series:
    out = np.zeros(len(u), np.int32)
    for value, rows in rate.groupby(rate).indices.items():
        out[rows] = poisson_inverse(u.to_numpy()[rows], value)
    return pd.Series(out)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, repetitions: float = 1.0,
                 source_column: str = "source", text_column: str = "text", temper: float = TEMPER) -> DataFrame:
    """The repetition rate of every source: ``source`` and ``rate``.

    ``weights`` has the columns ``source`` and ``weight`` (not negative, on
    any scale); a source that it lacks gets rate 0. Without it, weights are
    the sources' shares of the text to the power ``temper``. The expected
    size of the mix is ``repetitions`` times the text of the sources with a
    positive weight. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(temper)))
    else:
        weights = weights.select(F.col("source").alias("named"), "weight")
        weighed = (sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left")
                   .select("source", "size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")))
    total = weighed.where("weight > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # The totals are one row, so this join copies nothing else.
    return (weighed.crossJoin(F.broadcast(total))
            .select("source", F.when(F.col("weight") > 0, repetitions * F.col("weight") / F.col("all_weight")
                                     * F.col("all_size") / F.col("size")).otherwise(0.0).alias("rate")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, repetitions: float = 1.0, seed: int = SEED,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                temper: float = TEMPER) -> DataFrame:
    """Repeat documents so that each source reaches its target weight, in random order.

    Returns the input's columns and ``copy_no`` (from 1 for each document; an
    input column of that name is replaced), one row per copy. Rates are those
    of ``source_rates``. The draw depends on the seed, id and text alone, so a
    rerun gives the same copies. Rows that repeat an id and a text get the
    same number of copies each; a null id, source or text is treated as a
    value of its own. An empty table gives an empty mix.
    """
    columns = [c for c in docs.columns if c != "copy_no"]
    # Written first, the small table has a known size, and Spark sends it to the tasks only if that is low.
    rates = stored(source_rates(docs, weights, repetitions, source_column, text_column, temper), "source-rates")
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    u = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(2 ** 53)
    copies = F.pandas_udf(_copies, "int")
    return (docs.select(*columns, draw.alias("_draw"), u.alias("_u"))
            .join(rates, F.col(source_column).eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies("_u", "_rate")).where("_copies > 0")
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .withColumn("_place", F.xxhash64("_draw", "copy_no"))
            .repartition("_place").sortWithinPartitions("_place")
            .select(*columns, "copy_no"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of the documents with the weights of large sources tempered."""
    return mix_sources(read_table(spark, data_dir, "documents"))
