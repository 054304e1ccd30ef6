"""Arrest classifier: text features, label index, split, model and metrics.

The model is an MLlib pipeline fitted on the executors: a whitespace
tokenizer, 1,000 hashed term-count buckets, a frequency-ordered label index
and a logistic regression. Metrics are one aggregate over the scored rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoincidents.functions.text import is_clean_flag

NUM_FEATURES = 1000
MAX_ITER = 10
SPLIT_SEED = 12345
TEST_SHARE = 0.2
POSITIVE = "true"


def labelled_rows(prepared: DataFrame) -> DataFrame:
    """Rows whose Arrest is exactly 'true' or 'false', with ``combinedText``."""
    return (prepared.where(is_clean_flag("Arrest"))
            .withColumn("combinedText", F.concat_ws(" ", "PrimaryType", "Description")))


def with_combined_text(df: DataFrame) -> DataFrame:
    return df.withColumn("combinedText", F.concat_ws(" ", "PrimaryType", "Description"))


def tokenizer() -> Tokenizer:
    return Tokenizer(inputCol="combinedText", outputCol="tokens")


def hashing() -> HashingTF:
    return HashingTF(numFeatures=NUM_FEATURES, inputCol="tokens", outputCol="features")


def pipeline() -> Pipeline:
    """Tokenize, hash term counts, index labels by frequency, logistic regression."""
    indexer = StringIndexer(inputCol="Arrest", outputCol="label", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    model = LogisticRegression(maxIter=MAX_ITER, regParam=0.0, elasticNetParam=0.0,
                               fitIntercept=True, featuresCol="features", labelCol="label")
    return Pipeline(stages=[tokenizer(), hashing(), indexer, model])


def in_test(key: str | Column, seed: int = SPLIT_SEED, share: float = TEST_SHARE) -> Column:
    """Reproducible split by a seeded hash of the incident key.

    Every row of one incident falls on the same side, whatever the
    partitioning, and the label plays no part.
    """
    key = F.col(key) if isinstance(key, str) else key
    buckets = 100_000
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)) < F.lit(int(share * buckets))


@dataclass
class FittedClassifier:
    model: PipelineModel
    train_seconds: float

    @property
    def labels(self) -> list[str]:
        return list(self.model.stages[2].labels)

    def index_of(self, value: str) -> float:
        labels = self.labels
        return float(labels.index(value)) if value in labels else float(len(labels))


def fit(train: DataFrame) -> FittedClassifier:
    """Fit the pipeline and time the fit."""
    start = time.perf_counter()
    model = pipeline().fit(train)
    return FittedClassifier(model, time.perf_counter() - start)


def confusion(scored: DataFrame, positive_index: float, keys: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn, precision and recall for the positive label index."""
    pred_pos = F.col("prediction") == F.lit(positive_index)
    true_pos = F.col("label") == F.lit(positive_index)
    aggs = [F.count_if(pred_pos & true_pos).alias("tp"), F.count_if(pred_pos & ~true_pos).alias("fp"),
            F.count_if(~pred_pos & true_pos).alias("fn"), F.count_if(~pred_pos & ~true_pos).alias("tn")]
    grouped = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)

    def ratio(num: str, other: str) -> Column:
        den = F.col(num) + F.col(other)
        return F.when(den > 0, F.col(num) / den).otherwise(F.lit(0.0))

    return grouped.withColumns({"precision": ratio("tp", "fp"), "recall": ratio("tp", "fn")})


def token_buckets(tokens: DataFrame, token: str = "token") -> DataFrame:
    """The hashed feature bucket of each token, computed by the model's own hashing."""
    hashed = hashing().setInputCol("_one").setOutputCol("_vec").transform(
        tokens.withColumn("_one", F.array(F.col(token))))
    dense = vector_to_array("_vec")
    return hashed.withColumn("bucket", (F.array_position(dense, 1.0) - 1).cast("int")).drop("_one", "_vec")


def probability_of(index: float) -> Column:
    return vector_to_array("probability")[int(index)]
