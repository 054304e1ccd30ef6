"""A text quality classifier learned from trusted positives and unlabelled text.

Good texts are known by their labels, bad ones are not: the rest of the
corpus is a mixture of both. The classifier, a small neural network over
measures of a text's characters, words and lines, minimises the non-negative
unbiased risk of positive-unlabelled learning. The share of good texts in the
mixture, which that needs, is estimated from the same two kinds of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.sources.tables import read_table

THRESHOLD = 0.7
SAMPLE_ROWS = 12_000
"""Rows of each kind, trusted and unlabelled, on which the classifier is fitted at most."""
HIDDEN = 24
STEPS = 1500
PRIOR_STEPS = 500
STEP_SIZE = 0.01
PRIOR_MARGIN = 0.02
"""The estimated share of good texts stays this far from 0 and 1."""

_PUNCTUATION = b".,;:'\"-()?"


def _byte_groups() -> np.ndarray:
    """Weights that turn counts of bytes into counts of kinds of characters."""
    groups = np.zeros((256, 8))
    for group, members in enumerate((range(65, 91), range(97, 123), range(48, 58), b" ", b"\n\r\t", _PUNCTUATION, range(128, 256))):
        groups[list(members), group] = 1
    groups[:, 7] = 1 - groups[:, :7].sum(axis=1)  # other symbols and control characters
    return groups


_GROUPS = _byte_groups()


def text_measures(text: str) -> np.ndarray:
    """Measures of one text; an empty text has zeros."""
    raw = text.encode()
    words, lines = text.split(), text.split("\n")
    if not words:
        return np.zeros(N_MEASURES)
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUPS / len(raw)
    n, distinct = len(words), len(set(words))
    same = sum(map(str.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    filled = [line for line in lines if line]
    return np.array([
        *np.sqrt(kinds), np.log1p(n), np.log1p(len(raw) / n), np.log1p(max(map(len, words))),
        distinct / n, np.log(distinct + 1) / np.log(n + 2), same / n, pairs / n,
        len(set(filled)) / max(1, len(filled)), np.log1p(n / max(1, len(filled))),
        sum(map(str.isalpha, words)) / n,
    ])


N_MEASURES = 18


@dataclass(frozen=True)
class QualityModel:
    """A fitted network: scaling of the measures, its weights, and the share of good texts it assumed."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    prior: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of measures."""
        layer = np.tanh((measures - self.mean) / self.spread @ self.hidden + self.hidden_bias)
        return 1 / (1 + np.exp(-np.clip(layer @ self.out + self.out_bias, -30, 30)))


def fit_nonnegative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = HIDDEN,
                       steps: int = STEPS, step_size: float = STEP_SIZE, seed: int = 5) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss.

    The risk is ``prior * R(positive as good) + max(0, R(unlabelled as bad) -
    prior * R(positive as bad))``. Where the second part falls below 0, which
    only overfitting does, the step goes against its gradient instead.
    """
    rows = np.vstack([positive, unlabelled])
    mean, spread = unlabelled.mean(axis=0), rows.std(axis=0) + 1e-6
    good = np.r_[np.ones(len(positive), bool), np.zeros(len(unlabelled), bool)]
    x = (rows - mean) / spread
    draw = np.random.default_rng(seed)
    weights = [draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
               draw.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.where(good, prior / max(1, len(positive)), 1 / max(1, len(unlabelled)))
    for step in range(1, steps + 1):
        some = draw.integers(0, len(x), 2048)
        xs, gs = x[some], good[some]
        part = share[some] * len(x) / len(some)
        layer = np.tanh(xs @ weights[0] + weights[1])
        z = layer @ weights[2] + weights[3][0]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_bad = np.logaddexp(0, z)
        negative = np.sum(np.where(gs, -part, part) * as_bad)
        if negative >= 0:
            slope = np.where(gs, part * (p - 1) - part * p, part * p)
        else:
            slope = np.where(gs, part * p, -part * p)
        inner = np.outer(slope, weights[2]) * (1 - layer ** 2)
        slopes = [xs.T @ inner, inner.sum(axis=0), layer.T @ slope, np.array([slope.sum()])]
        rate = step_size * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, a, b in zip(weights, slopes, first, second):  # Adam
            g = g + 1e-4 * w
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), prior)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 7) -> float:
    """The share of good texts among the unlabelled ones, at most.

    A network tells both kinds apart on one half of the rows. On the other
    half, some part of the good texts scores above any given score, and the
    same part of those hidden in the mixture does. The part of the mixture
    above it divided by that of the good texts is thus never below their
    share, and meets it where no bad text scores as high. The least ratio
    counts, with a margin for few rows.
    """
    draw = np.random.default_rng(seed)
    positive, unlabelled = draw.permutation(positive), draw.permutation(unlabelled)
    a, b = len(positive) // 2, len(unlabelled) // 2
    if not a or not b:
        return 0.5
    network = fit_nonnegative_pu(positive[:a], unlabelled[:b], 0.5, steps=PRIOR_STEPS, seed=seed)
    good, mixed = np.sort(network.score(positive[a:])), np.sort(network.score(unlabelled[b:]))
    above = 1 - np.arange(len(good)) / len(good)
    mixed_above = 1 - np.searchsorted(mixed, good) / len(mixed)
    margin = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
    best = np.argmin((mixed_above + margin) / above)
    return float(min(1.0, mixed_above[best] / above[best]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_measures(text).tolist() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(rows, pa.list_(pa.float64()))], ["quality", "measures"])


def fit_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample_rows: int = SAMPLE_ROWS,
                id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Fit the classifier on the documents and the labels (id, ``quality``) given.

    About ``sample_rows`` of the rows marked good and as many of the whole
    table, taken without their labels, are used at most; hashes choose them,
    so a rerun fits the same model. ``prior`` is the share of good texts; left
    out, it is estimated from the rows used. Rows marked bad are never looked
    up. Without any good row the model scores every text 0.5.
    """
    trusted = labels.where(F.col(id_column).isNotNull() & (F.col("quality") == 1)).select(id_column).distinct()
    n_good, n_rows = trusted.count(), docs.count()
    if not n_good or not n_rows:
        empty = np.zeros((N_MEASURES, 1))
        return QualityModel(np.zeros(N_MEASURES), np.ones(N_MEASURES), empty, np.zeros(1), np.zeros(1), 0.0, 0.5)

    def part(of: int, salt: int) -> Column:
        draw = F.pmod(F.xxhash64(F.lit(salt), F.col(id_column)), F.lit(1_000_000))
        return draw < min(1.0, sample_rows / of) * 1_000_000

    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    # The sample bounds what is sent to the tasks.
    sample = F.broadcast(trusted.where(part(n_good, 1)))
    good = docs.join(sample, id_column, "left_semi")
    chosen = good.select(F.lit(1).alias("quality"), text).union(
        docs.where(part(n_rows, 2)).select(F.lit(0).alias("quality"), text))
    measured = chosen.mapInArrow(_measure, "quality int, measures array<double>").toPandas()
    measures = np.array(measured["measures"].tolist()).reshape(-1, N_MEASURES)
    good = measured["quality"].to_numpy() == 1
    if prior is None:
        prior = estimate_prior(measures[good], measures[~good])
    return fit_nonnegative_pu(measures[good], measures[~good], min(max(prior, PRIOR_MARGIN), 1 - PRIOR_MARGIN))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD,
                  text_column: str = "text") -> DataFrame:
    """The input's rows with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0).

    Input columns of these two names are replaced. A null text is scored as
    an empty one, repeated rows stay repeated, and an empty table stays empty.
    """
    def score(texts: pa.Array) -> pa.Array:
        measures = [text_measures(text.as_py() or "") for text in texts]
        return pa.array(model.score(np.array(measures).reshape(-1, N_MEASURES)))

    # Only the text goes to Python, and only its score comes back.
    scored = F.arrow_udf(score, "double")(F.col(text_column).cast("string"))
    return (docs.select(*(F.col(c) for c in docs.columns if c not in ("score", "predicted")), scored.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids, chosen by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_training_rows(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier fitted without any row that ``held_out`` keeps for testing."""
    training = ~held_out(F.col("doc_id"))
    return fit_quality(docs.where(training), labels.where(training))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from a classifier that never saw the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_training_rows(docs, read_table(spark, data_dir, "labels"))
    return (score_quality(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
