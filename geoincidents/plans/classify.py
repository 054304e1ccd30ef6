"""Arrest classifier jobs: text, features, labels, split, training and scoring."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoincidents.operators import classifier as clf
from geoincidents.plans.prepare import prepared_rows

PREVIEW_ROWS = 10


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.labelled_rows(prepared_rows(spark, data_dir))


def arrest_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier input text and its word tokens for clean-labelled rows."""
    rows = clf.tokenizer().transform(_labelled(spark, data_dir))
    return rows.select("ID", "Arrest", "combinedText", "tokens")


def hashed_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token with its hashed bucket and number of occurrences."""
    tokens = arrest_text_tokens(spark, data_dir).select(F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("occurrences"))
    return clf.token_buckets(counts).select("token", "bucket", "occurrences")


def arrest_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest values with their row counts and frequency-ordered label index."""
    counts = _labelled(spark, data_dir).groupBy("Arrest").agg(F.count("*").alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc("Arrest"))
    # At most a handful of distinct label values reach this single-partition window.
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def arrest_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier row with its side of the seeded, incident-level split."""
    return _labelled(spark, data_dir).select("ID", "UpdatedOn", "Arrest",
                                             clf.in_test("ID").alias("in_test"))


def _scored_test_rows(prepared: DataFrame):
    rows = clf.labelled_rows(prepared).withColumn("in_test", clf.in_test("ID"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = clf.fit(rows.where(~F.col("in_test")))
    scored = fitted.model.transform(rows.where(F.col("in_test")))
    scored = scored.select("ID", "UpdatedOn", "CaseNumber", "ZIPCode", "PrimaryType", "Description",
                           "Arrest", "label", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    return fitted, scored


def held_out_metrics(prepared: DataFrame) -> DataFrame:
    """Train on about 80% of the prepared incidents; held-out confusion counts, precision and recall."""
    fitted, scored = _scored_test_rows(prepared)
    metrics = clf.confusion(scored, fitted.index_of(clf.POSITIVE))
    return metrics.select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        "tp", "fp", "fn", "tn", "precision", "recall",
        F.lit(fitted.train_seconds).alias("train_seconds"))


def arrest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the classifier on the stored incidents."""
    return held_out_metrics(prepared_rows(spark, data_dir))


def arrest_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten held-out rows, first by incident id, with true and predicted labels."""
    _, scored = _scored_test_rows(prepared_rows(spark, data_dir))
    return (scored.orderBy("ID", "UpdatedOn", "ZIPCode", "CaseNumber", "PrimaryType", "Description")
            .limit(PREVIEW_ROWS)
            .select("PrimaryType", "Description", "Arrest", "label", "prediction"))


def arrest_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts, precision and recall per offense category."""
    fitted, scored = _scored_test_rows(prepared_rows(spark, data_dir))
    return clf.confusion(scored, fitted.index_of(clf.POSITIVE), ["PrimaryType"]).select(
        "PrimaryType", "tp", "fp", "fn", "tn", "precision", "recall")
