"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the stored tables. All but the last return documents; the last
returns where each piece of a document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.llm.exact_dedup import exact_copies
from geoincidents.llm.near_dedup import near_duplicates
from geoincidents.llm.packing import pack_documents, read_tokenizer
from geoincidents.llm.quality import fit_quality, score_quality
from geoincidents.llm.source_mixing import mix_sources
from geoincidents.llm.storage import stored
from geoincidents.sources.tables import read_table


def _only_kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` keeps, one row for each even where rows repeat."""
    kept = decisions.where("kept").select("text_key")
    keyed = docs.withColumn("text_key", F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return keyed.join(kept, "text_key", "left_semi").dropDuplicates(["text_key"]).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, the newest."""
    return _only_kept(docs, exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all documents without words."""
    return _only_kept(docs, near_duplicates(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents by their source's target rate and shuffle them."""
    return mix_sources(docs).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each result written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
