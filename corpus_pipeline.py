"""Corpus preprocessing: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory, so losing an executor never forces an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.llm import quality, queries, simhash, winnowing
from boardpulse.llm.corpus import read
from boardpulse.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labeled data in ``sf_dir``.

    Null text is scored as empty, and identical texts score the same. No labels means no filtering.
    """
    return quality.drop_rejected(docs, queries.train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster.

    Null and blank texts form one cluster, null ids sort last, and duplicate rows are kept once.
    """
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    return winnowing.drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), window=10
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, token ``ids`` and round-trip decoding check.

    Null or empty text produces no token ids. All other columns are dropped.
    """
    return queries.encode_with_round_trip_check(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
