"""Scores document quality with a byte-level neural network trained on labelled examples."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm import byte_network
from boardpulse.llm.batches import slice_column
from boardpulse.llm.byte_network import Weights
from boardpulse.llm.corpus import select_texts, text_or_empty
from boardpulse.llm.python_tasks import prepare_tasks

THRESHOLD = 0.3


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], list[int]]:
    """Sample labelled texts in hash order, applying the size limits before collecting any text."""
    texts = select_texts(documents).withColumn("draw", F.xxhash64("doc_id", "text"))
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    candidates = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .filter(F.col("size") <= max_bytes)
        .distinct()
        .join(valid_labels.distinct(), "doc_id")
        .orderBy("draw", "quality")
        .take(max_rows)
    )
    cumulative_bytes = accumulate(row["size"] for row in candidates)
    sample = [
        row for row, total in zip(candidates, cumulative_bytes) if total <= max_bytes
    ]
    if not sample:
        return [], []
    hashes = pa.table({"draw": [row["draw"] for row in sample]})
    sample_keys = F.broadcast(documents.sparkSession.createDataFrame(hashes))
    text_by_hash = dict(
        texts.join(sample_keys, "draw", "semi")
        .select("draw", "text")
        .distinct()
        .collect()
    )
    return [text_by_hash[row["draw"]].encode() for row in sample], [
        row["quality"] for row in sample
    ]


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 48 << 20,
    steps: int = 600,
) -> Weights:
    """Train the network on the ``quality`` label (0 or 1) of each ``doc_id`` in ``labels``.

    Uses a random sample of full texts, capped at ``max_rows`` rows and ``max_bytes`` bytes, that is
    independent of row order and partitioning. The text is the only feature. Null labels and ids are
    skipped, duplicate rows count once, and a document with both labels is an example of each class.
    With no training examples, every text scores 0.5.
    """
    return byte_network.fit(
        *_sample_training_examples(documents, labels, max_rows, max_bytes), steps
    )


def quality_score(weights: Weights) -> Column:
    """Return the probability that the full ``text`` is high quality. Null is scored as empty."""

    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = slice_column(texts.cast(pa.large_binary()))
        scores = [byte_network.predict(weights, chunk.to_pylist()) for chunk in chunks]
        return pa.array(np.concatenate([[], *scores]))

    prepare_tasks(SparkSession.active())
    return F.arrow_udf(score_texts, "double")(text_or_empty())


def classify(
    documents: DataFrame, weights: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Existing columns with these names are replaced.
    """
    scored = documents.withColumn("score", quality_score(weights))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_rejected(
    documents: DataFrame, weights: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
    return documents.filter(quality_score(weights) >= threshold)
