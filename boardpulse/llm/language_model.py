"""Score documents by their code length under a pretrained byte-level PPM model.

A word unigram model with add-one smoothing provides a baseline. Both models split the text on ASCII
whitespace, lowercase A-Z and append an end-of-text marker. For the byte model, each word is
terminated by a space.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.llm import ppm
from boardpulse.llm.batches import Batches, RaggedArray, slice_batches, split_words
from boardpulse.llm.corpus import select_texts
from boardpulse.llm.frequent import (
    count_keys,
    lookup_indices,
    most_frequent,
    get_unmatched_keys,
)
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace, materialize

# Longer words are never broadcast, so the number of keys bounds the size of the broadcast.
BROADCAST_WORD_BYTES = 64

_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_symbols long, word_logs double, rare_words array<binary>, "
    "gram_logs double, rare_grams array<long>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The model returned by :func:`train`. Neither table is pruned; both grow with the corpus."""

    order: int
    trie: DataFrame
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def _extract_words(texts: pa.Array) -> pa.Array:
    return split_words(texts)[0].to_binary()


def _extract_ngrams(order: int, texts: pa.Array) -> pa.Array:
    words, text_offsets = split_words(texts)
    return pa.array(ppm.extract_byte_ngrams(words.merge(text_offsets), order).values)


def train(documents_df: DataFrame, order: int = 4) -> LanguageModel:
    """Train by counting words and contexts of up to ``order`` bytes in each full ``text``.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input gives a
    uniform distribution over bytes.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {ppm.MAX_ORDER}")
    texts_df = select_texts(documents_df)
    word_counts_df = materialize(count_keys(texts_df, _extract_words, "binary"))
    with Workspace(documents_df.sparkSession) as workspace:
        ngram_counts_df = count_keys(texts_df, partial(_extract_ngrams, order), "long")
        trie_df = materialize(ppm.build_trie(ngram_counts_df, order, workspace))
    n_words, n_distinct = word_counts_df.agg(F.sum("count"), F.count("*")).first()
    n_texts = texts_df.count()
    return LanguageModel(
        order,
        trie_df,
        word_counts_df,
        n_texts,
        (n_words or 0) + n_texts,
        n_distinct + (n_texts > 0),
    )


def _sum_frequent(keys: pa.Array, offsets: np.ndarray, frequent: pa.Table) -> list:
    """Return the total weight of the frequent keys and the list of unmatched keys for each text."""
    indices = lookup_indices(keys, frequent["key"])
    weights = np.append(frequent["weight"].to_numpy(), 0.0)
    return [
        RaggedArray(weights[indices], offsets).sums(),
        get_unmatched_keys(keys, indices, offsets),
    ]


def _score_frequent(order: int, frequent: Broadcast, batches: Batches) -> Batches:
    frequent_words, frequent_ngrams = frequent.value
    column_names = [column.split()[0] for column in _PARTIAL_SCORES_SCHEMA.split(",")]
    for batch in slice_batches(batches):
        words, text_offsets = split_words(batch["text"])
        ngrams = ppm.extract_byte_ngrams(words.merge(text_offsets), order)
        columns = [batch["doc_id"], np.diff(text_offsets), ngrams.lengths]
        columns += _sum_frequent(words.to_binary(), text_offsets, frequent_words)
        columns += _sum_frequent(
            pa.array(ngrams.values), ngrams.offsets, frequent_ngrams
        )
        yield pa.record_batch(columns, column_names)


def _sum_rare(
    partial_scores_df: DataFrame, column: str, weights_df: DataFrame
) -> DataFrame:
    """Join the keys in ``column`` to their weights; return the match count and sum per ``row``."""
    keys_df = partial_scores_df.select("row", F.explode(column).alias("key"))
    return (
        lookup(
            keys_df,
            weights_df.select("key", "weight"),
            ["key"],
            spread_by="row",
            how="inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias(f"known_{column}"),
            F.sum("weight").alias(f"{column}_logs"),
        )
    )


def score(
    documents_df: DataFrame, model: LanguageModel, broadcast_keys: int = 500_000
) -> DataFrame:
    """Score each full ``text``, returning one row per input row, including duplicates.

    ``score`` is the log10 probability under PPM, ``code_bits`` is the equivalent code length, and
    ``bits_per_byte`` is that length per encoded byte. ``base_score`` is the log10 probability under
    the word model. ``n_tokens`` counts the words plus the end marker, ``n_known`` counts those seen
    in training, and ``train_tokens`` is the total number of training tokens. Null or blank text is
    scored as just the end marker, a null ``doc_id`` is preserved, and other columns are ignored.

    At most ``broadcast_keys`` words and as many n-grams are broadcast. The rest are joined.
    """
    spark = documents_df.sparkSession
    prepare_tasks(spark)
    words_df = model.word_counts.withColumn("weight", F.log10(F.col("count") + 1))
    ngrams_df = ppm.score_seen_ngrams(model.trie, model.order).withColumnRenamed(
        "log_probability", "weight"
    )
    frequent = [
        most_frequent(df, broadcast_keys)
        .select("key", "weight")
        .toArrow()
        .combine_chunks()
        for df in (words_df.filter(F.length("key") <= BROADCAST_WORD_BYTES), ngrams_df)
    ]
    score_partition = partial(
        _score_frequent, model.order, spark.sparkContext.broadcast(frequent)
    )
    with Workspace(spark) as workspace:
        partial_scores_df = workspace.save(
            select_texts(documents_df)
            .mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
            .withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = partial_scores_df.select(
            F.explode("rare_grams").alias("key")
        ).distinct()
        rare_df = workspace.save(rare_df.join(ngrams_df.drop("count"), "key", "left"))
        unseen_df = rare_df.filter(F.col("weight").isNull()).select("key")
        rare_weights_df = workspace.save(
            rare_df.dropna().union(ppm.predict(unseen_df, model.trie, model.order))
        )
        totals_df = (
            partial_scores_df.join(
                _sum_rare(partial_scores_df, "rare_words", words_df), "row", "left"
            )
            .join(
                _sum_rare(partial_scores_df, "rare_grams", rare_weights_df),
                "row",
                "left",
            )
            .fillna(0, ["known_rare_words", "rare_words_logs", "rare_grams_logs"])
        )
        return materialize(_compute_scores(totals_df, model))


def _compute_scores(totals_df: DataFrame, model: LanguageModel) -> DataFrame:
    n_tokens = F.col("n_words") + 1
    known_words = F.col("n_words") - F.size("rare_words") + F.col("known_rare_words")
    log_numerator = (
        F.col("word_logs") + F.col("rare_words_logs") + math.log10(model.texts + 1)
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    log_probability = F.col("gram_logs") + F.col("rare_grams_logs")
    bits = -log_probability * math.log2(10)
    return totals_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (known_words + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * log_denominator).alias("base_score"),
        log_probability.alias("score"),
        bits.alias("code_bits"),
        (bits / F.col("n_symbols")).alias("bits_per_byte"),
    )
