"""Byte-level prediction by partial matching (PPM), with the context trie stored as a DataFrame.

Implements Cleary and Witten (1984) with Moffat's escape method C (1990). A byte is predicted by the
longest context in which it was observed. Each longer context first emits an escape, whose count is
that context's number of distinct bytes, and those bytes are then excluded from shorter contexts.
Because a context contains every byte observed in a longer one, exclusion reduces to one factor per
trie node, which is stored as part of the escape probability.

The byte 0xFF never occurs in UTF-8, so it marks both the start and the end of a text.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.batches import RaggedArray, lengths_to_offsets
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace

BOUNDARY_SYMBOL = 0xFF
ALPHABET_SIZE = 256
# A byte and its context must fit in a signed 64-bit integer.
MAX_ORDER = 6

NODE_KEY_COLUMNS = ["depth", "context"]


def extract_byte_ngrams(texts: RaggedArray, order: int) -> RaggedArray:
    """Pack each byte and end-of-text marker into an integer with its ``order`` preceding bytes."""
    pad_positions = np.repeat(texts.offsets[1:], order + 1)
    left_padding = np.full(8, BOUNDARY_SYMBOL, np.uint8)
    padded = np.concatenate(
        [left_padding, np.insert(texts.values, pad_positions, BOUNDARY_SYMBOL)]
    )
    byte_windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=1)
    end_positions = texts.offsets[1:] + np.arange(len(texts)) * (order + 1)
    is_target = np.ones(len(byte_windows), bool)
    is_target[end_positions[:, None] + np.arange(1, order + 1)] = False
    ngrams = byte_windows & ((1 << 8 * (order + 1)) - 1)
    return RaggedArray(ngrams[is_target], lengths_to_offsets(texts.lengths + 1))


def _last_bytes(packed: Column, num_bytes: Column) -> Column:
    return packed.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), 8 * num_bytes) - 1
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context depth, with its last byte as ``symbol``."""
    context = _last_bytes(F.shiftright("key", 8), F.col("depth"))
    symbol = F.col("key").bitwiseAND(0xFF).cast("short")
    return ngrams.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns({"context": context, "symbol": symbol})


def build_trie(ngram_counts: DataFrame, order: int, workspace: Workspace) -> DataFrame:
    """Build the trie, one row per context, from the ``count`` of each n-gram ``key``.

    ``counts`` maps each byte following the context to its frequency, and ``mass`` is their sum plus
    the escape count. ``escape`` is the log10 escape probability, scaled up for the mass excluded
    from the parent context. No grouping or join key has more than 256 rows.
    """
    by_context_symbol = _explode_contexts(ngram_counts, order).groupBy(
        *NODE_KEY_COLUMNS, "symbol"
    )
    nodes = workspace.save(
        by_context_symbol.agg(F.sum("count").alias("count"))
        .groupBy(*NODE_KEY_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                "counts"
            ),
            (F.sum("count") + F.count("*")).alias("mass"),
        )
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("context").alias("parent"),
        F.col("counts").alias("parent_counts"),
        F.col("mass").alias("parent_mass"),
    )
    parent_context = _last_bytes(
        F.col("context"), F.greatest(F.col("depth") - 1, F.lit(0))
    )
    # The root backs off to a uniform distribution, in which every byte has a count of one.
    parent_mass = F.coalesce("parent_mass", F.lit(ALPHABET_SIZE))
    excluded_mass = F.aggregate(
        F.map_keys("counts"),
        F.lit(0).cast("long"),
        lambda acc, symbol: acc + F.coalesce(F.col("parent_counts")[symbol], F.lit(1)),
    )
    escape = (
        F.size("counts")
        / F.col("mass")
        * F.try_divide(parent_mass, parent_mass - excluded_mass)
    )
    return (
        nodes.withColumn("parent", parent_context)
        .join(parents, ["depth", "parent"], "left")
        .select(*NODE_KEY_COLUMNS, "counts", "mass", F.log10(escape).alias("escape"))
    )


def score_seen_ngrams(trie: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` and ``log_probability`` of each n-gram ``key`` that needs no escape."""
    leaves = trie.filter(F.col("depth") == order)
    return leaves.select(
        "context", "mass", F.explode("counts").alias("symbol", "count")
    ).select(
        (F.shiftleft("context", 8) + F.col("symbol")).alias("key"),
        "count",
        F.log10(F.col("count") / F.col("mass")).alias("log_probability"),
    )


def predict(ngrams: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Compute the base-10 ``log_probability`` of the last byte of each distinct n-gram ``key``.

    Unseen contexts are skipped with no penalty. Short contexts are hot keys, so they are salted.
    """
    contexts = lookup(
        _explode_contexts(ngrams, order), trie, NODE_KEY_COLUMNS, spread_by="key"
    )
    symbol_logp = F.log10(F.try_element_at("counts", "symbol") / F.col("mass"))
    deepest_logp = F.max_by(
        symbol_logp, F.when(symbol_logp.isNotNull(), F.col("depth"))
    )
    escape_logp = F.sum(F.when(symbol_logp.isNull(), F.col("escape")))
    logp = F.coalesce(deepest_logp, F.lit(-math.log10(ALPHABET_SIZE))) + F.coalesce(
        escape_logp, F.lit(0.0)
    )
    return contexts.groupBy("key").agg(logp.alias("log_probability"))
