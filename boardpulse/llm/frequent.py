"""Corpus-wide key counts, and lookups that handle frequent and rare keys separately.

A table of all words or n-grams grows with the corpus and is too large to broadcast, while joining
every occurrence would shuffle several times the corpus size with heavy key skew. Instead, a bounded
number of the most frequent keys is broadcast, and only occurrences of the remaining keys are
joined. The split affects how a key is looked up, never the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.batches import Batches, slice_batches
from boardpulse.llm.python_tasks import prepare_tasks

# A task flushes its partial counts once it has buffered this many rows.
MAX_BUFFERED_ROWS = 800_000

KeyExtractor = Callable[[pa.Array], pa.Array]


def _merge_counts(partial_counts: list[pa.Table], at_least: int) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    totals = grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    return totals.filter(pc.greater_equal(totals["count"], at_least))


def _flush_counts(partial_counts: list[pa.Table], at_least: int) -> Batches:
    yield from _merge_counts(partial_counts, at_least).to_batches(100_000)
    partial_counts.clear()
    pa.default_memory_pool().release_unused()


def _count_partition_keys(
    keys_of: KeyExtractor, at_least: int, batches: Batches
) -> Batches:
    partial_counts = []
    for batch in slice_batches(batches):
        keys, counts = pc.value_counts(keys_of(batch["text"])).flatten()
        partial_counts.append(pa.table({"key": keys, "count": counts}))
        if sum(map(len, partial_counts)) >= MAX_BUFFERED_ROWS:
            yield from _flush_counts(partial_counts, at_least)
    if partial_counts:
        yield from _flush_counts(partial_counts, at_least)


def count_keys(
    texts_df: DataFrame,
    keys_of: KeyExtractor,
    key_type: str,
    repeated_only: bool = False,
) -> DataFrame:
    """Return the ``count`` of each ``key`` that ``keys_of`` extracts from batches of ``text``.

    Counts are exact unless ``repeated_only`` is set, which drops keys a task sees only once per
    flush. That is enough to identify the frequent keys and shuffles far less data.
    """
    prepare_tasks(texts_df.sparkSession)
    count_partition = partial(_count_partition_keys, keys_of, 2 if repeated_only else 1)
    counts_df = texts_df.select("text").mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def most_frequent(
    counts_df: DataFrame, limit: int, key_bytes: int | None = None
) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram to avoid a sort.

    A ``key`` longer than ``key_bytes`` counts as multiple rows, which bounds the result size.
    """
    bucket = F.floor(8 * F.log2("count")).alias("band")
    size = F.sum(F.ceil(F.length("key") / key_bytes)) if key_bytes else F.count("*")
    cumulative_rows = 0
    for row in sorted(
        counts_df.groupBy(bucket).agg(size.alias("rows")).collect(), reverse=True
    ):
        cumulative_rows += row["rows"]
        if cumulative_rows > limit:
            return counts_df.filter(bucket > row["band"])
    return counts_df


def lookup_indices(
    keys: pa.Array, known_keys: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is missing."""
    encoded = keys.dictionary_encode()
    # The hash table is rebuilt on every call, so build it over the small set of distinct keys.
    matches = (
        pc.index_in(known_keys, value_set=encoded.dictionary).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(encoded.dictionary), -1, np.int32)
    indices[matches[matched_indices]] = matched_indices
    return indices[encoded.indices.to_numpy()]


def get_unmatched_keys(
    keys: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the keys not found by :func:`lookup_indices`, grouped per text using ``offsets``."""
    unmatched_indices = np.flatnonzero(indices < 0)
    text_offsets = pa.array(np.searchsorted(unmatched_indices, offsets), pa.int32())
    return pa.ListArray.from_arrays(text_offsets, keys.take(unmatched_indices))
