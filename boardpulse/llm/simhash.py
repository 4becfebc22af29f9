"""Clusters near-duplicate documents by searching their SimHash fingerprints with BK-trees.

A single tree over all fingerprints would be too large and prune poorly, so they are sharded. The 64
bits are split into more bands than the maximum Hamming distance. By the pigeonhole principle, a
linked pair must match on some bands, and each combination of that many bands forms a shard key. The
search is therefore exact.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boardpulse.llm import bk_trees
from boardpulse.llm.batches import (
    Batches,
    RaggedArray,
    slice_column,
    lengths_to_offsets,
    concat_ranges,
    split_ranges_by_size,
    split_words,
)
from boardpulse.llm.corpus import row_key, text_or_empty
from boardpulse.llm.links import (
    label_local_components,
    split_into_blocks,
    with_components,
)
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.operators.skew import fits_broadcast, lookup, shuffle_partitions
from boardpulse.sources.workspace import Workspace, materialize

FINGERPRINT_BITS = 64
SEED = 42
# Bands are added until a shard's expected number of unrelated fingerprints is at most this.
SHARD_SIZE = 128
MAX_MATCHING_BANDS = 5
# Each task searches trees in batches sized by this worst-case number of pairs.
PAIRS_PER_SEARCH = 1 << 19


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words, text_offsets = split_words(texts)
    n_words = np.diff(text_offsets)
    shingle_counts = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    shingle_starts = concat_ranges(text_offsets[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle), shingle_counts
    )
    data = words.values.tobytes()
    spans = zip(
        words.offsets[shingle_starts].tolist(),
        (words.offsets[shingle_ends] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], SEED) for start, end in spans], "<u8"
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    offsets = lengths_to_offsets(shingle_counts)
    for bit in map(np.uint64, range(FINGERPRINT_BITS)):
        votes = RaggedArray(hashes >> bit & np.uint64(1), offsets).sums(np.uint64)
        fingerprints |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def fingerprint(shingle: int) -> Column:
    """Compute the SimHash of the full ``text`` value as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the ``shingle``-word shingles, including duplicates. A shorter text
    is a single shingle, and a null or blank text has a fingerprint of zero.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        results = [
            _compute_fingerprints(chunk, shingle)
            for chunk in slice_column(texts, 1 << 18)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *results]))

    prepare_tasks(SparkSession.active())
    return F.arrow_udf(fingerprint_texts, "long")(text_or_empty())


def build_shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one."""
    for matching_bands in range(1, MAX_MATCHING_BANDS + 1):
        if num_fingerprints <= SHARD_SIZE * 2 ** (
            FINGERPRINT_BITS * matching_bands / (radius + matching_bands)
        ):
            break
    bounds = [
        FINGERPRINT_BITS * i // (radius + matching_bands)
        for i in range(radius + matching_bands + 1)
    ]
    bands = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(bands, matching_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tree_edges(nodes: pa.Array) -> pa.Array:
    return bk_trees.build_trees(RaggedArray.of_lists(nodes)).to_lists()


def _search_trees(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        pair_counts = (
            RaggedArray.of_lists(batch["nodes"]).lengths
            * RaggedArray.of_lists(batch["probes"]).lengths
        )
        for start, stop in split_ranges_by_size(pair_counts, PAIRS_PER_SEARCH):
            trees, edges, probes = (
                RaggedArray.of_lists(batch[name][start:stop])
                for name in ("nodes", "edges", "probes")
            )
            probe_idx, node_idx = bk_trees.search(trees, edges, probes, radius)
            fingerprints, ids = np.unique(
                np.append(probes.values, trees.values), return_inverse=True
            )
            roots = label_local_components(
                len(fingerprints), ids[probe_idx], ids[len(probes.values) + node_idx]
            )
            non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"node": fingerprints[non_root], "other": fingerprints[roots][non_root]}
            )


def link_similar_fingerprints(
    nodes: DataFrame, radius: int, tree_size: int, workspace: Workspace
) -> DataFrame:
    """Return enough links to connect all distinct ``node`` fingerprints within ``radius`` bits.

    Shards larger than ``tree_size`` are split into multiple trees, and each pair of trees is searched
    separately. Trees are broadcast if they fit the session's threshold, and shuffle-joined otherwise.
    """
    prepare_tasks(nodes.sparkSession)
    masks = build_shard_masks(nodes.count(), radius)
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    members = nodes.select("node", F.explode(F.array(*shard_keys)).alias("shard"))
    trees = workspace.save(
        split_into_blocks(members, ["shard"], tree_size, workspace)
        .groupBy("shard", "block", "blocks")
        .agg(F.collect_list("node").alias("nodes"))
        .filter((F.size("nodes") > 1) | (F.col("blocks") > 1))
        .withColumn("edges", F.arrow_udf(_build_tree_edges, "array<int>")("nodes"))
    )
    join_keys = ["shard", "block", "probe_block"]
    probes = (
        trees.select(
            "shard", F.col("block").alias("probe_block"), F.col("nodes").alias("probes")
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), "probe_block")))
        .repartition(shuffle_partitions(nodes), *join_keys)
    )
    if fits_broadcast(trees):
        block_pairs = probes.join(F.broadcast(trees), ["shard", "block"])
    else:
        probe_blocks = F.explode(F.sequence("block", F.col("blocks") - 1))
        block_pairs = probes.join(
            trees.withColumn("probe_block", probe_blocks), join_keys
        )
    search_inputs = block_pairs.select("nodes", "edges", "probes")
    return search_inputs.mapInArrow(
        partial(_search_trees, radius), "node long, other long"
    )


def _cluster_documents(
    documents: DataFrame, shingle: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each ``row`` with its fingerprint (``node``), cluster (``root``) and ``component_id``."""
    if shingle < 1 or not 0 <= radius <= FINGERPRINT_BITS // 4:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS // 4}"
        )
    with Workspace(documents.sparkSession) as workspace:
        rows = documents.select(
            row_key().alias("row"), fingerprint(shingle).alias("node")
        )
        rows = workspace.save(rows)
        nodes = workspace.save(
            rows.groupBy("node").agg(F.min("row.doc_id").alias("first_id"))
        )
        components = with_components(
            nodes,
            link_similar_fingerprints(nodes, radius, tree_size, workspace),
            workspace,
        )
        return materialize(
            lookup(rows, components.drop("first_id"), ["node"], spread_by="row")
        )


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 4, max_distance: int = 4, tree_size: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. Rows with null or blank text or a
    null id are linked normally, and a component with only null ids has a null ``component_id``.
    Duplicate rows are preserved, and other columns are ignored.
    """
    clustered = _cluster_documents(documents, shingle, max_distance, tree_size)
    return clustered.select(
        "row.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, max_distance: int = 4, tree_size: int = 1024
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` cluster, preserving all columns.

    Keeps the row with the lowest id, breaking ties by text hash. Exact duplicates are kept once.
    """
    sort_key = F.struct(F.col("row.doc_id").isNull(), "row")
    clusters = _cluster_documents(documents, shingle, max_distance, tree_size).groupBy(
        "root"
    )
    representatives = clusters.agg(F.min(sort_key)["row"].alias("row"))
    keyed_rows = documents.select(
        row_key().alias("row"), F.struct("*").alias("document")
    )
    return (
        keyed_rows.dropDuplicates(["row"])
        .join(representatives, "row")
        .select("document.*")
    )
