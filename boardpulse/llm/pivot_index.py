"""Clusters near-duplicate embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order of distance (Chavez,
Figueroa and Navarro, 2008). A vector's signature is the ordered list of its nearest pivots, and the
vector is added to the posting lists of the first few. Two vectors in a posting list are candidates
if their signatures share enough pivots, and are linked if their exact cosine meets the threshold.

A large cluster of near-duplicates pulls a pivot toward its centroid. The vectors within half the
threshold angle of that pivot form its core. By the triangle inequality they are all linked, so their
links are counted without comparisons, and they are only compared with vectors outside their core.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.llm.batches import RaggedArray, concat_ranges
from boardpulse.llm.links import label_local_components, with_components
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.operators.skew import lookup, shuffle_partitions
from boardpulse.sources.workspace import Workspace, materialize

SAMPLE_PER_PIVOT = 2
# Pivot spacing, as a multiple of the threshold angle. Duplicates would rank closer pivots differently.
PIVOT_SPACING = 3
RANKED_AT_ONCE = 256
# Cosine margin inside half the threshold angle, so rounding errors cannot add false links to a core.
CORE_MARGIN = 1e-9

_NO_CORE = -1
_LIST = ["label", "width", "pivot"]


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    The pivot count is up to about twice the square root of the number of distinct vectors, capped at
    ``max_pivots``. Pivots are chosen from a sample of at most twice that size. Each vector has a
    signature of ``described`` pivots and is added to the posting lists of the nearest ``posted``.
    Candidate pairs share at least ``min_shared`` pivots. Posting lists longer than ``block_size`` are
    compared block by block. Cores with fewer than ``min_core`` vectors use regular comparisons.
    """

    described: int = 12
    posted: int = 4
    min_shared: int = 3
    max_pivots: int = 16_384
    block_size: int = 1024
    min_core: int = 256

    def __post_init__(self) -> None:
        if not (
            1 <= self.posted <= self.described and self.min_shared <= self.described
        ):
            raise ValueError(
                "posted and shared pivots must be among the described ones"
            )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64, copy=False)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert to float64 unit vectors of size ``dim``, summing components by index modulo ``dim``."""
    rows = RaggedArray.of_lists(vectors)
    columns = concat_ranges(np.zeros(len(rows), np.int64), rows.lengths) % dim
    max_abs = np.maximum.reduceat(np.abs(rows.values), rows.offsets[:-1]).astype(
        np.float64
    )
    scaled = rows.values / max_abs[rows.owners]
    matrix = np.bincount(rows.owners * dim + columns, scaled, len(rows) * dim)
    return _normalize_rows(matrix.reshape(-1, dim))


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Select well-separated pivots from a sample, padding with random directions if too few.

    Each pivot is moved to the centroid of itself and the samples rejected as too close to it.
    """
    num_vectors = vectors.count()
    target_count = min(
        index.max_pivots, math.ceil(2 * math.sqrt(num_vectors)) + index.described
    )
    sample_size = SAMPLE_PER_PIVOT * target_count
    downsampled = vectors.filter(
        F.pmod("identity.first", max(1, num_vectors // (2 * sample_size))) == 0
    )
    sample = (
        downsampled.orderBy("identity")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dim = int(RaggedArray.of_lists(sample).lengths.max(initial=1))
    max_cosine = math.cos(min(PIVOT_SPACING * math.acos(threshold), math.pi))
    pivots = np.random.default_rng(0).normal(
        size=(max(target_count, index.described), dim)
    )
    pivots = _normalize_rows(pivots).astype(np.float32)
    num_selected = 0
    neighbour_sums = np.zeros_like(pivots)
    for candidate in _to_unit_vectors(sample, dim).astype(np.float32):
        cosines = pivots[:num_selected] @ candidate
        if np.any(cosines >= max_cosine):
            neighbour_sums[cosines.argmax()] += candidate
        elif num_selected < target_count:
            pivots[num_selected] = candidate
            num_selected += 1
    return _normalize_rows(
        (pivots + neighbour_sums)[: max(num_selected, index.described)]
    ).astype(np.float32)


def _assign_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add each vector's ordered nearest ``pivots``, and ``central`` if within the first's core radius."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(
        _choose_pivots(vectors, threshold, index)
    )
    top_k = index.described
    half_angle_cosine = math.sqrt((1 + threshold) / 2)

    def compute_signatures(batch: pa.Array) -> pa.Array:
        pivots = broadcast_pivots.value
        dim = broadcast_pivots.value.shape[1]
        signatures = np.empty((len(batch), top_k), np.int32)
        cosines = np.empty(len(batch))
        for start in range(0, len(batch), RANKED_AT_ONCE):
            chunk = slice(start, start + RANKED_AT_ONCE)
            unit_vectors = _to_unit_vectors(batch[chunk], dim)
            distances = -unit_vectors.astype(np.float32) @ pivots.T
            nearest = np.argpartition(distances, top_k - 1, axis=1)[:, :top_k]
            sort_order = np.argsort(
                np.take_along_axis(distances, nearest, axis=1), axis=1
            )
            signatures[chunk] = np.take_along_axis(nearest, sort_order, axis=1)
            cosines[chunk] = (
                unit_vectors * _normalize_rows(pivots[signatures[chunk, 0]])
            ).sum(axis=1)
        has_same_dim = RaggedArray.of_lists(batch).lengths == dim
        is_central = has_same_dim & (cosines >= half_angle_cosine + CORE_MARGIN)
        pivot_lists = RaggedArray(
            signatures.ravel(), np.arange(len(batch) + 1) * top_k
        ).to_lists()
        return pa.StructArray.from_arrays(
            [pivot_lists, pa.array(is_central)], ["pivots", "central"]
        )

    signature = F.arrow_udf(compute_signatures, "pivots array<int>, central boolean")(
        "vector"
    )
    return vectors.withColumn("description", signature).select(
        "node", "copies", "label", "vector", "description.*"
    )


def _with_cores(
    indexed_vectors: DataFrame, min_core: int, workspace: Workspace
) -> DataFrame:
    """Add each vector's ``core`` (the core's lowest node id) and ``core_copies`` (its row count)."""
    core_keys = ["label", "nearest"]
    indexed_vectors = indexed_vectors.withColumn("nearest", F.col("pivots")[0])
    cores = workspace.save(
        indexed_vectors.filter("central")
        .groupBy(*core_keys)
        .agg(
            F.min("node").alias("core"),
            F.sum("copies").alias("core_copies"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") >= min_core)
        .drop("size")
    )
    core_id = F.coalesce(F.when(F.col("central"), F.col("core")), F.lit(_NO_CORE))
    return lookup(indexed_vectors, cores, core_keys, spread_by="node").withColumn(
        "core", core_id
    )


def _cells(members: DataFrame, index: PivotIndex, workspace: Workspace) -> DataFrame:
    """Replicate each vector for every block pair (``low``, ``high``) in which it is compared.

    In a posting list, each core and the non-core vectors get ``own`` blocks starting at ``first``.
    Each block is paired with every block in the list, except those of the same core.
    """
    pivot = F.explode(F.slice("pivots", 1, index.posted)).alias("pivot")
    dim = F.size("vector").alias("width")
    postings = members.select(
        "node", "copies", "label", "vector", "pivots", "core", dim, pivot
    )
    group_blocks, first_block, total_blocks = map(F.col, ["own", "first", "blocks"])
    # A posting list has at most one core per pivot, which bounds the window size.
    posting_list_window = Window.partitionBy(*_LIST)
    block_layout = workspace.save(
        postings.groupBy(*_LIST, "core")
        .agg(F.ceil(F.count("*") / index.block_size).alias("own"))
        .withColumn(
            "first",
            F.sum(group_blocks).over(posting_list_window.orderBy("core"))
            - group_blocks,
        )
        .withColumn("blocks", F.sum(group_blocks).over(posting_list_window))
        .filter(total_blocks > 1)
    )
    skipped_blocks = F.when(F.col("core") != _NO_CORE, group_blocks).otherwise(0)
    paired_block = (first_block + F.col("step")) % total_blocks
    return (
        lookup(postings, block_layout, [*_LIST, "core"], spread_by="node")
        .fillna({"own": 1, "first": 0, "blocks": 1})
        .filter(skipped_blocks < total_blocks)
        .withColumn("block", first_block + F.pmod(F.xxhash64("node"), group_blocks))
        .withColumn("step", F.explode(F.sequence(skipped_blocks, total_blocks - 1)))
        .withColumns(
            {
                "low": F.least("block", paired_block),
                "high": F.greatest("block", paired_block),
            }
        )
        .drop("core", "own", "first", "blocks", "step")
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the shared pivots with an id less than ``below`` for each pair of rows."""
    membership = np.zeros((max(left.max(), right.max()) + 1, len(right)), np.uint8)
    membership[right, np.arange(len(right))[:, None]] = right < below
    return sum(membership[pivots] for pivots in left.T)


def _compare_blocks(
    block_pair: pa.Table, threshold: float, index: PivotIndex
) -> pa.Table:
    """Compare two blocks, returning each linked node's match count and local component root."""
    pivot, low, high = (
        block_pair[name][0].as_py() for name in ("pivot", "low", "high")
    )
    nodes, copies, blocks = (
        block_pair[name].to_numpy() for name in ("node", "copies", "block")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    src = dst = left[:0]
    if len(left) and len(right) and len(block_pair) > 1:
        signatures = (
            block_pair["pivots"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block_pair), -1)
        )
        posted_pivots = signatures[:, : index.posted]
        candidates = (
            _count_shared_pivots(signatures[left], signatures[right])
            >= index.min_shared
        )
        # Deduplicate pairs across posting lists: count each only under its lowest shared pivot id.
        candidates &= (
            _count_shared_pivots(posted_pivots[left], posted_pivots[right], below=pivot)
            == 0
        )
        if low == high:
            candidates = np.triu(candidates, 1)
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        candidates = candidates[row_mask][:, column_mask]
        vectors = block_pair["vector"].combine_chunks()
        unit_vectors = _to_unit_vectors(vectors, len(vectors[0]))
        src, dst = np.nonzero(
            candidates & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
        )
        src, dst = left[src], right[dst]
    match_counts = np.zeros(len(block_pair), np.int64)
    np.add.at(match_counts, src, copies[dst])
    np.add.at(match_counts, dst, copies[src])
    roots = nodes[label_local_components(len(block_pair), src, dst)]
    return pa.table({"node": nodes, "other": roots, "partners": match_counts}).filter(
        match_counts > 0
    )


def _find_similar_vectors(
    vectors: DataFrame, threshold: float, index: PivotIndex, workspace: Workspace
) -> DataFrame:
    indexed_vectors = workspace.save(_assign_pivots(vectors, threshold, index))
    members = _with_cores(indexed_vectors, index.min_core, workspace)
    pair_keys = [*_LIST, "low", "high"]
    block_links = (
        _cells(members, index, workspace)
        .repartition(shuffle_partitions(vectors), *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(
            lambda rows: _compare_blocks(rows, threshold, index),
            "node long, other long, partners long",
        )
    )
    core_members = members.filter(F.col("core") != _NO_CORE)
    return block_links.union(
        core_members.select("node", "core", F.col("core_copies") - F.col("copies"))
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and high cosine similarity.

    Returns every row with ``n_links`` (the number of other rows linked to it), ``component_id`` (the
    lowest id in its connected component) and ``kept`` (whether it has that id). Every link meets
    ``threshold``. Identical vectors are always linked, but a few other links may be missed.

    Rows with a null label are never linked, nor are vectors that are null, empty, zero or contain a
    null or non-finite value. Vectors of different lengths never match. Duplicate rows count as
    separate vectors. Rows with a null id are linked normally, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    prepare_tasks(embeddings.sparkSession)
    # Deduplicate exact copies before searching, using two hashes as a 128-bit key.
    dedup_key = F.struct(
        F.xxhash64("label", "vector").alias("first"),
        F.xxhash64("vector", "label").alias("second"),
    )
    keyed_rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector")
    ).withColumn("identity", F.when(_is_valid_vector(), dedup_key))
    with Workspace(embeddings.sparkSession) as workspace:
        vectors = workspace.save(
            keyed_rows.dropna(subset="identity")
            .groupBy("identity")
            .agg(
                F.first("label").alias("label"),
                F.first("vector").alias("vector"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        links = workspace.save(
            _find_similar_vectors(vectors, threshold, index, workspace)
        )
        nodes = vectors.drop("label", "vector").join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        components = with_components(nodes, links.select("node", "other"), workspace)
        clustered = lookup(
            keyed_rows.select("vec_id", "identity"), components, ["identity"], "vec_id"
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            clustered.fillna({"partners": 0, "copies": 1}).select(
                "vec_id",
                (F.col("partners") + F.col("copies") - 1).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
