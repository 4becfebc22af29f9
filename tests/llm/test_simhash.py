import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boardpulse.llm import bk_trees, links, queries, simhash
from boardpulse.llm.batches import RaggedArray
from boardpulse.llm.corpus import read
from boardpulse.sources.workspace import Workspace
from tests.llm.corpora import (
    create_documents_df,
    compute_component_ids,
    make_edge_case_documents,
    generate_text,
    to_multiset,
    tokenize,
)


def reference_simhash(text, shingle_size=4):
    words = tokenize(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, radius=4):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(
            [0, rng.choice(fingerprints), fingerprints[-1], rng.getrandbits(64)]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64)


NEAR_DUPLICATE_DOCUMENTS = [
    *make_edge_case_documents(),
    *((100 + n, f"{generate_text(70, 400)} ending {n}") for n in range(12)),
    *((200 + n, generate_text(71, 30)) for n in range(30)),
]


def test_bk_tree_search_returns_exactly_the_fingerprints_within_radius(monkeypatch):
    fingerprints = generate_clustered_fingerprints(400)
    trees = RaggedArray(fingerprints, np.array([0, 1, 150, len(fingerprints)]))
    edges = bk_trees.build_trees(trees)
    comparison_counts = []
    hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    actual_pairs = {
        (a, b) for a, b in zip(*bk_trees.search(trees, edges, trees, 4)) if a < b
    }
    tree_ids = trees.owners
    assert actual_pairs == {
        (a, b)
        for a, b in find_near_duplicate_pairs(fingerprints.tolist())
        if tree_ids[a] == tree_ids[b]
    }
    assert sum(comparison_counts) < 0.6 * np.sum(trees.lengths**2)


@pytest.mark.parametrize("count", [10, 10**7, 10**9, 10**11])
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(count):
    masks = simhash.build_shard_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)
    assert (
        count / 2 ** min((mask % 2**64).bit_count() for mask in masks)
        <= 2 * simhash.SHARD_SIZE
    )


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1])
def test_splitting_oversized_shards_preserves_connected_components(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    fingerprints = generate_clustered_fingerprints(600).tolist()
    with Workspace(spark) as workspace:
        nodes_df = spark.createDataFrame(
            [(value,) for value in fingerprints], "node long"
        )
        edges = simhash.link_similar_fingerprints(nodes_df, 4, 8, workspace).collect()
    pairs = [(fingerprints.index(src), fingerprints.index(dst)) for src, dst in edges]
    assert compute_component_ids(fingerprints, pairs) == compute_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_hot_bucket_is_split_into_bounded_blocks(spark):
    members_df = spark.range(9_000).selectExpr(
        "id AS node", "if(id % 3 = 0, -1, id) AS bucket"
    )
    with Workspace(spark) as workspace:
        blocks_df = links.split_into_blocks(members_df, ["bucket"], 100, workspace)
        block_sizes_df = blocks_df.groupBy("bucket", "block").count()
        max_block_size, total_rows = block_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert max_block_size < 150 and total_rows == 9_000


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    rows = simhash.near_duplicate_groups(
        create_documents_df(spark, NEAR_DUPLICATE_DOCUMENTS)
    ).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows
    ) == to_multiset(brute_force_clusters(NEAR_DUPLICATE_DOCUMENTS))


def test_drop_near_duplicates_keeps_one_row_per_group_and_shuffles_rows_once(
    spark, no_broadcasts
):
    documents_df = create_documents_df(spark, NEAR_DUPLICATE_DOCUMENTS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    fingerprints = [reference_simhash(text) for _, text in NEAR_DUPLICATE_DOCUMENTS]
    first_row_indices = set(
        compute_component_ids(
            range(len(fingerprints)), find_near_duplicate_pairs(fingerprints)
        )
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning(row") == 2 == plan.count("Exchange") - 1
    )
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        NEAR_DUPLICATE_DOCUMENTS[index] for index in first_row_indices
    )


def test_near_duplicate_groups_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_near_duplicate_documents_query_matches_brute_force(spark, small_sample):
    rows = read(spark, small_sample, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_clusters(rows)
    ]
    assert to_multiset(
        queries.near_duplicate_documents(spark, small_sample)
    ) == to_multiset(expected)
