from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boardpulse.llm import queries
from boardpulse.llm.corpus import read
from boardpulse.llm.sharding import (
    assign_shards,
    build_maglev_table,
    shard_names,
    write_shards,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    to_multiset,
    uses_python,
)


def test_maglev_table_matches_reference_implementation():
    names, expected = ["a", "b", "c"], [None] * 13
    for i in range(13):
        name = names[i % 3]
        slot = xxh64_intdigest(name, 0) % 13
        step = xxh64_intdigest(name, 1) % 12 + 1
        while expected[slot]:
            slot = (slot + step) % 13
        expected[slot] = name
    assert build_maglev_table(names[::-1], 13) == expected


def test_maglev_table_is_balanced_and_adding_a_shard_remaps_few_slots():
    before = build_maglev_table(shard_names(64))
    after = build_maglev_table(shard_names(65))
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 65


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("", 7), ("aa", 7), ("abc", 2)]
)
def test_build_maglev_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(list(shards), slots)


def test_assign_shards_avoids_python_udfs_and_shuffles(spark, no_broadcasts):
    sharded_df = assign_shards(spark.range(100), ["id"], shard_names(4), 101)
    assert not uses_python(sharded_df)
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_write_shards_writes_each_row_to_its_assigned_shard(spark, tmp_path, rows):
    documents_df = create_documents_df(spark, rows)
    names = shard_names(5)
    conflicting_columns_df = documents_df.withColumns(
        {"shard": F.lit("old"), "slot": F.lit("old")}
    )
    stored_df = write_shards(
        conflicting_columns_df, str(tmp_path / "shards"), ["doc_id"], names, 101
    )
    assert to_multiset(stored_df.drop("slot", "shard")) == to_multiset(documents_df)
    for row in stored_df.withColumn("hash", F.xxhash64("doc_id")).collect():
        assert (
            row.slot == row.hash % 101
            and row.shard == build_maglev_table(names, 101)[row.slot]
        )


def test_document_shards_query_returns_every_document(spark, small_sample):
    expected_df = read(spark, small_sample, "documents").select(
        "doc_id", F.crc32("text")
    )
    actual_df = queries.document_shards(spark, small_sample, shards=4)
    assert to_multiset(actual_df.select("doc_id", "text_crc32")) == to_multiset(
        expected_df
    )
