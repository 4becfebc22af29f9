"""Tests that results stay correct and tasks stay balanced when one key has a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardpulse.functions.times import timestamp_ntz_literal
from boardpulse.operators import numbering
from boardpulse.operators.histories import (
    user_timeline,
    with_previous_row,
    with_running_aggregates,
)
from boardpulse.operators.layouts import PartitionLayout
from boardpulse.operators.skew import (
    find_hot_key_hashes,
    lookup,
    deduplicate_by_key,
    top_k_per_group,
)
from boardpulse.sources.workspace import Workspace
from tests.builders import parse_time
from tests.compare import assert_same_rows, collect_rows

NUM_ROWS = 60_000
NUM_PARTITIONS = 24


@pytest.fixture
def skewed(spark):
    """Return rows five seconds apart: a third for one user and a sixth with a null user_id."""
    row_id = F.col("id")
    user_id = F.when(row_id % 3 == 0, "busy").when(
        row_id % 6 != 1, (row_id % 997).cast("string")
    )
    log_time = timestamp_ntz_literal(parse_time("06-01")) + F.make_dt_interval(
        secs=row_id * 5
    )
    return spark.range(NUM_ROWS).select(
        "id", user_id.alias("user_id"), log_time.alias("log_time")
    )


@pytest.fixture
def names(spark):
    user_id = F.when(F.col("id") == 900, "busy").otherwise(F.col("id").cast("string"))
    return spark.range(901).select(user_id.alias("user_id"), F.hex("id").alias("name"))


@pytest.fixture
def many_tasks(configure, no_broadcasts):
    configure("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    configure("spark.sql.adaptive.enabled", "false")


def assert_balanced(df, column):
    """Assert each output partition is under twice its share. Counting ``column`` forces its evaluation."""
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.count(column)
    )
    assert (
        max(row.n for row in partition_counts.collect()) < 2 * NUM_ROWS / NUM_PARTITIONS
    )


def test_detects_frequent_user_and_null_as_hot_keys(skewed):
    assert len(find_hot_key_hashes(skewed, ["user_id"])) == 2
    assert find_hot_key_hashes(skewed, ["id"]) == []


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, names, how):
    salted_df = lookup(skewed, names, ["user_id"], spread_by="id", how=how)
    assert_same_rows(salted_df, skewed.join(names, "user_id", how))


@pytest.mark.usefixtures("many_tasks")
def test_lookup_partitions_are_balanced(skewed, names):
    assert_balanced(lookup(skewed, names, ["user_id"], spread_by="id"), "name")


@pytest.mark.usefixtures("no_broadcasts")
def test_cached_partitions_are_balanced_and_preserved_by_join(skewed, names):
    layout = PartitionLayout.of(
        skewed, "user_id", spread_by="id", partitions=NUM_PARTITIONS
    )
    with layout.hold(skewed) as cached_df:
        assert_balanced(cached_df, "id")
        assert_same_rows(
            layout.lookup(cached_df, names), skewed.join(names, "user_id", "left")
        )
        joined_df = layout.lookup(cached_df, names).select(
            "id", F.spark_partition_id(), "name"
        )
        partition_ids = cached_df.select("id", F.spark_partition_id())
        assert sorted(row[:2] for row in joined_df.collect()) == sorted(
            map(tuple, partition_ids.collect())
        )
    assert not cached_df.is_cached


@pytest.mark.usefixtures("no_broadcasts")
def test_ids_with_hash_collisions_get_unique_surrogate_keys(spark, skewed, monkeypatch):
    monkeypatch.setattr(numbering, "_hash", lambda column: F.crc32(column) % 1000)
    with Workspace(spark) as workspace:
        id_mapping = numbering.IdMapping.of(skewed, "user_id", "user", workspace)
        encoded_df = id_mapping.apply(skewed, spread_by="id")
        assert id_mapping.has_clashes
        assert_same_rows(
            encoded_df.join(id_mapping.table, "user", "left").select(skewed.columns),
            skewed,
        )


@pytest.mark.usefixtures("many_tasks")
def test_user_timeline_partitions_are_balanced(skewed):
    logs = skewed.dropna()
    timeline = user_timeline(logs)
    assert_balanced(with_previous_row(logs, timeline, ["id"]), "previous")
    assert_balanced(
        with_running_aggregates(logs, timeline, maxima={"top": F.col("id")}), "top"
    )


@pytest.mark.usefixtures("many_tasks")
def test_partitions_are_balanced_for_subsecond_burst(skewed):
    burst_time = timestamp_ntz_literal(parse_time("06-02")) + F.col("id") * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    log_time = F.when(F.col("user_id") == "busy", burst_time).otherwise(
        F.col("log_time")
    )
    logs = skewed.dropna().withColumn("log_time", log_time)
    assert_balanced(with_previous_row(logs, user_timeline(logs), ["id"]), "previous")


def test_deduplicate_by_key_preserves_all_columns(skewed):
    deduplicated_df = deduplicate_by_key(
        skewed.filter("user_id = 'busy'"), ["user_id"], lowest="id"
    )
    assert collect_rows(deduplicated_df) == [(0, "busy", parse_time("06-01"))]


def test_salted_top_k_matches_unsalted(skewed, configure):
    unsalted_df = top_k_per_group(skewed, ["user_id"], [F.desc("id")], 3)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    assert_same_rows(
        top_k_per_group(skewed, ["user_id"], [F.desc("id")], 3), unsalted_df
    )
