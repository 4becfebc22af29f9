"""Joins and per-group selections that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampling fraction. It affects only how rows are partitioned, never the result.
SAMPLE_SHARE = 0.01
# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
# A key with fewer rows than this cannot cause a straggler task, regardless of its share.
MIN_HOT_ROWS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def sample(rows: DataFrame) -> DataFrame:
    return rows.sample(SAMPLE_SHARE, seed=0)


def is_sampled() -> Column:
    """Flag the rows of a :func:`sample`, so that sampling can share a scan with other work."""
    return F.rand(seed=0) < SAMPLE_SHARE


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill over half an average shuffle partition."""
    return find_hot_key_hashes_in_sample(sample(rows), keys)


def find_hot_key_hashes_in_sample(sampled: DataFrame, keys: Sequence[str]) -> list[int]:
    """Like :func:`find_hot_key_hashes`, but for a precomputed :func:`sample`."""
    hashes = sampled.select(F.xxhash64(*keys).alias("key"))
    top_counts = (
        hashes.rollup("key").count().orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1)
    )
    counts = {row["key"]: row["count"] for row in top_counts}
    half_partition = counts.pop(None, 0) / (2 * shuffle_partitions(sampled))
    threshold = max(half_partition, MIN_HOT_ROWS * SAMPLE_SHARE)
    return [key for key, count in counts.items() if count > threshold]


def is_hot(keys: Sequence[str], hot_keys: Sequence[int]) -> Column:
    """Return whether the row's key hash is in ``hot_keys``, from :func:`find_hot_key_hashes`."""
    return F.xxhash64(*keys).isin(*hot_keys)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    hot_keys: Sequence[int],
    how: str = "left",
) -> DataFrame:
    """Join with hot keys salted by ``spread_by``, replicating their dimension rows for each salt.

    The salt is derived from the row's values, so partitioning is deterministic across task retries.
    """
    if not hot_keys:
        return facts.join(dimension, list(keys), how)
    num_salts = F.when(is_hot(keys, hot_keys), shuffle_partitions(facts)).otherwise(1)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    skewed_like: DataFrame | None = None,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with one row per key.

    Uses a broadcast join if the dimension is within the broadcast threshold, and otherwise a
    :func:`salted_join`. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    ``skewed_like`` is a DataFrame with the same hot keys that is cheaper to sample than ``facts``.
    ``sampled`` is a precomputed :func:`sample`.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if sampled is None:
        sampled = sample(facts if skewed_like is None else skewed_like)
    return salted_join(
        facts,
        dimension,
        keys,
        spread_by,
        find_hot_key_hashes_in_sample(sampled, keys),
        how,
    )


def compute_range_boundaries(
    rows: DataFrame, value_col: Column, num_ranges: int
) -> list[float]:
    """Return sorted ``value_col`` boundaries that split rows into ``num_ranges`` of similar size."""
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    values = rows.select(value_col.alias("number"))
    return sorted(
        set(
            values.approxQuantile(
                "number", probabilities, relativeError=0.2 / num_ranges
            )
        )
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], lowest: Column | str
) -> DataFrame:
    """Keep the row with the minimum value of ``lowest`` for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), lowest).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    For a small ``k``, Spark keeps only ``k`` rows per group and task before the shuffle. Above its
    window group limit threshold, an extra pass over salted groups prunes the rows instead.
    """

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("place", rank).filter(F.col("place") <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*rows.columns), shuffle_partitions(rows))
        rows = take_top_k(rows, *keys, salt)
    return take_top_k(rows, *keys).withColumn("place", F.col("place").cast("long"))
