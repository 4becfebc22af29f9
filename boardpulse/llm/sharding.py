"""Assigns rows to shards with a consistent-hashing lookup table, using only DataFrame functions.

Implements Maglev hashing (Eisenbud et al., 2016). Each shard has its own permutation of the slots in
a prime-sized table, and shards claim their next free slot in round-robin order. Slot counts thus
differ by at most one, and adding or removing a shard moves few rows between the other shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table, regardless of data volume.
MAX_SLOTS = 2_000_000


def shard_names(num_shards: int) -> list[str]:
    """Generate shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def _iter_slot_preferences(shard: str, num_slots: int) -> Iterator[int]:
    """Yield each slot once in preference order. Any step covers them all, as the count is prime."""
    offset = xxh64_intdigest(shard, seed=0) % num_slots
    step = xxh64_intdigest(shard, seed=1) % (num_slots - 1) + 1
    return ((offset + i * step) % num_slots for i in range(num_slots))


def build_maglev_table(
    shards: Sequence[str], num_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return each slot's shard, regardless of ``shards`` order. Allow about 100 slots per shard."""
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % n == 0 for n in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= num_slots:
        raise ValueError("shards need distinct names, and at least one slot each")
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, num_slots)) for shard in sorted(shards)]
    )
    shard_by_slot: dict[int, str] = {}
    for shard, preferences in islice(round_robin, num_slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(num_slots)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], num_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return :func:`build_maglev_table` as ``(slot, shard)`` rows, exploded from one literal."""
    shard_indices = {shard: str(index) for index, shard in enumerate(shards)}
    owners = F.split(
        F.lit(
            ",".join(
                shard_indices[shard] for shard in build_maglev_table(shards, num_slots)
            )
        ),
        ",",
    )
    table = spark.range(0, 1, 1, 1).select(F.posexplode(owners).alias("slot", "owner"))
    return table.select(
        "slot", F.lit(list(shards))[F.col("owner").cast("int")].alias("shard")
    )


def assign_shards(
    df: DataFrame,
    key_columns: Sequence[str],
    shards: Sequence[str],
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing ``key_columns``, without a shuffle.

    Rows with equal keys go to the same shard, and null is treated as a regular value. To spread a
    hot key, add a second key column. Existing ``slot`` and ``shard`` columns are replaced.
    """
    slotted = df.withColumn(
        "slot", F.pmod(F.xxhash64(*key_columns), num_slots).cast("int")
    ).drop("shard")
    lookup_table = F.broadcast(build_lookup_table(df.sparkSession, shards, num_slots))
    return slotted.join(lookup_table, slotted["slot"] == lookup_table["slot"]).drop(
        lookup_table["slot"]
    )


def write_shards(
    df: DataFrame,
    folder: str,
    key_columns: Sequence[str],
    shards: Sequence[str],
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard, and read it back.

    Large shards are written by multiple tasks, and empty shards have no partition directory.
    ``folder`` must not already exist.
    """
    sharded = assign_shards(df, key_columns, shards, num_slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded.schema).parquet(folder)
