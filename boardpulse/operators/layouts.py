"""Salted partition layouts that avoid reshuffling across repeated aggregations and joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.operators.skew import find_hot_key_hashes, is_hot


@dataclass(frozen=True)
class PartitionLayout:
    """Hash partitioning on ``key``, with ``hot_keys`` salted by the ``spread_by`` column."""

    key: str
    spread_by: str
    partitions: int
    hot_keys: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, spread_by: str, partitions: int
    ) -> PartitionLayout:
        """Build a balanced layout for any DataFrame with the same key skew as ``df``."""
        return cls(key, spread_by, partitions, find_hot_key_hashes(df, [key]))

    @property
    def _pieces(self) -> Column:
        return F.when(is_hot([self.key], self.hot_keys), self.partitions).otherwise(1)

    @contextmanager
    def hold(self, df: DataFrame) -> Iterator[DataFrame]:
        """Repartition ``df`` into this layout once and cache it until the context exits."""
        salt = F.pmod(F.xxhash64(self.spread_by), self._pieces).cast("int")
        cached = (
            df.withColumn("_salt", salt)
            .repartition(self.partitions, self.key, "_salt")
            .sortWithinPartitions(self.key, "_salt")
            .persist()
        )
        try:
            yield cached
        finally:
            cached.unpersist()

    def lookup(self, cached: DataFrame, dimension: DataFrame) -> DataFrame:
        """Left-join the output of :meth:`hold` to ``dimension``, shuffling only the dimension."""
        replicated = dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )
        return cached.join(replicated, [self.key, "_salt"], "left").drop("_salt")
