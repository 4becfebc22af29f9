"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives
Spark accurate size statistics for choosing between broadcast and shuffle joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardpulse.exceptions import ConfigurationError
from boardpulse.sources.files import Files, unique_name

ROWS_PER_GROUP = 200_000

# Materializes a result that an operator reuses: :func:`materialize` or :meth:`Workspace.save`.
Materializer = Callable[[DataFrame], DataFrame]


def parquet_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer that caps row group size to allow parallel reads and data skipping."""
    return frame.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="boardpulse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(label)}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it can be optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def _materialize_parquet(frame: DataFrame, path: str) -> DataFrame:
    parquet_writer(frame).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. The files are deleted on application exit."""
    path = new_scratch_path(frame.sparkSession, "result")
    materialized_df = _materialize_parquet(frame, path)
    Files(frame.sparkSession, path).remove_own_at_exit(path)
    return materialized_df


class Workspace:
    """A scratch directory for intermediate results, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_scratch_path(spark, "workspace")
        self._files = Files(spark, self._folder)
        self._steps: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove_own(self._folder)

    def save(self, frame: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``frame`` as Parquet for the rest of the ``with`` block.

        ``replacing`` is an earlier result of this method whose files are deleted after the write.
        """
        path = f"{self._folder}/{unique_name('step')}"
        materialized_df = _materialize_parquet(frame, path)
        self._steps[materialized_df] = path
        if replacing is not None:
            self._files.remove_own(self._steps.pop(replacing))
        return materialized_df

    def save_and_measure(
        self, frame: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`save`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metrics = [expr.alias(name) for name, expr in aggregates.items()]
        return self.save(frame.observe(observation, *metrics)), observation.get
