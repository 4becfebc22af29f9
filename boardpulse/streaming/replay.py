"""Backfill a streaming job by replaying existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.operators.skew import compute_range_boundaries
from boardpulse.sources.files import Files, unique_name
from boardpulse.sources.workspace import parquet_writer
from boardpulse.streaming.runner import StreamJob


def replay(
    job: StreamJob, tables: Sequence[DataFrame], order: Column, num_slices: int = 3
) -> DataFrame:
    """Replay ``tables`` through a job in ``num_slices`` slices and return its result.

    ``order`` is a non-null numeric sort key; lower values go into earlier slices. All slices are
    staged with a distributed write, then each is moved atomically into the job's inbox.
    A job with multiple inboxes is stopped while they are filled, to keep its streams in sync.
    """
    fs = Files(job.spark, job.folder)
    staging_dir = f"{job.folder}/{unique_name('_replay')}"
    inboxes = {
        f"{staging_dir}/{n}": f"{job.folder}/inbox-{n}" for n in range(len(tables))
    }
    boundaries = compute_range_boundaries(tables[0], order, num_slices)
    slice_col = sum(
        ((order > bound).cast("int") for bound in boundaries), F.lit(0)
    ).alias("slice")

    def publish_slice(slice_index: int) -> None:
        for staged_path, inbox in inboxes.items():
            if fs.exists(partition_path := f"{staged_path}/slice={slice_index}"):
                fs.publish(partition_path, f"{inbox}/{unique_name('slice')}")

    with ExitStack() as cleanup:
        cleanup.callback(fs.remove_own, staging_dir)
        for (staged_path, inbox), df, schema in zip(
            inboxes.items(), tables, job.inputs, strict=True
        ):
            sliced = df.select(*schema.names, slice_col)
            parquet_writer(sliced).partitionBy("slice").parquet(staged_path)
            fs.make_folder(inbox)

        if len(inboxes) > 1:
            for slice_index in range(num_slices):
                publish_slice(slice_index)
                job.start(*inboxes.values()).awaitTermination()
        else:
            query = job.start(*inboxes.values(), every="0 seconds")
            cleanup.callback(query.stop)
            for slice_index in range(num_slices):
                publish_slice(slice_index)
                query.processAllAvailable()
    return job.result()
