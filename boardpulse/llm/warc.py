"""Archive web pages as WARC files with deduplicated payloads and a merged capture index.

The output folder contains the ``*.warc.gz`` archives, one sorted ``*.cdxj`` run of captures per
archive, a Parquet ``manifest`` listing both, and the merged runs under ``index``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardpulse.functions.times import EPOCH, timestamp_ntz_literal
from boardpulse.llm import capture_index, warc_format
from boardpulse.llm.batches import SLICE_SIZE, Batches, slice_batches
from boardpulse.llm.capture_index import index_line
from boardpulse.llm.corpus import text_or_empty
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.llm.task_files import (
    TaskFile,
    create_output_folder,
    resolve_folder_uri,
    prevent_broadcast,
    open_file,
    get_partition_label,
)
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace, materialize

UNKNOWN_URL = "about:blank"
# Each archive's index run is sorted in memory, so archives also roll over at this record count.
MAX_RUN_CAPTURES = 200_000

_ARCHIVE_SCHEMA = (
    "filename string, run string, captures long, first binary, last binary"
)
_RECORD_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)


def _build_target_uri(page: Mapping) -> str:
    """Percent-encode whitespace and other unsafe characters so the URL fits in a single field."""
    return quote(page["url"] or UNKNOWN_URL, safe=punctuation)


def _build_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_capture_id(page: Mapping, digest: str) -> str:
    return _build_record_id(page["page_id"], page["url"], page["date"], digest)


def _build_page_record(page: Mapping) -> bytes:
    digest = page["digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_capture_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_format.build_http_header(len(page["payload"]))
    if original is None or original["page_id"] == page["page_id"]:
        return warc_format.compress_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": _build_capture_id(original, digest),
        "WARC-Refers-To-Target-URI": _build_target_uri(original),
        "WARC-Refers-To-Date": original["date"],
    }
    return warc_format.compress_record(fields | revisit_fields, http_header)


def _build_warcinfo_record(stem: str, first_page: Mapping) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(
            stem, _build_capture_id(first_page, first_page["digest"])
        ),
        "WARC-Date": first_page["date"],
        "Content-Type": "application/warc-fields",
    }
    metadata = b"software: boardpulse\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.compress_record(fields, metadata)


def _write_archives(folder: str, archive_bytes: int, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for file_number, first_page in enumerate(pages):
        stem, archive, line_builders = (
            f"pages-{get_partition_label()}-{file_number:06d}",
            TaskFile(folder),
            [],
        )
        archive.write(_build_warcinfo_record(stem, first_page))
        for page in chain([first_page], pages):
            record = _build_page_record(page)
            index_fields = {
                "digest": page["digest"],
                "offset": archive.size,
                "length": len(record),
            }
            line_builders.append(
                partial(
                    index_line,
                    _build_target_uri(page),
                    page["date"],
                    page["page_id"],
                    **index_fields,
                )
            )
            archive.write(record)
            if archive.size >= archive_bytes or len(line_builders) == MAX_RUN_CAPTURES:
                break
        filename, run_file = archive.publish(stem, "warc.gz"), TaskFile(folder)
        lines = sorted(build_line(filename=filename) for build_line in line_builders)
        run_file.write(b"".join(lines))
        entry = {
            "filename": filename,
            "run": run_file.publish(stem, "cdxj"),
            "captures": len(lines),
        }
        yield pa.RecordBatch.from_pylist(
            [{**entry, "first": lines[0], "last": lines[-1]}]
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    fan_in: int = 128,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row and build the merged capture index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a ``response`` and the others as ``revisit`` records referring to it. Rows tied
    on the lowest id are all responses, and null ids sort last. Null html is treated as empty and a
    null URL as ``about:blank``. The capture time is the UTC wall-clock time in ``captured_at``, or
    1970-01-01 if null or absent. Other columns are ignored. ``folder`` must be new or empty.
    """
    spark = pages.sparkSession
    prepare_tasks(spark)
    folder = create_output_folder(spark, folder)
    time_cols = (
        [F.col("captured_at").cast("timestamp_ntz")]
        if "captured_at" in pages.columns
        else []
    )
    capture_time = F.substring(
        F.coalesce(*time_cols, timestamp_ntz_literal(EPOCH)).cast("string"), 1, 19
    )
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.concat(F.translate(capture_time, " ", "T"), F.lit("Z")).alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    original = F.min(
        F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "date", "url")
    )
    with Workspace(spark) as workspace:
        originals_df = workspace.save(
            captures_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(original.alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .drop("copies")
        )
        lookup(captures_df, originals_df, ["digest"], spread_by="page_id").mapInArrow(
            partial(_write_archives, folder, archive_bytes), _ARCHIVE_SCHEMA
        ).write.parquet(f"{folder}/manifest")
    manifest_rows = spark.read.parquet(f"{folder}/manifest").collect()
    runs = [
        [{**archive.asDict(), "uri": f"{folder}/{archive.run}"}]
        for archive in manifest_rows
    ]
    capture_index.merge_runs(spark, runs, f"{folder}/index", fan_in=fan_in)


def _read_archives(folder: str, manifest: Batches) -> Batches:
    for filename in chain.from_iterable(
        batch["filename"].to_pylist() for batch in manifest
    ):
        rows, buffered_bytes = [], 0
        with open_file(f"{folder}/{filename}") as archive:
            for record in warc_format.read_records(archive):
                fields = record.fields
                row = {
                    "filename": filename,
                    "offset": record.offset,
                    "record_type": fields["WARC-Type"],
                    "record_id": fields["WARC-Record-ID"],
                    "original_id": fields.get("WARC-Refers-To"),
                    "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                    "url": fields.get("WARC-Target-URI"),
                    "date": fields["WARC-Date"],
                    "payload": (
                        record.payload if fields["WARC-Type"] == "response" else None
                    ),
                }
                rows.append(row)
                buffered_bytes += len(record.block) + record.length
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records as stored. Revisits have ``original_id`` but no payload."""
    prepare_tasks(spark)
    folder = resolve_folder_uri(spark, folder)
    archives_df = spark.read.parquet(f"{folder}/manifest").select("filename")
    records_df = (
        archives_df.coalesce(1)
        .repartition(max(archives_df.count(), 1))
        .mapInArrow(partial(_read_archives, folder), from_arrow_schema(_RECORD_SCHEMA))
    )
    return prevent_broadcast(records_df).where(
        F.col("record_type").isin("response", "revisit")
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Join each entry of the merged index to the archive record at its filename and offset.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the stored payload. A
    revisit uses the payload of its original response, whose page id is given in ``refers_to``.
    """
    records_df = materialize(
        read_records(spark, folder)
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("payload_digest", F.sha2("payload", 256))
        .drop("payload")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses_df = records_df.where(F.col("record_type") == "response")
    originals_df = responses_df.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits_df = records_df.where(F.col("record_type") == "revisit").drop(
        *payload_cols
    )
    resolved_df = lookup(
        revisits_df, originals_df.distinct(), ["original_id"], spread_by="record_id"
    )
    histories_df = capture_index.read_histories(spark, f"{folder}/index")
    return histories_df.drop("page_id", "url", "digest").join(
        responses_df.unionByName(resolved_df, allowMissingColumns=True),
        ["filename", "offset"],
    )
