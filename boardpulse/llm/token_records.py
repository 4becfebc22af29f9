"""Store a tokenized corpus as length-delimited records, with offset indexes for shuffled reads.

Output folder layout:

- ``*.records``: one frame per document. The payload is a 1-byte flag for whether the document has
  an id, the 8-byte id, and the token ids (2 bytes each, or 4 for a large vocabulary).
- ``*.index``: the 8-byte start offset of each frame in a record file, then the final end offset.
- ``manifest``: a Parquet listing of the files, with the record and token counts preceding each.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpulse.llm.batches import (
    SLICE_SIZE,
    Batches,
    RaggedArray,
    lengths_to_offsets,
    split_ranges_by_size,
    slice_batches,
)
from boardpulse.llm.bulk_tokenizer import BulkTokenizer
from boardpulse.llm.corpus import select_texts
from boardpulse.llm.framing import FRAME_OVERHEAD, encode_frames, decode_frames
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.llm.task_files import (
    TaskFile,
    create_output_folder,
    resolve_folder_uri,
    prevent_broadcast,
    open_file,
    get_partition_label,
)
from boardpulse.operators.skew import shuffle_partitions

_HEADER = struct.Struct("<?q")
_MANIFEST_SCHEMA = "file string, index string, id_bytes long, records long, tokens long"
_LOCATION_SCHEMA = (
    "file string, id_bytes long, record long, start long, offset long, length long"
)


def _serialize_records(
    doc_ids: pa.Array, token_ids: RaggedArray, end_id: int, id_bytes: int
) -> list[bytes]:
    end_token = end_id.to_bytes(id_bytes, "little")
    packed = token_ids.values.astype(f"<u{id_bytes}").tobytes()
    bounds = pairwise((token_ids.offsets * id_bytes).tolist())
    return encode_frames(
        [
            _HEADER.pack(doc_id is not None, doc_id or 0)
            + packed[start:stop]
            + end_token
            for doc_id, (start, stop) in zip(doc_ids.to_pylist(), bounds)
        ]
    )


def _count_tokens(
    num_bytes: np.ndarray | int, num_records: np.ndarray | int, id_bytes: int
) -> np.ndarray:
    return (num_bytes - num_records * (FRAME_OVERHEAD + _HEADER.size)) // id_bytes


def _write_files(
    folder: str, definition: str, end_id: int, file_bytes: int, batches: Batches
) -> Batches:
    # Each Spark task gets one core, so stop the tokenizer from starting a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = BulkTokenizer(definition)
    id_bytes = 2 if max(tokenizer.id_count - 1, end_id) < 1 << 16 else 4
    frames = chain.from_iterable(
        _serialize_records(
            batch["doc_id"], tokenizer.encode(batch["text"]), end_id, id_bytes
        )
        for batch in slice_batches(batches)
    )
    for file_number, first_frame in enumerate(frames):
        data_file = TaskFile(folder)
        index_file = TaskFile(folder)
        num_records = 0
        index_file.write(struct.pack("<Q", 0))
        for frame in chain([first_frame], frames):
            data_file.write(frame)
            index_file.write(struct.pack("<Q", data_file.size))
            num_records += 1
            if data_file.size >= file_bytes:
                break
        stem = f"tokens-{get_partition_label()}-{file_number:06d}"
        manifest_entry = {
            "file": data_file.publish(stem, "records"),
            "index": index_file.publish(stem, "index"),
            "id_bytes": id_bytes,
            "records": num_records,
            "tokens": _count_tokens(data_file.size, num_records, id_bytes),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write records sorted by ``doc_id``.

    Each row becomes one record. Null text is treated as empty, null ids sort first, ties on id are
    broken by a hash of the text, and other columns are ignored. Empty input produces an empty
    manifest. Files roll over once they reach ``file_bytes``. ``folder`` must be new or empty.
    """
    prepare_tasks(documents.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = create_output_folder(documents.sparkSession, folder)
    sort_keys = ["doc_id", "text_hash"]
    # Each distinct word is encoded once per task, so fewer, larger tasks do less total work.
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, shuffle_partitions(documents) // 3)
    manifest_df = (
        select_texts(documents)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_files, folder, definition, end_id, file_bytes),
            _MANIFEST_SCHEMA,
        )
    )
    # An unpartitioned window is fine here: there is only one row per file.
    window = Window.orderBy("file")
    running_totals = {
        f"{name}_before": F.sum(name).over(window) - F.col(name)
        for name in ("records", "tokens")
    }
    manifest_df.withColumns(running_totals).write.parquet(f"{folder}/manifest")


def _read_locations(folder: str, manifest: Batches) -> Batches:
    """Yield the locations of consecutive records in batches, reading only the index files."""
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with open_file(f"{folder}/{entry['index']}") as index_file:
            offsets = np.frombuffer(index_file.read(), "<i8")
        if len(offsets) != entry["records"] + 1:
            raise ValueError(
                f"{entry['index']} does not list {entry['records']} records"
            )
        lengths = np.diff(offsets)
        for start, stop in split_ranges_by_size(lengths, SLICE_SIZE):
            record_indices = np.arange(start, stop)
            token_offsets = _count_tokens(
                offsets[record_indices], record_indices, entry["id_bytes"]
            )
            yield pa.record_batch(
                {
                    "file": pa.repeat(entry["file"], len(record_indices)),
                    "id_bytes": pa.repeat(entry["id_bytes"], len(record_indices)),
                    "record": entry["records_before"] + record_indices,
                    "start": entry["tokens_before"] + token_offsets,
                    "offset": offsets[record_indices],
                    "length": lengths[record_indices],
                }
            )


def _read_frames(uri: str, offsets: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
    """Yield the frames at the given offsets, coalescing contiguous frames into a single read."""
    split_points = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    with open_file(uri) as data_file:
        for first, stop in pairwise([0, *split_points, len(offsets)]):
            bounds = lengths_to_offsets(lengths[first:stop]).tolist()
            data = data_file.read_at(bounds[-1], int(offsets[first]))
            yield from (data[start:end] for start, end in pairwise(bounds))


def _read_payloads(folder: str, locations: pa.RecordBatch) -> Sequence[bytes]:
    """Return validated payloads in the order of ``locations``, opening each file once."""
    files = locations["file"].dictionary_encode()
    offsets = locations["offset"].to_numpy()
    lengths = locations["length"].to_numpy()
    payloads = np.empty(len(locations), object)
    for file_number, filename in enumerate(files.dictionary.to_pylist()):
        row_indices = np.flatnonzero(files.indices.to_numpy() == file_number)
        frames = list(
            _read_frames(
                f"{folder}/{filename}", offsets[row_indices], lengths[row_indices]
            )
        )
        payloads[row_indices] = np.array(decode_frames(frames, filename), object)
    return payloads


def _fetch_records(folder: str, packed: bool, locations: Batches) -> Batches:
    for batch in locations:
        for start, stop in split_ranges_by_size(batch["length"].to_numpy(), SLICE_SIZE):
            chunk = batch.slice(start, stop - start)
            payloads, id_bytes = (
                _read_payloads(folder, chunk),
                chunk["id_bytes"][0].as_py(),
            )
            doc_ids = [
                doc_id if has_id else None
                for has_id, doc_id in map(_HEADER.unpack_from, payloads)
            ]
            token_bytes = b"".join(payload[_HEADER.size :] for payload in payloads)
            values = np.frombuffer(token_bytes, f"<u{id_bytes}").astype("<i4")
            offsets = lengths_to_offsets(
                _count_tokens(chunk["length"].to_numpy(), 1, id_bytes)
            )
            packed_ids = RaggedArray(values.view(np.uint8), 4 * offsets)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "record": chunk["record"],
                    "start": chunk["start"],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        packed_ids.to_binary()
                        if packed
                        else RaggedArray(values, offsets).to_lists()
                    ),
                }
            )


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each ``record`` with ``doc_id``, ``ids``, ``n_tokens`` and global token offset ``start``.

    With ``shuffle_seed``, rows are returned in a random order determined only by the seed. Only
    index entries are shuffled; each record is then read at its offset. With ``packed``, ``ids`` is
    a byte string of little-endian 32-bit integers instead of an array. Corrupt data fails the read.
    """
    prepare_tasks(spark)
    folder = resolve_folder_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    files_df = manifest.repartition(shuffle_partitions(manifest))
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, record long, start long, n_tokens long, ids {ids_type}"
    fetch = partial(_fetch_records, folder, packed)
    read_locations = partial(_read_locations, folder)
    if shuffle_seed is None:
        return prevent_broadcast(
            files_df.mapInArrow(lambda batches: fetch(read_locations(batches)), schema)
        )
    shuffle_key = F.xxhash64(F.lit(shuffle_seed), "record")
    shuffled_df = files_df.mapInArrow(read_locations, _LOCATION_SCHEMA).orderBy(
        shuffle_key, "record"
    )
    return prevent_broadcast(shuffled_df.mapInArrow(fetch, schema))
