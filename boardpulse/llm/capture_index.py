"""Merge the sorted capture lists of many archives into one index, ordered by URL and timestamp.

Index lines use the CDXJ format ``url_key timestamp {details}``, so they sort bytewise. Range
partition boundaries come from a sample of lines. One task per range binary-searches each sorted run
for its start and streams the runs through a loser tree, which avoids a shuffle or another sort.
Boundaries are full lines, so even a single URL's history can be split across many tasks.
"""

from __future__ import annotations

import io
import json
import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm import loser_tree
from boardpulse.llm.batches import Batches
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.llm.task_files import (
    TaskFile,
    create_output_folder,
    resolve_folder_uri,
    prevent_broadcast,
    open_file,
)
from boardpulse.sources.files import Files
from boardpulse.sources.workspace import new_scratch_path

SAMPLES_PER_PART = 20
_LINES_PER_BATCH = 10_000
# Sorts after every line, since this byte never occurs in valid UTF-8.
_MAX_KEY_SENTINEL = b"\xff"

_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}

_MERGE_TASK_SCHEMA = (
    "run long, part long, low binary, high binary, inputs array<array<string>>"
)
_PART_SCHEMA = "run long, part long, file string, captures long, first binary, last binary, tail long"
_MANIFEST_SCHEMA = "file string, captures_before long, history_before long"
_CAPTURE_DETAILS_SCHEMA = (
    "page_id long, url string, digest string, filename string, offset long, length long"
)

# Sorted lines stored as an ordered list of files, each with `uri`, `captures`, `first` and `last`.
SortedRun = Sequence[Mapping]


def url_key(url: str) -> str:
    """Canonicalize a whitespace-free URL to a SURT-style sort key, such as ``org,example)/a?x=1``.

    Ignores case, scheme, user info, ``www.``, default port, fragment, trailing slashes and query
    parameter order. A URL without a host is only lowercased.
    """
    parsed = _URL_PATTERN.fullmatch(url.lower().partition("#")[0])
    if not parsed:
        return url.lower()
    scheme, host, port, path, query = parsed.groups(default="")
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).strip(".").split(".")))
    port = "" if port in ("", _DEFAULT_PORTS.get(scheme)) else f":{port}"
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host}{port}){path.rstrip('/') or '/'}{query}"


def index_line(url: str, date: str, page_id: int | None, **location: object) -> bytes:
    """Build the CDXJ line for a capture of ``url`` at the ISO ``date``."""
    details = json.dumps({"page_id": page_id, "url": url, **location})
    return f"{url_key(url)} {re.sub('[^0-9]', '', date)} {details}\n".encode()


def _parse_url_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _read_lines_in_range(
    uri: str, low: bytes = b"", high: bytes = _MAX_KEY_SENTINEL
) -> Iterator[bytes]:
    """Yield the lines of a sorted file in the half-open range ``[low, high)``."""
    with open_file(uri) as raw_file:
        reader = io.BufferedReader(raw_file, 1 << 15)

        def read_next_line(offset: int) -> bytes:
            reader.seek(max(offset - 1, 0))
            if offset:
                reader.readline()
            return reader.readline() or _MAX_KEY_SENTINEL

        first = read_next_line(
            bisect_left(range(raw_file.size()), low, key=read_next_line)
        )
        yield from takewhile(lambda line: line < high, chain([first], reader))


def _merge_ranges(folder: str, batches: Batches) -> Batches:
    for task in chain.from_iterable(batch.to_pylist() for batch in batches):
        read_range = partial(_read_lines_in_range, low=task["low"], high=task["high"])
        lines = loser_tree.merge(
            [chain.from_iterable(map(read_range, run)) for run in task["inputs"]]
        )
        if (first := next(lines, None)) is None:
            continue
        output_file = TaskFile(folder)
        last = first
        captures = 0
        tail = 0
        for line in chain([first], lines):
            output_file.write(line)
            tail = tail + 1 if _parse_url_key(line) == _parse_url_key(last) else 1
            last, captures = line, captures + 1
        filename = output_file.publish(
            f"index-{task['run']:05d}-{task['part']:08d}", "cdxj"
        )
        part = {
            "run": task["run"],
            "part": task["part"],
            "file": filename,
            "captures": captures,
        }
        yield pa.RecordBatch.from_pylist(
            [{**part, "first": first, "last": last, "tail": tail}]
        )


def _count_captures(runs: Sequence[SortedRun]) -> int:
    return sum(file["captures"] for run in runs for file in run)


def _sample_lines(
    spark: SparkSession, runs: Sequence[SortedRun], sample_size: int
) -> list[bytes]:
    lines_df = spark.read.text(
        [file["uri"] for run in runs for file in run], lineSep="\n"
    )
    sample_df = lines_df.sample(min(1.0, sample_size / _count_captures(runs)), seed=0)
    return sorted(f"{row.value}\n".encode() for row in sample_df.collect())


def _merge_groups(
    spark: SparkSession,
    groups: Sequence[Sequence[SortedRun]],
    sample: Sequence[bytes],
    part_size: int,
    folder: str,
) -> list[SortedRun]:
    """Merge each group of runs into one run, using roughly one task per ``part_size`` lines."""
    tasks = []
    for group_id, runs in enumerate(groups):
        num_parts = math.ceil(_count_captures(runs) / part_size) if sample else 1
        boundaries = sorted(
            {sample[len(sample) * i // num_parts] for i in range(1, num_parts)}
        )
        for part, (low, high) in enumerate(
            pairwise([b"", *boundaries, _MAX_KEY_SENTINEL])
        ):
            inputs = [
                [
                    file["uri"]
                    for file in run
                    if file["last"] >= low and file["first"] < high
                ]
                for run in runs
            ]
            tasks.append((group_id, part, low, high, inputs))
    tasks_df = (
        spark.createDataFrame(tasks, _MERGE_TASK_SCHEMA)
        .coalesce(1)
        .repartition(len(tasks))
    )
    part_rows = sorted(
        tasks_df.mapInArrow(partial(_merge_ranges, folder), _PART_SCHEMA).collect()
    )
    return [
        [{**part.asDict(), "uri": f"{folder}/{part.file}"} for part in parts]
        for _, parts in groupby(part_rows, lambda part: part.run)
    ]


def _build_manifest(parts: SortedRun) -> Iterator[tuple[str, int, int]]:
    """Yield each part's filename and preceding capture counts, overall and for its first URL."""
    total_captures = 0
    url_captures = 0
    last_key = None
    for part in parts:
        url_captures = url_captures if _parse_url_key(part["first"]) == last_key else 0
        yield part["file"], total_captures, url_captures
        url_captures = part["tail"] + (
            url_captures if part["tail"] == part["captures"] else 0
        )
        total_captures = total_captures + part["captures"]
        last_key = _parse_url_key(part["last"])


def merge_runs(
    spark: SparkSession,
    runs: Sequence[SortedRun],
    folder: str,
    part_size: int = 1_000_000,
    fan_in: int = 128,
) -> None:
    """Merge all runs into sorted part files in ``folder``, each up to about ``part_size`` lines.

    A task reads at most ``fan_in`` files at once, so merging more runs takes multiple passes.
    The driver collects only one row per file and a few sample lines per part.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two inputs")
    prepare_tasks(spark)
    folder = create_output_folder(spark, folder)
    parts = []
    if total := _count_captures(runs):
        part_size = min(
            part_size, math.ceil(total / spark.sparkContext.defaultParallelism)
        )
        sample = _sample_lines(
            spark, runs, SAMPLES_PER_PART * math.ceil(total / part_size)
        )
        scratch_dir = create_output_folder(spark, new_scratch_path(spark, "merge"))
        try:
            while len(runs) > fan_in:
                groups = [
                    runs[start : start + fan_in]
                    for start in range(0, len(runs), fan_in)
                ]
                pass_dir = create_output_folder(spark, f"{scratch_dir}/{len(groups)}")
                runs = _merge_groups(spark, groups, sample, part_size, pass_dir)
            (parts,) = _merge_groups(spark, [runs], sample, part_size, folder)
        finally:
            Files(spark, scratch_dir).remove_own(scratch_dir)
    manifest_df = spark.createDataFrame(list(_build_manifest(parts)), _MANIFEST_SCHEMA)
    manifest_df.coalesce(1).write.parquet(f"{folder}/manifest")


def _read_numbered_lines(folder: str, part: Mapping) -> Iterator[tuple[int, int, str]]:
    position = part["captures_before"]
    prior_url_captures = part["history_before"]
    for _, url_lines in groupby(
        _read_lines_in_range(f"{folder}/{part['file']}"), _parse_url_key
    ):
        for capture_number, line in enumerate(url_lines, start=prior_url_captures + 1):
            yield position, capture_number, line.decode()
            position += 1
        prior_url_captures = 0


def _read_parts(folder: str, manifest: Batches) -> Batches:
    for part in chain.from_iterable(batch.to_pylist() for batch in manifest):
        lines = _read_numbered_lines(folder, part)
        while rows := list(islice(lines, _LINES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*rows)), ["position", "capture_number", "line"]
            )


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read every capture in a merged index, with the file, offset and length of its record.

    ``position`` is the 0-based row number ordered by ``url_key`` and ``timestamp``, and
    ``capture_number`` is the 1-based row number within each URL. Captures in the same second are
    ordered lexicographically by page id.
    """
    prepare_tasks(spark)
    folder = resolve_folder_uri(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    lines_df = manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_parts, folder), "position long, capture_number long, line string"
    )
    fields = F.split("line", " ", 3)
    return prevent_broadcast(lines_df).select(
        "position",
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        "capture_number",
        F.inline(F.array(F.from_json(fields[2], _CAPTURE_DETAILS_SCHEMA))),
    )
