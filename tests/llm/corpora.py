"""Small corpora. All of their text is made up for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "count",
    "node",
    "ids",
    "score",
    "words",
    "document",
    "file",
    "a.b",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "an",
    "ül",
    "sho",
    "ré",
    "ing",
    "ba",
    "du",
    "the",
    "ll",
)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).capitalize()


def make_edge_case_documents() -> list[Document]:
    """Return regular documents mixed with null, blank, very long, duplicate and Unicode cases."""
    return [
        *((doc_id, generate_text(doc_id, 5 + 7 * doc_id)) for doc_id in range(20)),
        (20, None),
        (21, ""),
        (22, " \t\r\n\v\f "),
        (23, "ONE"),
        (24, "  Émile ÉMILE émile İx \x00\x1f 日本語 🙂🙂 a  b  "),
        (25, generate_text(25, 6_000)),
        (26, "x" * 5_000),
        (27, generate_text(3, 26)),
        (4, generate_text(4, 33)),
        (5, generate_text(99, 40)),
        (None, generate_text(50, 30)),
        (None, None),
        (-(2**63), "lowest id"),
    ]


def create_partitioned_df(
    spark: SparkSession, rows: Sequence[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    schema = pa.schema(column_types)
    table = pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return create_partitioned_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow|ExistingRDD", plan))
