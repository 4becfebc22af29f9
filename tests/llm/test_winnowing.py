import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardpulse.llm import queries, winnowing
from tests.llm.corpora import (
    create_documents_df,
    lowercase_ascii,
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    to_multiset,
    uses_python,
)


def create_benchmark_df(spark, items):
    return create_partitioned_df(spark, items, item_id=pa.int64(), text=pa.string())


def tokenize_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(documents, items, window_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        item_tokens = tokenize_alphanumeric(text)
        for start in range(max(len(item_tokens) - window_size + 1, bool(item_tokens))):
            item_ids_by_ngram.setdefault(
                tuple(item_tokens[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, text in documents:
        doc_tokens = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(doc_tokens)):
            for end in range(start + 1, min(start + window_size, len(doc_tokens)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(doc_tokens[start:end])):
                    matched_positions |= set(range(start, end))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(doc_tokens), len(matched_positions), sorted(
            map(str, matched_item_ids)
        )


def run_contamination_check(spark, documents, items, window_size=10):
    return winnowing.find_contamination(
        create_documents_df(spark, documents),
        create_benchmark_df(spark, items),
        window_size,
    )


BENCHMARK_ITEMS = [
    (10, generate_text(100, 40)),
    (9, generate_text(100, 14)),
    (9, generate_text(100, 14)),
    (None, generate_text(101, 12)),
    (3, "Émile, ÉMILE!"),
    (4, None),
    (5, "?!"),
]
CONTAMINATED_DOCUMENTS = [
    *make_edge_case_documents(),
    (
        40,
        f"{generate_text(1, 9)} {generate_text(100, 40).replace(' ', ' -- ')} {generate_text(2, 9)}",
    ),
    (41, generate_text(100, 10)),
    (41, generate_text(100, 10)),
    (41, generate_text(100, 9)),
    (
        None,
        f"{generate_text(25, 3_000)} {generate_text(101, 12)} and {generate_text(101, 11)}",
    ),
    (42, "émile émile"),
]


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1])
def test_find_contamination_matches_brute_force_on_edge_cases(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = run_contamination_check(
        spark, CONTAMINATED_DOCUMENTS, BENCHMARK_ITEMS
    ).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        brute_force_contamination(CONTAMINATED_DOCUMENTS, BENCHMARK_ITEMS, 10)
    )
    assert [row.spans for row in rows if row.doc_id == 40] == [[(9, 49)]]


@pytest.mark.parametrize(("window", "shortest"), [(10, 7), (4, 1)])
def test_finds_all_matching_windows_despite_frequent_hash_ties(spark, window, shortest):
    rng = random.Random(window)

    def generate_repetitive_text(length):
        return " ".join(rng.choices("aaab", k=length))

    items = [
        (n, generate_repetitive_text(rng.randint(window - 2, 15))) for n in range(1, 9)
    ]
    items.append((0, "c " * shortest))
    documents = [
        (n, f"{generate_repetitive_text(rng.randint(0, 60))} {'c ' * (n % 9)}")
        for n in range(150)
    ]
    actual_df = run_contamination_check(spark, documents, items, window).drop("spans")
    assert to_multiset(actual_df) == to_multiset(
        brute_force_contamination(documents, items, window)
    )


def test_fingerprints_are_sparse_with_bounded_gaps_and_no_python_udfs(spark):
    words_df = spark.range(1).select(
        F.col("id").alias("row"), F.split(F.lit(generate_text(7, 3_000)), " ")
    )
    scheme = winnowing.Winnowing.catching(10)
    fingerprints_df = scheme.fingerprints(words_df.toDF("row", "words"))
    positions = sorted(row.position for row in fingerprints_df.collect())
    assert all(
        0 < current - previous <= scheme.width
        for previous, current in zip(positions, positions[1:])
    )
    assert len(positions) / positions[-1] == pytest.approx(
        2 / (scheme.width + 1), rel=0.1
    )
    assert not uses_python(fingerprints_df)


def test_drop_contaminated_keeps_only_clean_rows_and_preserves_columns(spark):
    documents_df = create_documents_df(spark, CONTAMINATED_DOCUMENTS)
    clean_df = winnowing.drop_contaminated(
        documents_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    expected = [
        row
        for row, result in zip(
            CONTAMINATED_DOCUMENTS,
            brute_force_contamination(CONTAMINATED_DOCUMENTS, BENCHMARK_ITEMS, 10),
        )
        if not result[2]
    ]
    assert clean_df.columns == documents_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)


def test_find_contamination_handles_empty_inputs(spark):
    assert run_contamination_check(spark, [], BENCHMARK_ITEMS).isEmpty()
    assert to_multiset(
        run_contamination_check(spark, [(1, "two words")], [])
    ) == to_multiset([(1, 2, 0, [], [])])


def test_benchmark_contamination_query_matches_reference_sql(spark, small_sample):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{small_sample}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, small_sample)
    ) == to_multiset(expected)
