import pytest

import corpus_pipeline
from boardpulse.llm.corpus import read
from boardpulse.sources.workspace import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    to_multiset,
)


def write_corpus(spark, data_dir, documents, labels=(), benchmark_items=()):
    tables = {
        "documents": create_documents_df(spark, documents),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write synthetic documents: clean (IDs 0-59), then low-quality, duplicate and contaminated."""
    clean = [(doc_id, generate_text(doc_id, 600)) for doc_id in range(60)]
    low_quality = [
        (doc_id, generate_text(doc_id, 80).upper().replace(" ", "!! "))
        for doc_id in range(60, 90)
    ]
    duplicates = [(90, clean[1][1]), (91, f"{clean[2][1]} finis")]
    contaminated = [
        (
            92,
            f"{generate_text(92, 200)} {generate_text(500, 25)} {generate_text(93, 200)}",
        )
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 90, 2)]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        data_dir,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, generate_text(500, 25))],
    )


def test_encodes_only_clean_documents(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus)
    assert to_multiset(encoded_df.select("doc_id", "round_trip")) == to_multiset(
        (n, True) for n in range(60)
    )


def test_retained_edge_case_rows_are_unmodified_and_encoded(spark, corpus):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, corpus))
        assert filtered_df.columns == read(spark, corpus, "documents").columns
        assert to_multiset(filtered_df) <= to_multiset(documents_df)
        documents_df = filtered_df
    assert to_multiset(
        encode(spark, documents_df, corpus).select("doc_id")
    ) == to_multiset(documents_df.select("doc_id"))


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
