import numpy as np
import pyarrow as pa
import pytest

from boardpulse.llm import byte_network, quality, queries
from boardpulse.llm.corpus import read
from tests.llm.corpora import (
    create_documents_df,
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    to_multiset,
)


def create_labels_df(spark, rows):
    return create_partitioned_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def generate_noisy_text(seed):
    """Generate synthetic text with a run of symbols at a seed-dependent position."""
    return f"{generate_text(seed, seed % 50)} #$%&#$%& {generate_text(seed + 1, 50 - seed % 50)}"


EXAMPLES = [
    (n, generate_noisy_text(n) if n % 2 else generate_text(n, 50))
    for n in range(100, 300)
]
LABELS = [(n, 1 - n % 2) for n in range(100, 300)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    initial_weights = byte_network.init_weights(rng)
    weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in initial_weights.items()
    }
    texts = [generate_text(1, 60).encode(), b"", b"ab" * 200]
    labels = np.array([1, 0, 0])

    def compute_loss(name, delta):
        probabilities = byte_network.predict(
            {**weights, name: weights[name] + delta}, texts
        )
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for name, gradient in byte_network.compute_gradients(
        weights, texts, labels
    ).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert central_difference == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-4
        )


def test_each_byte_window_belongs_to_exactly_one_chunk():
    text = generate_text(2, 100).encode()
    width = byte_network.FILTER_WIDTH
    chunks = byte_network.Chunks.of([b"", text])
    text_chunks = [chunk.tobytes() for chunk in chunks.data[chunks.owners == 1]]
    windows = [
        chunk[i : i + width]
        for chunk in text_chunks
        for i in range(byte_network.CHUNK_STRIDE)
    ]
    expected = [text[i : i + width].ljust(width, b"\xff") for i in range(len(text))]
    assert windows[: len(text)] == expected


def test_edge_case_scores_depend_only_on_text(spark):
    edge_case_labels = [
        *LABELS,
        *LABELS[:5],
        (None, 0),
        (101, None),
        (102, 0),
        (9_999, 1),
    ]
    weights = quality.train(
        create_documents_df(spark, EXAMPLES),
        create_labels_df(spark, edge_case_labels),
        steps=150,
    )
    rows = [
        *make_edge_case_documents(),
        (60, generate_noisy_text(7)),
        (61, generate_text(8, 50)),
    ]
    documents_df = create_documents_df(spark, rows)
    scored_rows = quality.classify(documents_df, weights).collect()
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(rows)
    for row in scored_rows:
        expected_score = byte_network.predict(weights, [(row.text or "").encode()])[0]
        assert row.score == pytest.approx(expected_score) and row.predicted == (
            row.score >= 0.3
        )
    assert [row.predicted for row in scored_rows if row.doc_id in (60, 61)] == [0, 1]

    filtered_df = quality.drop_rejected(documents_df, weights)
    assert (
        filtered_df.columns == documents_df.columns
        and filtered_df.first().score == "extra"
    )
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in scored_rows if row.predicted
    )


def test_noise_at_end_of_long_text_lowers_score():
    texts = [text.encode() for _, text in EXAMPLES]
    labels = [label for _, label in LABELS]
    clean_text = generate_text(5, 20_000).encode()
    weights = byte_network.fit(texts, labels, steps=150)
    clean_reject_prob, noisy_reject_prob = 1 - byte_network.predict(
        weights, [clean_text, clean_text + b" #$%&#$%& "]
    )
    assert noisy_reject_prob > 10 * clean_reject_prob


def test_training_sample_is_bounded_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(byte_network, "fit", lambda texts, labels, steps: texts)
    labels_df = create_labels_df(spark, LABELS)
    forward_df, reversed_df = (
        create_documents_df(spark, rows) for rows in (EXAMPLES, EXAMPLES[::-1] * 2)
    )
    sampled_texts = quality.train(forward_df, labels_df, max_rows=20)
    assert len(sampled_texts) == 20 and sampled_texts == quality.train(
        reversed_df, labels_df, max_rows=20
    )
    assert (
        0
        < sum(map(len, quality.train(forward_df, labels_df, max_bytes=2_000)))
        <= 2_000
    )


def test_empty_training_set_rejects_no_documents(spark):
    weights = quality.train(create_documents_df(spark, []), create_labels_df(spark, []))
    scores_df = quality.classify(
        create_documents_df(spark, [(1, generate_noisy_text(1)), (2, None)]), weights
    )
    assert to_multiset(scores_df.select("score", "predicted")) == {(0.5, 1): 2}
    assert quality.classify(create_documents_df(spark, []), weights).isEmpty()


def test_per_class_recall_on_held_out_documents(spark, large_sample):
    scores_df = queries.quality_scores(spark, large_sample).filter("held_out")
    confusion_matrix = to_multiset(
        scores_df.join(read(spark, large_sample, "labels"), "doc_id")[
            "quality", "predicted"
        ]
    )
    assert confusion_matrix[1, 1] >= 0.99 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.93 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
