import math
from collections import Counter, defaultdict

import pytest

from boardpulse.llm import frequent, language_model, ppm, queries
from boardpulse.sources.workspace import Workspace
from tests.llm.corpora import create_documents_df, make_edge_case_documents, tokenize


def iter_context_symbol_pairs(text, order):
    """Return a ``(context, symbol)`` pair for each byte that the model predicts."""
    data = (
        b"\xff" * order
        + "".join(f"{word} " for word in tokenize(text)).encode()
        + b"\xff"
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_probability(counts_by_context, context, symbol):
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if symbol_counts := counts_by_context.get(context[start:]):
            total = sum(
                count
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return probability * symbol_counts[symbol] / total
            probability *= len(symbol_counts) / total
            excluded |= set(symbol_counts)
    return probability / (256 - len(excluded))


def expected_scores(train_rows, eval_rows, order):
    counts_by_context = defaultdict(Counter)
    for _, text in train_rows:
        for context, symbol in iter_context_symbol_pairs(text, order):
            for start in range(order + 1):
                counts_by_context[context[start:]][symbol] += 1
    token_counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text), None]
    )
    for doc_id, text in eval_rows:
        tokens = [*tokenize(text), None]
        smoothed_total = token_counts.total() + len(token_counts) + 1
        yield (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            token_counts.total(),
            sum(
                math.log10((token_counts[token] + 1) / smoothed_total)
                for token in tokens
            ),
            sum(
                math.log10(reference_probability(counts_by_context, *pair))
                for pair in iter_context_symbol_pairs(text, order)
            ),
        )


def assert_scores(actual_df, expected):
    def sort_key(row):
        return str(row[0]), row[1]

    actual_rows = sorted(actual_df.collect(), key=sort_key)
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:6] == pytest.approx(expected_row[4:], rel=1e-9)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(4, 500_000), (6, 40), (0, 0)])
def test_scores_match_reference_implementation_for_any_broadcast_limit(
    spark, no_broadcasts, order, broadcast_keys
):
    eval_rows = make_edge_case_documents()
    train_rows = eval_rows[:22] + eval_rows[27:]
    model = language_model.train(create_documents_df(spark, train_rows), order)
    scores_df = language_model.score(
        create_documents_df(spark, eval_rows), model, broadcast_keys
    )
    assert_scores(scores_df, expected_scores(train_rows, eval_rows, order))


def test_empty_corpus_yields_uniform_model_and_no_scores(spark):
    empty_df = create_documents_df(spark, [])
    rows = [(1, "a b"), (2, None)]
    model = language_model.train(empty_df)
    assert language_model.score(empty_df, model).isEmpty()
    assert_scores(
        language_model.score(create_documents_df(spark, rows), model),
        expected_scores([], rows, 4),
    )


def test_ppm_exclusion_probabilities_match_published_example_and_sum_to_one(spark):
    text = b"\xff\xffabracadabra"
    trigram_counts = Counter(
        int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2)
    )
    query_keys = [(int.from_bytes(b"ra" + bytes([symbol])),) for symbol in range(256)]
    with Workspace(spark) as workspace:
        counts_df = spark.createDataFrame(
            list(trigram_counts.items()), "key long, count long"
        )
        trie_df = workspace.save(ppm.build_trie(counts_df, 2, workspace))
        predictions = ppm.predict(
            spark.createDataFrame(query_keys, "key long"), trie_df, 2
        ).collect()
    probabilities = {chr(key & 0xFF): 10**log_prob for key, log_prob in predictions}
    assert probabilities["c"] == pytest.approx(1 / 2)
    assert probabilities["d"] == pytest.approx(1 / 2 * 1 / 6)
    assert probabilities["t"] == pytest.approx(1 / 2 * 3 / 6 * 5 / 12 * 1 / 251)
    assert sum(probabilities.values()) == pytest.approx(1)


def test_most_frequent_keys_stay_within_broadcast_limit(spark):
    counts_df = spark.createDataFrame(
        [(n, 1000 // n) for n in range(1, 900)], "key long, count long"
    )
    keys = sorted(row.key for row in frequent.most_frequent(counts_df, 100).collect())
    assert 80 <= len(keys) <= 100 and keys == list(range(1, len(keys) + 1))


def test_model_beats_order_zero_baseline_on_held_out_documents(spark, small_sample):
    rows = (
        queries.language_model_scores(spark, small_sample).filter("held_out").collect()
    )
    assert rows and sum(row.bits_per_byte for row in rows) / len(rows) < 3.5
    assert any(row.n_known < row.n_tokens for row in rows)
