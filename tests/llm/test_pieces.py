import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from boardpulse.llm import piece_lattice, piece_model, pieces, queries
from boardpulse.llm.corpus import read, get_tokenizer_path
from tests.llm.corpora import create_documents_df, make_edge_case_documents, to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("piece_bpe_32k.model")


def make_edge_case_texts(model_path):
    """Return texts with overlapping or tied BPE merges, plus random concatenations of pieces."""
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=model_path)
    repetitive_texts = [
        f"a{unit * count}b"
        for unit in (" ", "l", "ab", "-", "=", "*")
        for count in range(40)
    ]
    random_texts = [
        "".join(processor.id_to_piece(rng.randrange(259, 32_000)) for _ in range(30))
        for _ in range(200)
    ]
    return list(enumerate([*repetitive_texts, *random_texts], start=1_000))


@pytest.mark.parametrize("broadcast_words", [500_000, 0])
def test_token_ids_match_sentencepiece_with_and_without_broadcast(
    spark, vocabulary, broadcast_words
):
    processor = SentencePieceProcessor(model_file=vocabulary)
    rows = make_edge_case_documents() + make_edge_case_texts(vocabulary)
    encoded_df = pieces.encode(
        create_documents_df(spark, rows), vocabulary, broadcast_words=broadcast_words
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, processor.encode(text or "")) for doc_id, text in rows
    )


def test_unigram_model_without_byte_fallback_matches_sentencepiece(
    spark, vocabulary, tmp_path
):
    # Build a synthetic model from the first BPE pieces, with scores that sum without rounding error.
    bpe_model = piece_model.read_model(vocabulary)
    model = ModelProto()
    rng = random.Random(3)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.extend(bpe_model.pieces[:3])
    for text in [
        *(piece.piece for piece in bpe_model.pieces[261:3_000]),
        *"▁abdeghiklmnorstu",
    ]:
        if "▁" not in text[1:]:
            model.pieces.add(piece=text, score=-rng.randrange(64, 1024) / 64)
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(model.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(model_path))
    rows = [*make_edge_case_documents(), (99, "".join(rng.choices("aenrst", k=3_000)))]

    encoded_df = pieces.encode(create_documents_df(spark, rows), str(model_path))
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert to_multiset(
        encoded_df.withColumn("text", pieces.decode_piece_ids("ids", str(model_path)))
    ) == to_multiset(
        (doc_id, ids, processor.decode(ids) if ids else "") for doc_id, ids in expected
    )


def test_very_long_words_match_sentencepiece_and_round_trip(spark, vocabulary):
    rng = random.Random(4)
    processor = SentencePieceProcessor(model_file=vocabulary)
    texts = [
        "x" * 300_000,
        "é" * 2_001,
        " " * 3_000,
        "a" + "=" * 1_025,
        "🙩" + "the" * 700,
        None,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=4_000))
        for alphabet in ("acgt", "etaoin", "аеотн")
    ]
    encoded_df = queries.encode_with_round_trip_check(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert to_multiset(encoded_df.drop("n_tokens")) == to_multiset(
        (doc_id, processor.encode(text or ""), True)
        for doc_id, text in enumerate(texts)
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary):
    hello_ids = SentencePieceProcessor(model_file=vocabulary).encode("hello")
    cases = [
        (None, ""),
        ([], ""),
        ([1, 2], ""),
        ([1, *hello_ids, *hello_ids, 2], "hello hello"),
        ([0, -5, None, 99_999], " ⁇ " * 4),
        ([3 + 0xC3], "�"),
    ]
    df = spark.createDataFrame(cases, "ids array<int>, expected string").coalesce(1)
    for text, expected in df.select(
        pieces.decode_piece_ids("ids", vocabulary), "expected"
    ).collect():
        assert text == expected


def test_lattice_search_adds_no_shuffle(spark, vocabulary):
    words_df = spark.createDataFrame(pa.table({"word": [b" hello"]})).repartition(
        4, "word"
    )
    piece_table = piece_model.build_piece_table(piece_model.read_model(vocabulary))
    plan = (
        piece_lattice.find_best_paths(words_df, piece_table)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_frequent_long_word_counts_toward_broadcast_limit_by_size(spark, vocabulary):
    model = piece_model.read_model(vocabulary)
    long_word = "the" * 100
    splitter = piece_model.WordSplitter.of(model)
    piece_table = piece_model.build_piece_table(model)
    documents_df = create_documents_df(
        spark, [(doc_id, f"{long_word} a a") for doc_id in range(30)]
    )
    for limit, expected in [(11, [b" a", f" {long_word}".encode()]), (10, [b" a"])]:
        assert (
            pieces._encode_frequent_words(documents_df, splitter, piece_table, limit)[
                "word"
            ].to_pylist()
            == expected
        )


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert pieces.encode(create_documents_df(spark, []), vocabulary).isEmpty()


def test_document_pieces_query_matches_sentencepiece(spark, small_sample, vocabulary):
    processor = SentencePieceProcessor(model_file=vocabulary)
    documents = read(spark, small_sample, "documents").collect()
    expected = [(row.doc_id, processor.encode(row.text), True) for row in documents]
    assert to_multiset(
        queries.document_pieces(spark, small_sample).drop("n_tokens")
    ) == to_multiset(expected)
