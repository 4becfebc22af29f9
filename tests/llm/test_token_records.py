import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boardpulse.exceptions import WriteConflictError
from boardpulse.llm import bulk_tokenizer, queries, token_records
from boardpulse.llm.corpus import read, get_tokenizer_path
from boardpulse.llm.crc32c import crc32c
from tests.llm.corpora import create_documents_df, make_edge_case_documents, to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def stored(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token records")
    documents_df = create_documents_df(spark, make_edge_case_documents())
    token_records.write_records(
        documents_df, str(output_dir), vocabulary, end_id=0, file_bytes=900
    )
    return output_dir


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc(data):
    crc = bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_test_vectors_and_bitwise_reference():
    assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]
    messages = [
        random.Random(size).randbytes(size) for size in [*range(0, 260, 3), 128, 20_001]
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_bulk_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(bulk_tokenizer, "MEMORY_BYTES", 9_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    bulk_encoder = bulk_tokenizer.BulkTokenizer(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"    \n\t\x1c\x85\xa0 　aà1.'🙂",
        "'s",
        "the",
        "\n\n",
        "<|endoftext|>",
    ]
    for batch_size in [0, 1, *[300] * 8]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25)))
            for _ in range(batch_size)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            bulk_encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
            == expected
        )


def test_edge_case_documents_round_trip_in_doc_id_order(spark, vocabulary, stored):
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = token_records.read_records(spark, str(stored)).orderBy("record").collect()
    expected = [
        (doc_id, tokenizer.encode(text or "").ids + [0])
        for doc_id, text in make_edge_case_documents()
    ]
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.record for row in rows] == list(range(len(rows)))
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]


def test_record_and_index_files_match_format_spec(stored):
    file_pairs = list(
        zip(
            sorted(stored.glob("*.records")),
            sorted(stored.glob("*.index")),
            strict=True,
        )
    )
    assert len(file_pairs) > 3
    for records_path, index_path in file_pairs:
        data, offsets = records_path.read_bytes(), [0]
        while offsets[-1] < len(data):
            remaining = data[offsets[-1] :]
            payload_end = 12 + int.from_bytes(remaining[:8], "little")
            assert remaining[8:12] == masked_crc(remaining[:8]) and remaining[
                payload_end : payload_end + 4
            ] == masked_crc(remaining[12:payload_end])
            offsets.append(offsets[-1] + payload_end + 4)
        assert np.frombuffer(index_path.read_bytes(), "<u8").tolist() == offsets


def test_shuffled_read_is_deterministic_per_seed_and_preserves_records(spark, stored):
    unshuffled_rows, shuffled_rows, same_seed_rows, other_seed_rows = (
        token_records.read_records(spark, str(stored), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows
    assert (
        to_multiset(shuffled_rows)
        == to_multiset(other_seed_rows)
        == to_multiset(unshuffled_rows)
    )


def test_read_records_supports_large_token_ids_and_detects_corruption(
    spark, vocabulary, tmp_path
):
    token_records.write_records(
        create_documents_df(spark, [(1, "a")]), str(tmp_path), vocabulary, 70_000
    )
    assert token_records.read_records(spark, str(tmp_path)).first().ids == [64, 70_000]
    # Flip one bit to simulate corruption.
    (path,) = tmp_path.glob("*.records")
    data = bytearray(path.read_bytes())
    data[-6] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(spark, str(tmp_path)).collect()


def test_empty_corpus_round_trips_and_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    token_records.write_records(
        create_documents_df(spark, []), str(tmp_path), vocabulary, 0
    )
    assert token_records.read_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(WriteConflictError):
        token_records.write_records(
            create_documents_df(spark, []), str(tmp_path), vocabulary, 0
        )


def test_read_records_ignores_temp_files_from_failed_tasks(spark, stored):
    Path(stored, "_draft-of-a-lost-task").write_bytes(b"half a record")
    assert token_records.read_records(spark, str(stored)).count() == len(
        make_edge_case_documents()
    )


def test_token_record_digests_query_covers_every_document(
    spark, small_sample, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    token_offset = 0
    expected = []
    for row in read(spark, small_sample, "documents").orderBy("doc_id").collect():
        token_ids = np.array(tokenizer.encode(row.text).ids + [0], "<u4")
        expected.append(
            (row.doc_id, token_offset, len(token_ids), zlib.crc32(token_ids))
        )
        token_offset += len(token_ids)
    assert to_multiset(
        queries.token_record_digests(spark, small_sample)
    ) == to_multiset(expected)
