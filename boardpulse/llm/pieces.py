"""SentencePiece encoding and decoding of whole documents.

Each distinct word is segmented once using the lattice. The piece ids of frequent words are
broadcast, and those of rare words are joined to the documents that contain them. Documents are
shuffled as dictionary codes of their frequent words, about a quarter of the size of the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.batches import (
    Batches,
    RaggedArray,
    slice_column,
    lengths_to_offsets,
    slice_batches,
)
from boardpulse.llm.corpus import text_or_empty
from boardpulse.llm.frequent import (
    count_keys,
    lookup_indices,
    most_frequent,
    get_unmatched_keys,
)
from boardpulse.llm.piece_lattice import find_best_paths
from boardpulse.llm.piece_model import (
    PieceDecoder,
    WordSplitter,
    build_piece_table,
    read_model,
)
from boardpulse.llm.python_tasks import prepare_tasks
from boardpulse.operators.skew import shuffle_partitions
from boardpulse.sources.workspace import Workspace, materialize

# Words longer than this count as multiple words, so the word limit also bounds the broadcast size.
BROADCAST_WORD_BYTES = 32
# A dictionary code is a varint of up to three 7-bit groups, with 0 reserved for rare words.
MAX_BROADCAST_WORDS = (1 << 21) - 1
_IDS_PER_BATCH = 1 << 18


def _encode_varints(values: np.ndarray) -> RaggedArray:
    """Encode each value as a varint, with the high bit set on every byte except the first."""
    lengths = 1 + (values >> 7 > 0).astype(np.int64) + (values >> 14 > 0)
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values & 0x7F
    for byte_pos in (1, 2):
        indices = np.flatnonzero(lengths > byte_pos)
        data[offsets[indices] + byte_pos] = (
            values[indices] >> 7 * byte_pos & 0x7F | 0x80
        )
    return RaggedArray(data, offsets)


def _decode_varints(packed: RaggedArray) -> RaggedArray:
    starts = np.flatnonzero(packed.values < 0x80)
    lengths = np.diff(starts, append=len(packed.values))
    values = packed.values[starts].astype(np.int64)
    for byte_pos in (1, 2):
        indices = np.flatnonzero(lengths > byte_pos)
        continuation_bytes = packed.values[starts[indices] + byte_pos].astype(np.int64)
        values[indices] |= (continuation_bytes & 0x7F) << 7 * byte_pos
    return RaggedArray(values, np.searchsorted(starts, packed.offsets))


def _dictionary_encode_words(
    splitter: WordSplitter, frequent: Broadcast, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        words, text_offsets = splitter.split(batch["text"])
        indices = lookup_indices(words, frequent.value["word"])
        yield (
            batch.drop_columns("text")
            .append_column(
                "numbers", _encode_varints(indices + 1).merge(text_offsets).to_binary()
            )
            .append_column("rare", get_unmatched_keys(words, indices, text_offsets))
        )


def _collapse_unknown_ids(ids: RaggedArray, unknown: int) -> RaggedArray:
    """Collapse consecutive unknown ids within each text into one."""
    unk_positions = np.flatnonzero(ids.values == unknown)
    repeat_positions = np.setdiff1d(
        unk_positions[1:][np.diff(unk_positions) == 1], ids.offsets
    )
    return RaggedArray(
        np.delete(ids.values, repeat_positions),
        ids.offsets - np.searchsorted(repeat_positions, ids.offsets),
    )


def _decode_sequences(speller: PieceDecoder, sequences: pa.Array) -> pa.Array:
    chunks = [
        pa.array(speller.spell(chunk))
        for chunk in slice_column(sequences, _IDS_PER_BATCH)
    ]
    return pa.chunked_array(chunks, pa.string()).combine_chunks()


def _assemble_sequences(
    frequent: Broadcast, unknown: int, speller: PieceDecoder | None, batches: Batches
) -> Batches:
    frequent_ids = RaggedArray.of_lists(frequent.value["ids"].combine_chunks())
    for batch in slice_batches(batches, "numbers", 1 << 19):
        word_codes = _decode_varints(RaggedArray.of_bytes(batch["numbers"]))
        rare_hashes, rare_ids = batch["joined"].flatten().flatten()
        row_indices = word_codes.values - 1
        row_indices[row_indices < 0] = len(frequent_ids) + lookup_indices(
            batch["rare"].flatten(), rare_hashes
        )
        ids = (
            frequent_ids.append(RaggedArray.of_lists(rare_ids))
            .take(row_indices)
            .merge(word_codes.offsets)
        )
        columns = {
            "kept": batch["kept"],
            "ids": _collapse_unknown_ids(ids, unknown).to_lists(),
        }
        if speller is not None:
            columns["decoded"] = _decode_sequences(speller, columns["ids"])
        yield pa.record_batch(columns)


def _encode_frequent_words(
    texts: DataFrame, splitter: WordSplitter, pieces: pa.Table, limit: int
) -> pa.Table:
    """Return the piece ``ids`` of up to ``limit`` frequent words, in descending order of frequency.

    Words of any length are eligible, because all occurrences of a word that is not broadcast are
    shuffled to a single task.
    """
    counts = count_keys(
        texts, lambda batch: splitter.split(batch)[0], "binary", repeated_only=True
    )
    with Workspace(texts.sparkSession) as workspace:
        frequent = most_frequent(workspace.save(counts), limit, BROADCAST_WORD_BYTES)
        words = frequent.withColumnRenamed("key", "word")
        paths = find_best_paths(
            words.repartition(shuffle_partitions(texts), "word"), pieces
        ).toArrow()
    sorted_paths = paths.sort_by([("count", "descending"), ("word", "ascending")])
    return sorted_paths.drop_columns("count").combine_chunks()


def _encode_rare_words(documents: DataFrame, pieces: pa.Table) -> DataFrame:
    """Collect the hashes and piece ids of the ``rare`` words for each ``route`` join key.

    The hash only needs to be unique among the few thousand words that a task assembles at once.
    """
    occurrences = (
        documents.select("route", F.explode("rare").alias("word"))
        .filter("route IS NOT NULL AND word IS NOT NULL")
        .repartition(shuffle_partitions(documents), "word")
    )
    # Make the distinct words depend on the route column so both sides of the join reuse one shuffle.
    first_routes = occurrences.groupBy("word").agg(F.min("route").alias("first_route"))
    distinct_words = first_routes.filter(F.col("first_route").isNotNull()).select(
        "word"
    )
    return (
        occurrences.join(find_best_paths(distinct_words, pieces).hint("merge"), "word")
        .groupBy("route")
        .agg(
            F.collect_set(F.struct(F.xxhash64("word").alias("hash"), "ids")).alias(
                "joined"
            )
        )
    )


def encode(
    documents: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    broadcast_words: int = 500_000,
    also_decode: bool = False,
) -> DataFrame:
    """Encode each row's full ``text``, returning the ``keep`` columns and the piece ``ids``.

    The ids match the sentencepiece library's output without BOS and EOS tokens, regardless of text
    or word length. Null or empty text produces no ids. Duplicate rows and rows with a null or
    duplicate id each get their own result. At most ``broadcast_words`` words are broadcast.

    ``also_decode`` adds a ``decoded`` column equivalent to :func:`decode_piece_ids`, without the
    cost of a second Python worker.
    """
    if not keep or {"ids", "decoded"} & set(keep):
        raise ValueError(
            "keep at least one column, and none that is named ids or decoded"
        )
    if broadcast_words > MAX_BROADCAST_WORDS:
        raise ValueError(f"at most {MAX_BROADCAST_WORDS} words can be broadcast")
    model = read_model(model_path)
    splitter = WordSplitter.of(model)
    pieces = build_piece_table(model)
    texts = documents.select(
        F.struct(*keep).alias("kept"), text_or_empty().alias("text")
    )
    frequent = documents.sparkSession.sparkContext.broadcast(
        _encode_frequent_words(texts, splitter, pieces, broadcast_words)
    )
    passthrough_ddl = f"kept {texts.schema['kept'].dataType.simpleString()}"
    # Rare words are looked up by hash after the join, so route collisions between documents are harmless.
    dictionary_encoded = texts.withColumn(
        "route", F.xxhash64("kept", "text")
    ).mapInArrow(
        partial(_dictionary_encode_words, splitter, frequent),
        f"{passthrough_ddl}, route long, numbers binary, rare array<binary>",
    )
    rare_word_ids = _encode_rare_words(
        materialize(dictionary_encoded.select("route", "rare")), pieces
    )
    decoder = PieceDecoder.of(model) if also_decode else None
    encoded = (
        dictionary_encoded.withColumn(
            "rare", F.transform("rare", lambda word: F.xxhash64(word))
        )
        .join(rare_word_ids.hint("merge"), "route", "left")
        .mapInArrow(
            partial(_assemble_sequences, frequent, model.trainer_spec.unk_id, decoder),
            f"{passthrough_ddl}, ids array<int>"
            + (", decoded string" if also_decode else ""),
        )
    )
    return encoded.select("kept.*", *encoded.columns[1:])


def decode_piece_ids(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids into text.

    A null array decodes to an empty string. Control ids produce no output, null and out-of-range
    ids decode to the model's unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = PieceDecoder.of(read_model(model_path))
    prepare_tasks(SparkSession.active())
    return F.arrow_udf(
        lambda sequences: _decode_sequences(decoder, sequences), "string"
    )(ids)
