"""Queries that run each corpus operator over its full input table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm import (
    language_model,
    pieces,
    pivot_index,
    quality,
    sharding,
    simhash,
    token_records,
    warc,
    winnowing,
)
from boardpulse.llm.byte_network import Weights
from boardpulse.llm.corpus import in_fold, read, select_texts, get_tokenizer_path
from boardpulse.sources.workspace import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a PPM language model trained on six of seven folds."""
    documents = read(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    scores = language_model.score(
        documents, language_model.train(documents.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in benchmark 10-gram matches, and summarize the matched items."""
    contamination = winnowing.find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, words, least(len(words), 10) AS width
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
windows AS (
    SELECT item_id,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items),
runs AS (
    SELECT n, unnest([{{'first': i, 'run': words[i:i + width - 1]}}
                      FOR i IN range(1, len(words) - width + 2)], max_depth := 2)
    FROM texts, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT n, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (SELECT n, item_id, unnest(range(first, first + len(run))) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (n)
"""


def token_record_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the documents as token records, and describe each as it reads back from the files."""
    output_path = new_scratch_path(spark, "tokens")
    vocab_path = get_tokenizer_path(BYTE_VOCABULARY, tokenizers)
    token_records.write_records(
        read(spark, folder, "documents"), output_path, vocab_path, end_id=0
    )
    records = token_records.read_records(spark, output_path, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_quality_model(spark: SparkSession, folder: str) -> Weights:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels = read(spark, folder, "labels").filter(~in_fold(0, 5))
    return quality.train(read(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    scored = quality.classify(
        read(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the lowest document id in its near-duplicate cluster."""
    documents = read(spark, folder, "documents")
    clusters = simhash.near_duplicate_groups(documents, shingle=4, max_distance=4)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Write the documents sharded by id, then read back each document's shard assignment."""
    documents = read(spark, folder, "documents")
    names = sharding.shard_names(shards)
    sharded = sharding.write_shards(
        documents, new_scratch_path(spark, "shards"), ["doc_id"], names
    )
    return sharded.select(
        "doc_id", "slot", "shard", F.crc32("text").alias("text_crc32")
    )


def encode_with_round_trip_check(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(PIECE_VOCABULARY, tokenizers)
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    return pieces.encode(
        texts, model_path, keep=["doc_id", "text_hash"], also_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("round_trip"),
    )


def document_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize every document with SentencePiece and check that it round-trips."""
    return encode_with_round_trip_check(read(spark, folder, "documents"), tokenizers)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vector's same-label near-duplicates and flag the lowest id in each cluster."""
    return pivot_index.find_near_duplicate_vectors(
        read(spark, folder, "embeddings"), threshold=0.98
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, then read their metadata from the merged index and archives."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(
        read(spark, folder, "pages"), archive_path, min_revisit_bytes=100
    )
    return warc.read_captures(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
    )
