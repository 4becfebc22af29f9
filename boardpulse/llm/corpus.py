"""Corpus table access, projections and column expressions shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.exceptions import ConfigurationError


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null) to avoid column name collisions."""
    return documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    # Cast to the type the key has when read back from Parquet. A type mismatch forces a shuffle.
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<doc_id: long, text_hash: long>")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(folder, filename)
