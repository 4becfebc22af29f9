"""The reply graph, with weighted edges from message writers to topic authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.operators.skew import lookup


def count_replies(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Count ``replies`` per message ``writer`` and topic ``author``, excluding self-replies."""
    authors = topics.select(
        F.col("id").alias("topic_id"), F.col("user_id").alias("author")
    )
    return (
        lookup(messages, authors, ["topic_id"], spread_by="id", how="inner")
        .filter(F.col("user_id") != F.col("author"))
        .groupBy(F.col("user_id").alias("writer"), "author")
        .agg(F.count("*").alias("replies"))
    )
