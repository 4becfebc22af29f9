"""Detect benchmark contamination in training data by winnowing, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word ``k``-gram and selects the
minimum of every ``w`` consecutive hashes as a fingerprint. Two texts that share ``w + k - 1``
consecutive words therefore share a fingerprint at the same offset within that span. Documents and
benchmark are joined on fingerprint, and each hit is expanded to the surrounding benchmark windows,
which are compared word by word. No shared window is missed, and hash collisions cannot cause false
positives.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.corpus import row_key, text_or_empty
from boardpulse.operators.skew import fits_broadcast, lookup, union_all
from boardpulse.sources.workspace import Workspace, materialize

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def _words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _window_starts(array_col: str, length: Column | int) -> Column:
    """Return the start index of every sliding window of ``length`` elements in ``array_col``."""
    last_start = F.size(array_col) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _window_text(start: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", start + 1, length))


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints n-grams of ``gram`` words to detect every shared span of ``span`` words."""

    span: int
    gram: int

    @classmethod
    def catching(cls, span: int) -> Winnowing:
        """Create a configuration that detects every shared span of ``span`` words.

        An n-gram size of half the span balances spurious hits against the number of fingerprints.
        """
        return cls(span, max(min(span, 3), (span + 1) // 2))

    @property
    def width(self) -> int:
        return self.span - self.gram + 1

    def gram_hashes(self) -> Column:
        """Hash each n-gram in the ``words`` column."""
        return F.transform(
            _window_starts("words", self.gram),
            lambda start: F.xxhash64(
                *[F.get("words", start + i) for i in range(self.gram)]
            ),
        )

    def with_minimum(self, windows_df: DataFrame) -> DataFrame:
        """Add the minimum of ``hashes`` in the window at ``start`` and its rightmost ``offset``."""
        # Array functions keep the generated method short enough for the JIT compiler.
        hashes = F.slice("hashes", F.col("start") + 1, self.width)
        position_from_end = F.array_position(
            F.reverse(hashes), F.col("fingerprint")
        ).cast("int")
        fingerprints_df = windows_df.withColumn("fingerprint", F.array_min(hashes))
        return fingerprints_df.withColumn("offset", self.width - position_from_end)

    def fingerprints(self, texts_df: DataFrame) -> DataFrame:
        """Return one row per ``fingerprint`` selected from ``words``, with its word ``position``."""
        start = F.col("start")
        min_hash = F.col("fingerprint")
        windows_df = texts_df.withColumn("hashes", self.gram_hashes()).withColumn(
            "start", F.explode(_window_starts("hashes", self.width))
        )
        # The selection changes only when the incoming hash is the minimum or the old one slides out.
        incoming = F.get("hashes", start + (self.width - 1))
        outgoing = F.get("hashes", start - 1)
        return (
            self.with_minimum(windows_df)
            .filter((start == 0) | (incoming == min_hash) | (outgoing < min_hash))
            .select(
                *texts_df.columns,
                "fingerprint",
                (start + F.col("offset")).alias("position"),
            )
        )


def _build_benchmark_windows(
    items_df: DataFrame, window: int, winnowing: Winnowing
) -> DataFrame:
    """Return each benchmark window with the fingerprint that any text containing it must have."""
    hashed_df = items_df.withColumns(
        {
            "hashes": winnowing.gram_hashes(),
            "length": F.least(F.size("words"), F.lit(window)),
        }
    )
    windows_df = hashed_df.withColumn(
        "start", F.explode(_window_starts("words", F.col("length")))
    )
    passage = _window_text(F.col("start"), F.col("length")).alias("passage")
    return winnowing.with_minimum(windows_df).select(
        "item_id", passage, "length", "fingerprint", "offset"
    )


def _match_fingerprints(
    texts_df: DataFrame, index_df: DataFrame, winnowing: Winnowing
) -> DataFrame:
    """Return each fingerprint match between a text and the benchmark, with the text's ``words``.

    If the benchmark's fingerprint index can be broadcast, the texts are never shuffled. Otherwise
    the fingerprints are joined without the words, and the hits are joined back to their texts.
    """
    fingerprints_df = winnowing.fingerprints(
        texts_df.select("row", _words().alias("words"))
    )
    if fits_broadcast(index_df):
        return fingerprints_df.join(F.broadcast(index_df), "fingerprint")
    hits_df = lookup(
        fingerprints_df.drop("words"),
        index_df,
        ["fingerprint"],
        spread_by="row",
        how="inner",
    )
    hits_per_text_df = hits_df.groupBy("row").agg(
        F.collect_set(F.struct("position", "reaches")).alias("hits")
    )
    candidates_df = texts_df.join(hits_per_text_df, "row").select(
        "row", "hits", _words().alias("words")
    )
    return candidates_df.select("row", "words", F.inline("hits"))


def _expand_candidate_spans(hits_df: DataFrame) -> DataFrame:
    """Expand hits into each ``span`` that could match a benchmark window, with its ``passage``."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    return (
        hits_df.select("row", "words", "position", F.inline("reaches"))
        .filter((start >= 0) & (start + length <= F.size("words")))
        .select("row", _window_text(start, length).alias("passage"), span.alias("span"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array of ``(start, end)`` structs."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, _empty_spans(), merge_span)


def _empty_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each ``row`` that contains a benchmark window."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = documents.select(row_key().alias("row"), "text")
    with Workspace(documents.sparkSession) as workspace:
        items_df = benchmark.select(
            F.col("item_id").cast("string"), _words().alias("words")
        )
        items_df = workspace.save(items_df.filter(F.size("words") > 0))
        is_short = F.size("words") < window
        filters_by_span = {window: ~is_short}
        if (
            min_length := items_df.filter(is_short)
            .agg(F.min(F.size("words")))
            .first()[0]
        ):
            filters_by_span[min_length] = is_short

        window_dfs, candidate_dfs = [], []
        for span, item_filter in filters_by_span.items():
            winnowing = Winnowing.catching(span)
            window_dfs.append(
                workspace.save(
                    _build_benchmark_windows(
                        items_df.filter(item_filter), window, winnowing
                    )
                )
            )
            window_extents = F.collect_set(F.struct("offset", "length")).alias(
                "reaches"
            )
            index_df = workspace.save(
                window_dfs[-1].groupBy("fingerprint").agg(window_extents)
            )
            candidate_dfs.append(
                _expand_candidate_spans(
                    _match_fingerprints(texts_df, index_df, winnowing)
                )
            )

        passages_df = (
            union_all(window_dfs)
            .groupBy("passage")
            .agg(F.collect_set("item_id").alias("ids"))
        )
        return materialize(
            _verify_candidates(
                workspace.save(union_all(candidate_dfs)), workspace.save(passages_df)
            )
        )


def _verify_candidates(candidates_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Keep the candidate spans whose words exactly match a benchmark window."""
    return (
        lookup(candidates_df, passages_df, ["passage"], spread_by="row", how="inner")
        .groupBy("row")
        .agg(
            _merge_spans(F.sort_array(F.collect_set("span"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
                "item_ids"
            ),
        )
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report each document's overlap with the ``(item_id, text)`` rows of ``benchmark``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``spans`` are the zero-based, end-exclusive word ranges covered by matching windows. ``n_hit``
    is the number of covered words, ``n_words`` is the total word count, and ``item_ids`` lists the
    matched items, sorted as strings.

    Null text has no words. Items with a null id still match but are omitted from ``item_ids``.
    Duplicate rows and rows with a null or duplicate ``doc_id`` each get their own result. Other
    columns are ignored.
    """
    word_counts_df = documents.select(
        row_key().alias("row"),
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).alias("n_words"),
    )
    joined_df = lookup(
        word_counts_df,
        _find_overlaps(documents, benchmark, window),
        ["row"],
        spread_by="row",
    )
    spans = F.coalesce("spans", _empty_spans())
    covered_words = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return joined_df.select(
        F.col("row.doc_id"),
        F.col("n_words").cast("long"),
        covered_words.cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    keyed_df = documents.select(row_key().alias("row"), F.struct("*").alias("document"))
    contaminated_df = _find_overlaps(documents, benchmark, window).select("row")
    return lookup(keyed_df, contaminated_df, ["row"], "row", how="left_anti").select(
        "document.*"
    )
