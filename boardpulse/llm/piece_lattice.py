"""Find each word's best segmentation into pieces by running Viterbi over a relational lattice.

Joining a word's substrings to the piece table gives the edges of its lattice. The edges are grouped
by word and aggregated in order of end position, keeping the best path to each position.

For a unigram model, the path cost is the sum of the piece costs. BPE has no additive cost: it
greedily applies the highest-priority merge available. That selects the path whose sorted merge
priorities are lexicographically smallest. Adding the same edge to two paths preserves their order,
so the same aggregation works with the sorted list as the cost and produces the same ids as BPE.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.piece_model import ID_ENTRY, POSITION_STEP


def build_lattice_edges(words: DataFrame, pieces: pa.Table) -> DataFrame:
    """Return one row per occurrence of a piece in a ``word``, with its ``end`` and ``length``.

    The piece table is broadcast because it is only about as large as the model file.
    """
    max_piece_length = pc.max(pc.binary_length(pieces["piece"])).as_py()
    end, length, part, piece = map(F.col, ["end", "length", "part", "piece"])
    # Spark looks up numeric join keys twice as fast as strings. The range check rules out hash collisions.
    join_condition = (F.xxhash64(part) == F.xxhash64(piece)) & part.between(
        piece, piece
    )
    return (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "length",
            F.explode(F.sequence(F.lit(1), F.least(end, F.lit(max_piece_length)))),
        )
        .withColumn("part", F.substring("word", end - length + 1, length))
        .join(F.broadcast(words.sparkSession.createDataFrame(pieces)), join_condition)
    )


class _UnigramPaths:
    """Unigram paths, stored as a cost and piece ids. Ties go to the longer final piece."""

    def empty(self) -> Column:
        path = F.struct(F.lit(0), F.lit(0), F.array())
        return F.array(path).cast(
            "array<struct<cost: float, tie: int, ids: array<int>>>"
        )

    def extend(self, path: Column, edge: Column) -> Column:
        return F.struct(
            (path["cost"] + edge["cost"]).alias("cost"),
            (-edge["length"]).alias("tie"),
            F.array_append(path["ids"], edge["id"]).alias("ids"),
        )

    extend_by_byte = extend

    def ids(self, path: Column) -> Column:
        return path["ids"]


class _BpePaths:
    """BPE paths, each stored as a sorted array of merge priorities followed by ids in position order."""

    def empty(self) -> Column:
        return F.array(F.array()).cast("array<array<long>>")

    def extend(self, path: Column, edge: Column) -> Column:
        position_offset = (edge["end"] - edge["length"]) * POSITION_STEP
        return F.sort_array(
            F.concat(
                path, F.transform(edge["cost"], lambda entry: entry + position_offset)
            )
        )

    def extend_by_byte(self, path: Column, edge: Column) -> Column:
        return F.array_append(path, edge["cost"][0] + (edge["end"] - 1) * POSITION_STEP)

    def ids(self, path: Column) -> Column:
        id_entries = F.filter(path, lambda entry: entry >= ID_ENTRY)
        return F.transform(
            id_entries, lambda entry: entry.bitwiseAND(POSITION_STEP - 1).cast("int")
        )


def _viterbi(edges: Column, path_ops: _UnigramPaths | _BpePaths) -> Column:
    """Return the piece ids on the lowest-cost path. ``edges`` must be sorted by end and length.

    Every byte has an edge, so each position is first reached by a single-byte edge.
    """

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        end = edge["end"]
        prefix_path = F.get(best_paths, edge["end"] - edge["length"])
        extended_paths = F.array_append(
            best_paths, path_ops.extend_by_byte(prefix_path, edge)
        )
        min_cost_path = F.least(
            F.get(best_paths, end), path_ops.extend(prefix_path, edge)
        )
        updated_paths = F.array_append(F.slice(best_paths, 1, end), min_cost_path)
        return F.when(edge["length"] == 1, extended_paths).otherwise(updated_paths)

    return F.aggregate(
        edges,
        path_ops.empty(),
        relax_edge,
        lambda acc: path_ops.ids(F.element_at(acc, -1)),
    )


def find_best_paths(words: DataFrame, pieces: pa.Table) -> DataFrame:
    """Add the piece ``ids`` to each distinct, non-empty binary ``word``.

    If ``words`` is already partitioned by word, grouping the edges requires no shuffle.
    """
    path_ops = _BpePaths() if pa.types.is_list(pieces["cost"].type) else _UnigramPaths()
    ids = _viterbi(
        F.sort_array(F.collect_list(F.struct("end", "length", "id", "cost"))), path_ops
    )
    sorted_words = words.sortWithinPartitions("word")
    return (
        build_lattice_edges(sorted_words, pieces)
        .groupBy(*words.columns)
        .agg(ids.alias("ids"))
    )
