"""CLI subcommands for the corpus operators. Each reads a Parquet table and writes a new folder."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from boardpulse.exceptions import BoardpulseError, WriteConflictError
from boardpulse.llm import (
    language_model,
    licenses,
    pieces,
    pivot_index,
    quality,
    sharding,
    simhash,
    token_records,
    warc,
    winnowing,
)
from boardpulse.session import build_session
from boardpulse.sources.files import Files


def score(rows: DataFrame, args: Namespace) -> None:
    """Score documents by their code length under a PPM model."""
    train_df = rows.sparkSession.read.parquet(args.train)
    language_model.score(
        rows, language_model.train(train_df, args.order)
    ).write.parquet(args.out)


def filter_quality(rows: DataFrame, args: Namespace) -> None:
    """Learn quality from the labelled documents, and keep the documents that have it."""
    weights = quality.train(rows, rows.sparkSession.read.parquet(args.labels))
    quality.drop_rejected(rows, weights, args.threshold).write.parquet(args.out)


def deduplicate(rows: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    operator = (
        simhash.near_duplicate_groups if args.report else simhash.drop_near_duplicates
    )
    operator(rows, args.shingle, args.max_distance).write.parquet(args.out)


def decontaminate(rows: DataFrame, args: Namespace) -> None:
    """Keep the documents that hold no passage of a benchmark."""
    operator = (
        winnowing.find_contamination if args.report else winnowing.drop_contaminated
    )
    benchmark_df = rows.sparkSession.read.parquet(args.benchmark)
    operator(rows, benchmark_df, args.window).write.parquet(args.out)


def scan_licenses(rows: DataFrame, args: Namespace) -> None:
    """Find the licence of each file, in its own text or in a directory above it."""
    licenses.scan_licenses(rows, threshold=args.threshold).write.parquet(args.out)


def encode(rows: DataFrame, args: Namespace) -> None:
    """Turn each document's text into SentencePiece ids."""
    pieces.encode(rows, args.model).write.parquet(args.out)


def decode(rows: DataFrame, args: Namespace) -> None:
    """Turn each document's SentencePiece ids back into text."""
    rows.withColumn("text", pieces.decode_piece_ids("ids", args.model)).drop(
        "ids"
    ).write.parquet(args.out)


def write_records(rows: DataFrame, args: Namespace) -> None:
    """Tokenize documents into checksummed binary records with an offset index."""
    token_records.write_records(rows, args.out, args.tokenizer, args.end_id)


def shard(rows: DataFrame, args: Namespace) -> None:
    """Write rows into shards that change little when their number does."""
    sharding.write_shards(rows, args.out, args.key, sharding.shard_names(args.shards))


def group_vectors(rows: DataFrame, args: Namespace) -> None:
    """Group the embeddings that are near duplicates under one label."""
    pivot_index.find_near_duplicate_vectors(rows, args.threshold).write.parquet(
        args.out
    )


def archive(rows: DataFrame, args: Namespace) -> None:
    """Write pages as WARC files, with an index of each URL's captures."""
    warc.write_archives(rows, args.out, args.min_revisit_bytes)


def _required_option(help_text: str, arg_type: type = str) -> dict:
    return {"required": True, "type": arg_type, "help": help_text}


def _optional_option(help_text: str, default: float) -> dict:
    return {
        "default": default,
        "type": type(default),
        "help": f"{help_text}; by default {default}",
    }


_REPORT_OPTION = {
    "--report": {
        "action": "store_true",
        "help": "write what was found, and drop nothing",
    }
}
_MODEL_OPTION = {"--model": _required_option("a local SentencePiece model file")}

OPTIONS = {
    score: {
        "--train": _required_option("the documents to learn from"),
        "--order": _optional_option("the longest context in bytes", 4),
    },
    filter_quality: {
        "--labels": _required_option("a table of doc_id and quality"),
        "--threshold": _optional_option(
            "the least score that is kept", quality.THRESHOLD
        ),
    },
    deduplicate: {
        "--shingle": _optional_option("the words in a shingle", 4),
        "--max-distance": _optional_option(
            "the bits in which linked fingerprints may differ", 4
        ),
        **_REPORT_OPTION,
    },
    decontaminate: {
        "--benchmark": _required_option("a table of item_id and text"),
        "--window": _optional_option("the words in a passage", 10),
        **_REPORT_OPTION,
    },
    scan_licenses: {
        "--threshold": _optional_option("the least cosine with a template", 0.85)
    },
    encode: _MODEL_OPTION,
    decode: _MODEL_OPTION,
    write_records: {
        "--tokenizer": _required_option("a local JSON file of the tokenizers library"),
        "--end-id": _required_option("the id that ends each document", int),
    },
    shard: {
        "--shards": _required_option("the number of shards", int),
        "--key": {
            "nargs": "+",
            "default": ["doc_id"],
            "help": "the columns that place a row",
        },
    },
    group_vectors: {
        "--threshold": _optional_option("the least cosine of a link", 0.98)
    },
    archive: {
        "--min-revisit-bytes": _optional_option(
            "the least size of a payload stored once", 100
        )
    },
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m boardpulse.llm",
        description="Turn a text corpus into training data.",
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for handler, options in OPTIONS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("table", help="the Parquet file or folder to read")
        subparser.add_argument("out", help="a new folder for the result")
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on ``BoardpulseError``."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"boardpulse {args.command}", args.master)
    try:
        # Fail fast: Spark only detects an existing path at the final write, after most of the work.
        if Files(spark, args.out).exists(args.out):
            raise WriteConflictError(f"{args.out} exists already")
        args.run(spark.read.parquet(args.table), args)
    except BoardpulseError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
