"""Command-line interface for the corpus operators. Each reads Parquet documents and writes to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from barmill.llm.decontamination import WINDOW, drop_contaminated
from barmill.llm.fingerprints import fingerprint, locate_edits
from barmill.llm.jaccard_join import drop_near_duplicates
from barmill.llm.language_model import score_documents, train_language_model
from barmill.llm.line_dedup import MIN_DOCUMENTS, MIN_LENGTH, drop_duplicate_lines
from barmill.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from barmill.llm.personal_data import find_personal_data, fit_tagger
from barmill.llm.personal_examples import generate_synthetic_examples
from barmill.llm.queries import SEQUENCE_LENGTH
from barmill.llm.sharding import build_uniform_tree, write_shards
from barmill.llm.shingles import Similarity
from barmill.llm.token_files import write_token_files
from barmill.llm.toxicity import drop_toxic, fit_toxicity
from barmill.session import build_session

Arguments = argparse.Namespace

_OPTIONS = {
    "documents": {"help": "Parquet table with doc_id and text"},
    "output": {"help": "folder to write; it must not hold a result yet"},
    "--since": {"required": True, "help": "Parquet table with the earlier texts"},
    "--labels": {"required": True, "help": "Parquet table of doc_id and toxic"},
    "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "--examples": {
        "help": "Parquet table of text and spans; default: made-up lines in common formats"
    },
    "--train-on": {
        "help": "Parquet table of documents to learn from; default: those that are scored"
    },
    "--tokenizer": {"required": True, "help": "file of the tokenizers library"},
    "--end-id": {"required": True, "type": int, "help": "id that ends each document"},
    "--length": {
        "type": int,
        "default": SEQUENCE_LENGTH,
        "help": "most tokens in a sequence",
    },
    "--width": {
        "type": int,
        "default": Similarity().width,
        "help": "words in a shingle",
    },
    "--threshold": {
        "type": Fraction,
        "default": Similarity().threshold,
        "help": "least Jaccard similarity",
    },
    "--min-length": {
        "type": int,
        "default": MIN_LENGTH,
        "help": "fewest characters of a line that may go",
    },
    "--min-documents": {
        "type": int,
        "default": MIN_DOCUMENTS,
        "help": "fewest documents that must share it",
    },
    "--window": {
        "type": int,
        "default": WINDOW,
        "help": "consecutive words that make a match",
    },
    "--slop": {
        "type": int,
        "default": 0,
        "help": "places by which a word of a match may be off",
    },
    "--tree": {
        "type": int,
        "nargs": 3,
        "required": True,
        "help": "regions, racks in each, and shards in each rack",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting; may be repeated",
    },
}


def detoxify(documents: DataFrame, args: Arguments) -> DataFrame:
    """Drop the documents whose nearest labelled examples are toxic."""
    return drop_toxic(
        documents,
        fit_toxicity(documents, documents.sparkSession.read.parquet(args.labels)),
    )


def dedup_lines(documents: DataFrame, args: Arguments) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping each in only one document."""
    return drop_duplicate_lines(documents, args.min_length, args.min_documents)


def dedup(documents: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(documents, Similarity(args.width, args.threshold))


def decontaminate(documents: DataFrame, args: Arguments) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(
        documents,
        documents.sparkSession.read.parquet(args.benchmark),
        args.window,
        args.slop,
    )


def redact(documents: DataFrame, args: Arguments) -> DataFrame:
    """Replace personal data (PII) with its entity type and list the redacted spans."""
    spark = documents.sparkSession
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(spark)
    )
    return find_personal_data(documents, fit_tagger(examples), redact=True)


def score(documents: DataFrame, args: Arguments) -> DataFrame:
    """Compute each document's log probability under a recurrent language model."""
    training_df = (
        documents.sparkSession.read.parquet(args.train_on)
        if args.train_on
        else documents
    )
    return score_documents(documents, train_language_model(training_df))


def diff(documents: DataFrame, args: Arguments) -> DataFrame:
    """List the paragraphs that were added to or removed from each document."""
    return locate_edits(
        fingerprint(documents.sparkSession.read.parquet(args.since)),
        fingerprint(documents),
    )


def pack(documents: DataFrame, args: Arguments) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    chunks = split_into_chunks(documents, args.tokenizer, args.end_id, args.length)
    return assemble_sequences(assign_chunks_to_sequences(chunks, args.length))


def tokenize(documents: DataFrame, args: Arguments) -> None:
    """Write the documents' token ids as compact binary files."""
    write_token_files(documents, args.output, args.tokenizer, args.end_id)


def shard(documents: DataFrame, args: Arguments) -> None:
    """Write the documents as shuffled shards."""
    write_shards(documents, build_uniform_tree(*args.tree), args.output)


_COMMANDS: dict[Callable[[DataFrame, Arguments], DataFrame | None], str] = {
    detoxify: "--labels",
    dedup_lines: "--min-length --min-documents",
    dedup: "--width --threshold",
    decontaminate: "--benchmark --window --slop",
    redact: "--examples",
    score: "--train-on",
    diff: "--since",
    pack: "--tokenizer --end-id --length",
    tokenize: "--tokenizer --end-id",
    shard: "--tree",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="barmill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ["documents", "output", *options.split(), "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    result = args.job(spark.read.parquet(args.documents), args)
    if result is not None:
        result.write.parquet(args.output)
