"""Tests for chaining CLI commands through Parquet directories."""

from __future__ import annotations

import pytest

from barmill.llm.cli import main
from barmill.llm.token_files import read_token_files
from barmill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import collect_by_id, prose, table

FOOTER = prose(9, 12)
# The email address is fictitious.
ROWS = [
    (1, f"{prose(1, 50)}\n{FOOTER}"),
    (2, prose(1, 51)),
    (3, f"Write to someone@example.org\n{FOOTER}"),
]


@pytest.fixture
def run(spark, tmp_path):
    table(spark, ROWS).write.parquet(str(tmp_path / "documents"))

    def run_command(command: str, source: str, *options: str) -> str:
        main([command, str(tmp_path / source), str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


def test_cleaning_commands_can_be_chained(spark, run, tmp_path):
    run("dedup-lines", "documents", "--min-documents", "2")
    edits = spark.read.parquet(
        run("diff", "dedup-lines", "--since", str(tmp_path / "documents"))
    )
    assert [(row.doc_id, row.change, row.length) for row in edits.collect()] == [
        (1, "removed", len(FOOTER))
    ]
    run("dedup", "dedup-lines", "--threshold", "0.9")
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            spark.read.parquet(run("redact", "dedup"))
        ).items()
    }
    assert texts == {1: prose(1, 50), 3: f"Write to [EMAIL]\n{FOOTER}"}


def test_tokenize_pack_and_shard_preserve_all_documents(spark, run):
    tokenizer_args = [
        "--tokenizer",
        resolve_tokenizer_path("byte_bpe_50k.json"),
        "--end-id",
        "0",
    ]
    token_files = read_token_files(spark, run("tokenize", "documents", *tokenizer_args))
    sequences = spark.read.parquet(
        run("pack", "documents", *tokenizer_args, "--length", "64")
    )
    assert (
        sequences.selectExpr("sum(length(ids))").first()
        == token_files.selectExpr("sum(length(ids))").first()
    )
    assert sorted(
        collect_by_id(
            spark.read.parquet(run("shard", "documents", "--tree", "1", "2", "2"))
        )
    ) == [1, 2, 3]
