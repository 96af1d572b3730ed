"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barmill.llm.packing import assemble_sequences
from barmill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    index_texts_by_id,
    collect_by_id,
    prose,
    table,
)
from tests.llm.test_toxicity import ROWS, insulting

FOOTER = prose(500, 60)
QUESTION = prose(501, 15)
INJECTED_ROWS = [
    (300, insulting(300, 100)),
    *((310 + i, f"{prose(310 + i, 30)}\n{FOOTER}") for i in range(5)),
    (320, prose(320, 200)),
    (321, prose(320, 200)),
    (322, f"{prose(320, 200)} and a little more"),
    (330, f"{prose(330, 50)} {QUESTION.upper().replace('É', 'é')} {prose(331, 50)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    table(spark, [*ROWS, *INJECTED_ROWS]).write.parquet(f"{folder}/documents.parquet")
    spark.range(200).selectExpr(
        "id as doc_id", "int(id % 4 = 0) as toxic"
    ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


def test_each_stage_removes_only_targeted_content_and_preserves_schema(spark, folder):
    documents_df = table(spark, [*EDGE_CASE_ROWS, *INJECTED_ROWS])
    texts = index_texts_by_id([*EDGE_CASE_ROWS, *INJECTED_ROWS])
    removed_ids = {
        "toxicity": {300},
        "line_dedup": set(),
        "near_duplicates": {-1, 321, 322},
        "decontamination": {330},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, documents_df, folder)
        assert output_df.dtypes == documents_df.dtypes
        rows = collect_by_id(output_df)
        assert rows.keys() == texts.keys() - removed_ids[name]
        modified_ids = {
            doc_id for doc_id, row in rows.items() if (row.text or "") != texts[doc_id]
        }
        assert modified_ids == ({310, 311, 312, 313} if name == "line_dedup" else set())
        assert all(
            rows[doc_id].n_chars == len(rows[doc_id].text) for doc_id in modified_ids
        )


def test_packs_only_documents_that_pass_all_filters(spark, folder):
    chunks = collect_by_id(corpus_pipeline.run(spark, folder))
    assert chunks.keys() == {doc_id for doc_id, _ in ROWS if doc_id % 4} | {
        310,
        311,
        312,
        313,
        314,
        320,
    }
    assert chunks[310].length < chunks[314].length / 2


def test_packed_sequences_preserve_all_tokens(spark, folder):
    rows = [*INJECTED_ROWS, (340, prose(340, 3000))]
    chunks_df = corpus_pipeline.pack_sequences(spark, table(spark, rows), folder)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks_df).collect()
    }
    rebuilt = {doc_id: [] for doc_id, _ in rows}
    for chunk in chunks_df.orderBy("piece").collect():
        rebuilt[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert rebuilt == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).count() == 0
