"""Tests for tokenization, Stream VByte encoding and token file round trips."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from barmill.llm import stream_vbyte
from barmill.llm.arrays import offsets_of, unpack
from barmill.llm.token_files import (
    decode_file,
    read_manifest,
    read_token_files,
    write_token_files,
)
from barmill.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, index_texts_by_id, prose, table

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r,.'sAz9é́ 　 \x85\x1cİΣ学\U0001f600",
    " the",
    " İs",
    "<|endoftext|>",
    "'ll",
]


@cache
def both(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(resolve_tokenizer_path(name)), Encoder(
        resolve_tokenizer_path(name), end_id=1, cached_words=64
    )


def reference_token_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=400)
@example(["ends in gaps\n\n", "", "next"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_cached_word_encoding_matches_full_text_tokenization(name, texts):
    tokenizer, encoder = both(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.cuts_words
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_falls_back_to_full_text_when_word_splitting_is_unsupported(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(str(tmp_path / "prefixed.json"), end_id=1)
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["one, two.\nthree"]))[
        0
    ].tolist() == reference_token_ids(tokenizer, "one, two.\nthree")


def test_stream_vbyte_uses_minimal_widths_and_separate_control_bytes():
    control, data = stream_vbyte.encode(
        np.array([0, 255, 256, 65536, 7]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0b01])]
    assert data.to_pylist() == [bytes([255, 0, 1, 0, 0, 1, 0, 7])]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255, 256, 65535, 65536, 2**32 - 1]), max_size=9)
    )
)
def test_stream_vbyte_round_trip(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint32
    )
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    control, data = stream_vbyte.encode(values, offsets_of(lengths))
    assert (
        stream_vbyte.decode(unpack(control)[0], unpack(data)[0], lengths).tolist()
        == values.tolist()
    )


def test_token_files_contain_all_documents_in_id_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i * 7919 % 300, prose(i, i)) for i in range(300))]
    output_dir = tmp_path / "token files"
    write_token_files(
        table(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(TOKENIZERS[0]),
        end_id=1,
        tokens_per_file=5000,
    )

    expected = {
        doc_id: reference_token_ids(both(TOKENIZERS[0])[0], text)
        for doc_id, text in sorted(index_texts_by_id(rows).items())
    }
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == list(expected.items())
    assert [row.start for row in actual] == offsets_of(
        [row.n_tokens for row in actual]
    )[:-1].tolist()

    manifest = read_manifest(spark, str(output_dir)).orderBy("start").collect()
    assert all(entry.n_tokens <= 5000 or entry.n_documents == 1 for entry in manifest)
    assert all(
        previous.last_doc_id < current.first_doc_id
        for previous, current in zip(manifest, manifest[1:])
    )

    content = (output_dir / manifest[0].file).read_bytes()
    counts = Counter(token for ids in expected.values() for token in ids)
    assert np.frombuffer(content, "<u4", len(counts), 32).tolist() == sorted(
        counts, key=lambda t: (-counts[t], t)
    )
    with pytest.raises(ValueError, match="not as long"):
        list(decode_file(content[:-1]))


def test_handles_empty_input_and_refuses_to_overwrite_completed_output(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZERS[0]), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZERS[0]),
            end_id=1,
        )
