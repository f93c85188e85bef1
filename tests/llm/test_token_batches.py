"""Test token batching by decoding the token IDs back into the original texts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from afterclinic.llm.token_batches import Vocabulary, collate, pack_token_batches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SETTINGS = {"max_length": 64, "buckets": 4, "batch_tokens": 256}
PAD = -1


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file) -> Vocabulary:
    return Vocabulary.from_file(vocabulary_file)


def test_padded_batches_decode_to_original_texts(cluster_like, vocabulary):
    texts = (
        [generate_text(n, n) for n in [*range(60), 20_000]]
        + EDGE_CASE_TEXTS
        + ["a <|endoftext|> b"]
    )
    docs_df = with_conflicting_columns(make_documents(cluster_like, texts)).coalesce(2)
    segments = defaultdict(dict)
    for batch in collate(
        pack_token_batches(docs_df, vocabulary, **SETTINGS), PAD
    ).collect():
        assert (
            batch.padded_length <= 64
            and batch.padded_length * len(batch.input_ids) <= 256
        )
        sequences = zip(batch.doc_ids, batch.pieces, batch.lengths, batch.input_ids)
        for doc_id, segment_index, length, ids in sequences:
            assert ids[length:] == [PAD] * (batch.padded_length - length)
            segments[doc_id][segment_index] = ids[:length]

    tokenizer = vocabulary.tokenizer()
    for doc_id, text in enumerate(texts):
        *ids, last_id = (
            token for n in range(len(segments[doc_id])) for token in segments[doc_id][n]
        )
        assert last_id == vocabulary.end_id and last_id not in ids
        assert tokenizer.decode(ids) == (text or "")


def test_batching_handles_null_ids_duplicate_rows_and_empty_input(spark, vocabulary):
    docs_df = make_documents(spark, ["a"] * 4, ids=[None, None, 1, 1]).coalesce(1)
    (batch,) = collate(pack_token_batches(docs_df, vocabulary), PAD).collect()
    assert (
        sorted(batch.doc_ids, key=str) == [1, 1, None, None]
        and batch.lengths == [2] * 4
    )
    assert (
        collate(pack_token_batches(docs_df.limit(0), vocabulary), PAD).collect() == []
    )


def test_truncation_in_tokenizer_config_is_ignored(vocabulary):
    tokenizer = vocabulary.tokenizer()
    text = generate_text(0, 100)
    expected_ids = tokenizer.encode(text).ids
    tokenizer.enable_truncation(8)
    assert (
        Vocabulary(tokenizer.to_str(), vocabulary.end_id).tokenizer().encode(text).ids
        == expected_ids
    )


def test_unknown_eos_token_raises(vocabulary_file):
    with pytest.raises(ValueError, match="has no token"):
        Vocabulary.from_file(vocabulary_file, "<|stop|>")
