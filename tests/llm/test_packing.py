"""Test that packing preserves token ids and produces contiguous, nearly full sequences."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text
from tests.support import row_multiset
from tierflow.llm import tokenizing
from tierflow.llm.arrays import RaggedArray
from tierflow.llm.packing import (
    HarmonicPackingRule,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tierflow.llm.queries import PACKING_TOKENIZER, vocabulary_path
from tierflow.llm.tokenizing import Encoder

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　a1.'<|>é漢🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Encoder, Tokenizer]:
    vocab_path = vocabulary_path(request.param)
    return Encoder(Path(vocab_path).read_bytes()), Tokenizer.from_file(vocab_path)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = encoder.encode(RaggedArray.of_bytes([text.encode() for text in texts]))
    assert [row.tolist() for row in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    actual = encoder.encode(RaggedArray.of_bytes([text.encode() for text in texts]))
    assert [row.tolist() for row in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_single_words_use_model_directly_and_are_cached(path, monkeypatch):
    tokenizer = Tokenizer.from_file(path)
    spy = Mock(wraps=tokenizer, normalizer=None, pre_tokenizer=tokenizer.pre_tokenizer)
    monkeypatch.setattr(tokenizing, "_load_tokenizer", lambda definition: spy)
    encoder = Encoder(b"")
    assert_same_ids(encoder, tokenizer, ["kalo mine's 12 mine", "kalo"])
    assert_same_ids(encoder, tokenizer, ["kalo suta mine 12"])
    assert [text for call in spy.encode.call_args_list for text in call.args[0]] == [
        "'s",
        " 12",
    ]
    assert [call.args[0] for call in spy.model.tokenize.call_args_list] == [
        "kalo",
        "Ġmine",
        "Ġsuta",
    ]


@pytest.mark.parametrize("added", ["alo", " mi", " ", "é", "o m"])
def test_added_tokens_are_matched_inside_words(path, added):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_tokens([added])
    assert_same_ids(
        Encoder(tokenizer.to_str().encode()), tokenizer, [random_text(1, 300)]
    )


@pytest.mark.parametrize("cache_bytes", [0, 20_000])
def test_token_ids_are_correct_after_cache_eviction(path, monkeypatch, cache_bytes):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", cache_bytes)
    encoder = Encoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    for seed in range(12):
        assert_same_ids(
            encoder,
            tokenizer,
            [
                random_text(seed, 300),
                "",
                f"{seed}.\n\nслово 漢字 {random_text(seed + 1, 20)}",
            ],
        )


def test_packs_each_token_once_into_contiguous_sequences(spark, path):
    rows = edge_case_rows() + [(100 + i, random_text(i, 3 * i)) for i in range(200)]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    actual, sequences = Counter(), defaultdict(list)
    for piece in pack_documents(create_corpus_df(spark, rows), path).collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert actual == expected
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 1024
    assert expected.total() > 0.98 * 1024 * len(sequences)


def test_full_sequence_of_size_class_k_contains_k_pieces():
    lengths = [40, 30, 24, 50, 33, 25, 26, 21, 22, 60]
    sequences = HarmonicPackingRule(100).fill(
        Piece(0, 0, length, length, b"") for length in lengths
    )
    actual = [[piece.length for piece in pieces] for pieces in sequences]
    assert actual == [[40, 50], [30, 33, 26], [24, 25, 21, 22], [60]]


@given(st.integers(1, 500), st.integers(1, 100), st.integers(0, 50))
def test_unused_capacity_per_piece_is_within_slack(n_tokens, capacity, slack):
    lengths = list(HarmonicPackingRule(capacity, slack).cut(n_tokens))
    assert sum(lengths) == n_tokens
    assert all(
        0 <= capacity // (capacity // length) - length <= slack for length in lengths
    )


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    docs = create_corpus_df(
        spark, [(i, random_text(i, i)) for i in range(60)]
    ).coalesce(1)
    asc_docs, desc_docs = (
        docs.sortWithinPartitions("doc_id", ascending=asc).checkpoint()
        for asc in (True, False)
    )
    assert row_multiset(pack_documents(asc_docs, path)) == row_multiset(
        pack_documents(desc_docs, path)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    piece_specs = [(1, 2, [3]), (1, 0, [1, 2]), (2, 0, [4, 5, 6, 7])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in piece_specs
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = sorted(assemble_sequences(pieces, capacity=6, pad_id=300).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == [
        [1, 2, 3, 300, 300, 300],
        [4, 5, 6, 7],
    ]
    assert [row.offsets for row in actual] == [[0, 2], [0]]


def test_empty_input(spark, path):
    assert not pack_documents(create_corpus_df(spark, []), path).collect()
