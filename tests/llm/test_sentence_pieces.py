"""Tests that N-best segmentations match an exhaustive search and SentencePiece, and decode to the original text."""

import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text
from tierflow.llm.piece_lattice import SCORE_UNIT, Vocabulary
from tierflow.llm.queries import PIECE_MODEL, vocabulary_path
from tierflow.llm.sentence_pieces import PieceModel, segment_documents


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel(spark, vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def scores() -> list[int]:
    return Vocabulary(Path(vocabulary_path(PIECE_MODEL)).read_bytes()).scores.tolist()


def top_k_scores(
    normalized: str, processor: SentencePieceProcessor, scores: list[int], k: int
) -> list[int]:
    """Return the top k segmentation scores of a text by keeping the top k for each prefix."""
    best = [[0]]
    for stop in range(1, len(normalized) + 1):
        pieces = [
            (start, processor.piece_to_id(normalized[start:stop]))
            for start in range(max(0, stop - 20), stop)
        ]
        candidates = [
            score + scores[piece]
            for start, piece in pieces
            if piece
            for score in best[start]
        ]
        best.append(sorted(candidates, reverse=True)[:k])
    return best[-1]


@pytest.mark.parametrize("count", [1, 2, 9])
def test_nbest_segmentations_match_exhaustive_search(
    spark, model, processor, scores, count
):
    texts = [
        "a",
        "7",
        "the the the the",
        "unbelievable   results, again",
        "aaaaaaaaaaaaa",
    ]
    texts += [random_text(seed, 40) for seed in range(9)]
    result = (
        segment_documents(create_corpus_df(spark, list(enumerate(texts))), model, count)
        .orderBy("rank")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in result if row.doc_id == doc_id]
        expected = top_k_scores(processor.normalize(text), processor, scores, count)
        assert [row.score * SCORE_UNIT for row in doc_rows] == expected
        assert [row["rank"] for row in doc_rows] == list(
            range(1, len({tuple(row.ids) for row in doc_rows}) + 1)
        )
        for row in doc_rows:
            assert sum(scores[piece] for piece in row.ids) == row.score * SCORE_UNIT
            assert processor.decode(row.ids) == text


def build_unigram_model(pieces: dict[str, float]) -> bytes:
    """Serialize a synthetic model as a protobuf containing the unknown piece and the given pieces."""

    def encode_field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    unknown = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    scored = [
        encode_field(
            1, encode_field(1, name.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for name, score in pieces.items()
    ]
    return b"".join([unknown, *scored, encode_field(3, encode_field(1, b"identity"))])


def test_unigram_model_matches_sentencepiece_nbest(spark, tmp_path):
    rng = random.Random(0)
    pieces = [
        prefix + "".join(word)
        for prefix in ("", "▁")
        for n in (1, 2, 3)
        for word in product("abcdéf", repeat=n)
    ]
    (tmp_path / "model").write_bytes(
        build_unigram_model({piece: rng.uniform(-12, -2) for piece in ["▁", *pieces]})
    )
    texts = ["abcdéf", "  fé  dcb a", "fad x bécf"]
    reference = SentencePieceProcessor(model_file=str(tmp_path / "model"))

    model = PieceModel(spark, str(tmp_path / "model"))
    result = (
        segment_documents(create_corpus_df(spark, list(enumerate(texts))), model, 12)
        .orderBy("doc_id", "rank")
        .collect()
    )
    assert [row.ids for row in result] == [
        ids for text in texts for ids in reference.nbest_encode_as_ids(text, 12)
    ]


def test_edge_case_rows_round_trip(spark, model, processor):
    result = segment_documents(
        create_corpus_df(spark, edge_case_rows()), model, 3
    ).collect()
    assert all(row.round_trip for row in result)
    best = Counter(
        (row.doc_id, processor.decode(row.ids)) for row in result if row["rank"] == 1
    )
    assert best == Counter((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert [(row.score, row.ids) for row in result if row.doc_id == 1] == [(0.0, [])]


def test_decodes_ids_from_other_encoders(spark, model, processor):
    text = "  Two  spaces,\na 🙂 and 漢字."
    rows = [
        processor.encode(text, add_bos=True, add_eos=True),
        [],
        None,
        [None],
        [10**6],
        [processor["<0xFF>"]],
    ]
    ids_df = spark.createDataFrame([(row,) for row in rows], "ids array<int>")
    decoded = [row[0] for row in ids_df.select(model.decode(col("ids"))).collect()]
    assert decoded == [text, "", "", "⁇ ", "⁇ ", "�"]


def test_empty_input(spark, model):
    assert not segment_documents(create_corpus_df(spark, []), model, 3).collect()
