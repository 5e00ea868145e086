"""Integration tests for the built-in queries and the corpus pipeline on generated tables."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, replace_random_words, random_text
from tests.support import assert_same_table, row_multiset, table_to_tuples
from tierflow.llm import queries, sql


def table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return table_to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.vocabulary_path(queries.PACKING_TOKENIZER))


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.exact_copy_groups, sql.EXACT_COPY_GROUPS, id="copies"),
        pytest.param(queries.shared_line_removal, sql.SHARED_LINE_REMOVAL, id="lines"),
        pytest.param(
            queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS, id="near copies"
        ),
    ],
)
def test_query_matches_reference_sql(spark, generated_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{generated_dir}/documents.parquet").create_view("documents")
        assert_same_table(
            query(spark, generated_dir), conn.sql(statement).to_arrow_table()
        )


def test_repeated_passage_removal_matches_brute_force(spark, generated_dir):
    rows = brute_force.remove_repeated_substrings(
        table(generated_dir, "documents", "doc_id", "text"), 200
    )
    assert row_multiset(
        queries.repeated_passage_removal(spark, generated_dir)
    ) == Counter(
        (
            doc_id,
            n_bytes,
            sum(stop - start for start, stop in spans),
            len(spans),
            sha256(b"".join(retained_segments)).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_segments in rows
    )


def test_packed_piece_checksums_match_token_ids(spark, generated_dir, tokenizer):
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in table(generated_dir, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, generated_dir).collect()
    assert all(
        row.ids_crc32
        == crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids_by_doc.values()))


def test_page_texts_match_article_content(spark, generated_dir):
    expected = Counter()
    for page_id, url, page in table(generated_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert row_multiset(queries.page_texts(spark, generated_dir)) == expected


def test_all_segmentations_round_trip(spark, generated_dir):
    assert row_multiset(
        queries.best_segmentations(spark, generated_dir), "round_trip"
    ).keys() == {(True,)}


def test_quality_rules_keep_high_quality_documents(spark, generated_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in table(generated_dir, "labels", "doc_id", "quality")
        if quality
    }
    results = queries.repetition_verdicts(spark, generated_dir).collect()
    assert (
        np.mean(
            [
                row.kept
                for row in results
                if row.doc_id in high_quality_ids and not row.base_failed
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_accuracy_on_held_out_labels(spark, generated_dir, query, label, accuracy):
    labels = dict(table(generated_dir, "labels", "doc_id", label))
    predictions = query(spark, generated_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= accuracy


def run_pipeline(spark, data_dir, rows) -> list:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    docs = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CLASHING_COLUMNS:
        docs = docs.append_column(name, pa.nulls(len(rows), pa.string()))
    pq.write_table(docs, data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect()


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    shared_line = "This line is in three documents."
    passage = random_text(99, 60)
    rows = [
        (1, random_text(1, 90)),
        (2, "buy it now " * 60),
        (3, None),
        (None, random_text(3, 90)),
    ]
    rows += [(i, f"{random_text(i, 90)}\n{shared_line}") for i in (10, 11, 12)]
    rows += [
        (20, random_text(20, 200)),
        (20, random_text(20, 200)),
        (21, replace_random_words(random_text(20, 200), 0, 2)),
    ]
    rows += [
        (30, f"{random_text(30, 90)}({passage})"),
        (31, f"{random_text(31, 90)}[{passage}]"),
    ]
    ids_by_doc = {}
    for piece in run_pipeline(spark, tmp_path, rows):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    } == {
        1: random_text(1, 90),
        None: random_text(3, 90),
        10: random_text(10, 90),
        11: random_text(11, 90),
        12: f"{random_text(12, 90)}\n{shared_line}",
        20: random_text(20, 200),
        30: f"{random_text(30, 90)}()",
        31: f"{random_text(31, 90)}[]",
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert not run_pipeline(spark, tmp_path, [])
