"""Test repetition metrics against brute-force n-gram counts, and the filter rules that use those metrics."""

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_values,
    split_on_whitespace,
)
from tests.support import row_multiset, table_to_tuples
from tierflow.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
    repeat_lengths,
    suffix_array,
)


def repeated_ngram_positions(words: list, n: int) -> set[int]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    ngram_counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(n)
    }


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number:04d}" for number in range(start, stop))


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_and_repeat_lengths(token_ids):
    tokens = [*token_ids, 0]
    positions = range(len(tokens))
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        positions, key=lambda i: tokens[i:]
    )

    def common_prefix_length(i: int, j: int) -> int:
        return next(
            offset for offset in positions if tokens[i + offset] != tokens[j + offset]
        )

    expected = [
        max((common_prefix_length(i, j) for j in positions if j != i), default=0)
        for i in positions
    ]
    assert repeat_lengths(np.array(tokens)).tolist() == expected


def test_metrics_for_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (50, "a a a a"),
        (51, "x <b> #1\n \nx <b> #1\n \nx <b> #1 \nx <b> #1"),
        (52, "a b c"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        words, lines = split_on_whitespace(text), [
            line for line in (text or "").split("\n") if split_on_whitespace(line)
        ]
        n_repeated_words = len(repeated_ngram_positions(words, 3))
        metrics = (
            len(words),
            sum(map(len, words)),
            sum(character in "#*$%&|<>" for character in text or ""),
            len(lines) - len(set(lines)),
            n_repeated_words,
            sum(len(words[i]) for i in repeated_ngram_positions(words, 10)),
        )
        expected[
            doc_id, *metrics, len(words) < 50 or 2 * n_repeated_words > len(words)
        ] += 1
    metrics_df = evaluate_repetition(create_corpus_df(spark, rows))
    assert row_multiset(metrics_df, *metrics_df.columns[:7], "base_failed") == expected


def test_rules_pass_at_threshold_and_fail_one_word_beyond(spark):
    rows = [
        (1, numbered_words(0, 50)),
        (2, numbered_words(0, 49)),
        (3, f"{numbered_words(0, 85)} {numbered_words(0, 15)}"),
        (4, f"{numbered_words(0, 84)} {numbered_words(0, 16)}"),
        (5, f"{numbered_words(0, 900)} {numbered_words(10, 50)}"),
        (6, f"{numbered_words(0, 900)} {numbered_words(10, 51)}"),
    ]
    metrics_df = evaluate_repetition(
        create_corpus_df(spark, rows),
        RepetitionRules(max_covered_fraction=0.3, max_repeat_words=40),
    )
    rows_by_id = {row.doc_id: row for row in metrics_df.collect()}
    assert [doc_id for doc_id in sorted(rows_by_id) if rows_by_id[doc_id].kept] == [
        1,
        3,
        5,
    ]
    assert [doc_id for doc_id in rows_by_id if rows_by_id[doc_id].base_failed] == [2]
    assert (rows_by_id[5].longest_repeat, rows_by_id[5].repeated_spans) == (
        40,
        [(10, 50), (900, 940)],
    )


def test_drop_repetitive_keeps_valid_rows_unchanged(spark):
    valid_rows = [
        (1, random_text(1, 80)),
        (1, random_text(1, 80)),
        (None, random_text(2, 80)),
    ]
    filtered_df = drop_repetitive(
        create_corpus_df(spark, [*valid_rows, (2, None), (3, "spam and eggs " * 40)])
    )
    assert Counter(table_to_tuples(filtered_df.toArrow())) == Counter(
        with_clashing_values(valid_rows)
    )


def test_empty_input(spark):
    assert not evaluate_repetition(create_corpus_df(spark, [])).collect()
