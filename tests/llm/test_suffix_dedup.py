"""Tests that suffix-array deduplication removes the same bytes as brute-force window counting."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_values,
)
from tests.support import table_to_tuples
from tierflow.llm.arrays import RaggedArray
from tierflow.llm.suffix_dedup import cut_repeats, drop_repeated_passages
from tierflow.llm.suffixes import group_windows_by_anchor, unique_window_mask


def cut(spark, rows, **options) -> Counter:
    result = (
        cut_repeats(create_corpus_df(spark, rows), **options).drop("document").toArrow()
    )
    return Counter(
        (
            doc_id,
            n_bytes,
            tuple(tuple(span.values()) for span in spans),
            tuple(retained),
        )
        for doc_id, n_bytes, spans, retained in table_to_tuples(result)
    )


def test_edge_case_rows_and_passages_at_window_size_boundary(spark):
    rows = edge_case_rows()
    for size in (199, 200, 201):
        passage = random_text(size, 80).encode("ascii", "ignore").decode()[:size]
        rows += [
            (size, f"{random_text(5, 9)}<{passage}>"),
            (size + 10, f"[{passage}]{random_text(size + 500, 60)}"),
        ]
    full_text = random_text(6, 56)
    rows += [
        (20, full_text[:150]),
        (21, full_text[150:]),
        (22, full_text),
        (23, f"{random_text(7, 50)} and {random_text(7, 50)}"),
    ]
    assert cut(spark, rows) == Counter(remove_repeated_substrings(rows, 200))


@pytest.mark.parametrize("window", [1, 13])
def test_random_texts_with_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (i, "".join(rng.choices("aé", k=rng.randint(0, 70))) + chr(40 + i))
        for i in range(40)
    ]
    assert cut(spark, rows, window=window) == Counter(
        remove_repeated_substrings(rows, window)
    )


def test_splits_oversized_buckets_without_broadcasts(spark, scattered, no_broadcasts):
    passage = random_text(0, 20)
    rows = [
        (
            i,
            f"{random_text(i, 9)}{passage[: (30, 48, 90)[i % 3]]}{random_text(-i - 99, 9)}",
        )
        for i in range(1, 90)
    ]
    assert cut(spark, rows, window=50, max_bucket=2) == Counter(
        remove_repeated_substrings(rows, 50)
    )


def test_dedup_preserves_character_boundaries_and_all_columns(spark):
    rows = [
        (1, "aé0123456789éb"),
        (2, "cũ0123456789èd"),
        (3, "x🙂 stays whole"),
        (4, None),
    ]
    result = table_to_tuples(
        drop_repeated_passages(create_corpus_df(spark, rows), window=10).toArrow()
    )
    assert Counter(result) == Counter(
        with_clashing_values([(1, "ab"), (2, "cd"), *rows[2:]])
    )


def test_empty_input(spark):
    assert not cut(spark, [])


@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 20),
    st.integers(0, 12),
)
def test_each_window_has_one_anchor_shared_by_equal_windows(
    strings, seed_length, extra_length
):
    window = seed_length + extra_length
    anchors = defaultdict(list)
    groups = group_windows_by_anchor(
        RaggedArray.of_bytes([text.encode() for text in strings]), window, seed_length
    )
    for row, start, stop, anchor, occurrences in zip(*vars(groups).values()):
        windows = [strings[row][i : i + window] for i in range(start, stop)]
        assert occurrences > 1 or len(set(windows)) == len(windows)
        for text in windows:
            anchors[text].append(anchor)
    expected = Counter(
        text[i : i + window] for text in strings for i in range(len(text) - window + 1)
    )
    assert {
        text: len(window_anchors) for text, window_anchors in anchors.items()
    } == expected
    assert all(len(set(window_anchors)) == 1 for window_anchors in anchors.values())


@given(st.text("ab", min_size=10, max_size=40), st.integers(1, 20))
def test_radix_sort_finds_unique_windows(part, window):
    text = f"{part}c{part[3:]}".encode()
    starts = np.arange(len(text) - window + 1)
    window_counts = Counter(text[i : i + window] for i in starts)
    is_unique = unique_window_mask(
        np.frombuffer(text, np.uint8), starts, starts * 0, starts % 4 > 0, window
    )
    assert is_unique.tolist() == [
        window_counts[text[i : i + window]] == 1 and i % 4 > 0 for i in starts
    ]
