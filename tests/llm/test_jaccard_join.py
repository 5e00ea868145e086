"""Test that the Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_values,
)
from tests.support import row_multiset, table_to_tuples
from tierflow.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)
from tierflow.llm.prefix_join import PrefixJoin, shares_at_least


def test_groups_edge_case_rows_clusters_and_transitive_chains(spark):
    rows = edge_case_rows()
    rows += [
        (100 + i, replace_random_words(random_text(50 + i % 3, 120), i, i % 5))
        for i in range(60)
    ]
    chain_words = random_text(9, 400).split()
    rows += [(300 - i, " ".join(chain_words[6 * i : 6 * i + 100])) for i in range(30)]
    # An overlap of 17/20 shingles is exactly at the threshold; 16/19 is just below it.
    rows += [
        (400, random_text(7, 23)),
        (401, random_text(7, 20)),
        (402, random_text(8, 22)),
        (403, random_text(8, 19)),
    ]
    actual = row_multiset(
        similar_groups(create_corpus_df(spark, rows), Similarity(4, 85))
    )
    assert actual == Counter(brute_force.find_near_duplicate_groups(rows, 4, 85))
    assert (401, 17, 400) in actual and (403, 16, 403) in actual


def test_frequent_shingles_with_small_tiles_and_no_broadcasts(
    spark, scattered, no_broadcasts
):
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnopqr", k=rng.randint(1, 12))))
        for i in range(160)
    ]
    actual = similar_groups(
        create_corpus_df(spark, rows), Similarity(1, 65), tile_size=6
    )
    assert row_multiset(actual) == Counter(
        brute_force.find_near_duplicate_groups(rows, 1, 65)
    )


def test_large_cluster_verifies_few_pairs_without_repeats(spark, monkeypatch):
    verified_pairs = []
    original_verify = PrefixJoin.verify

    def verify_spy(join, pairs):
        verified_pairs.extend(table_to_tuples(pairs.select("a", "b").toArrow()))
        return original_verify(join, pairs)

    monkeypatch.setattr(PrefixJoin, "verify", verify_spy)
    rows = [(i, replace_random_words(random_text(0, 150), i, 1)) for i in range(700)]
    assert row_multiset(
        similar_groups(create_corpus_df(spark, rows)), "component_id"
    ) == {(0,): 700}
    assert len(set(verified_pairs)) == len(verified_pairs) < 4 * len(rows)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9))))
        for i in range(120)
    ]
    min_id_by_set = {frozenset(text.split()): doc_id for doc_id, text in reversed(rows)}
    expected_pairs = [
        (a, b)
        for a, b in combinations(min_id_by_set, 2)
        if 10 * len(a & b) >= 7 * len(a | b)
    ]

    pairs, members = find_similar_pairs(
        create_corpus_df(spark, rows), Similarity(1, 70), tile_size=9
    )
    assert row_multiset(pairs) == Counter(
        tuple(sorted(map(min_id_by_set.get, pair))) for pair in expected_pairs
    )
    assert row_multiset(members) == Counter(
        (doc_id, min_id_by_set[frozenset(text.split())]) for doc_id, text in rows
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    expected = [
        (2, replace_random_words(text_a, 0, 1)),
        (4, text_b),
        (4, random_text(3, 9)),
        (7, ""),
        (8, ""),
        (9, None),
        (None, "alone"),
    ]
    rows = [*expected, (3, text_a), (None, text_a), (4, text_b)]
    assert Counter(
        table_to_tuples(drop_near_duplicates(create_corpus_df(spark, rows)).toArrow())
    ) == Counter(with_clashing_values(expected))


def test_empty_input(spark):
    assert similar_groups(create_corpus_df(spark, [])).count() == 0


@given(
    st.sets(st.integers(0, 90), min_size=1),
    st.sets(st.integers(0, 90), min_size=1),
    st.integers(-1, 1),
)
def test_suffix_filter_matches_exact_overlap(left, right, margin):
    sorted_arrays = np.array(sorted(left)), np.array(sorted(right))
    assert shares_at_least(*sorted_arrays, len(left & right) + margin) == (margin <= 0)


@pytest.mark.parametrize("arguments", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_parameters(arguments):
    with pytest.raises(ValueError):
        Similarity(*arguments)
