"""Test that exact deduplication matches grouping by normalised text."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import substring

from tests.llm.brute_force import min_id
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_values,
)
from tests.support import row_multiset, table_to_tuples
from tierflow.llm import exact_dedup
from tierflow.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates


def expected_groups(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    return Counter(
        (doc_id, min_id(ids), len(ids), doc_id == min_id(ids), sha256(content).digest())
        for content, ids in groups.items()
        for doc_id in ids
    )


def test_groups_edge_case_rows_and_whitespace_variants(spark):
    variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \n b",
        "a\r\n\x0b\x0cb",
        " a b",
        "\na b",
        "a b ",
        "a b",
        "A b",
        "ab",
    ]
    rows = edge_case_rows() + list(enumerate(variants, 100))
    assert row_multiset(
        find_duplicate_groups(create_corpus_df(spark, rows))
    ) == expected_groups(rows)


def test_groups_duplicates_across_partitions_and_batches(
    spark, scattered, no_broadcasts
):
    rows = [
        (
            900 - i,
            (
                "the same  text"
                if i % 2
                else f"the same text, but {random_text(i // 6, 5)}"
            ),
        )
        for i in range(600)
    ]
    assert row_multiset(
        find_duplicate_groups(create_corpus_df(spark, rows))
    ) == expected_groups(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, scattered, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: substring(content, 1, 1)
    )
    rows = [(i, f"a long common beginning {i % 5}") for i in range(120)]
    actual = row_multiset(
        find_duplicate_groups(create_corpus_df(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert actual == Counter((i, i % 5, 24) for i in range(120))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (3, "x  y"),
        (2, "x y"),
        (2, "x y"),
        (2, "z"),
        (None, "z"),
        (None, "w"),
        (5, None),
        (6, ""),
    ]
    actual = table_to_tuples(
        drop_exact_duplicates(create_corpus_df(spark, rows)).toArrow()
    )
    assert Counter(actual) == Counter(
        with_clashing_values([(2, "x y"), (2, "z"), (None, "w"), (5, None)])
    )


def test_empty_input(spark):
    assert find_duplicate_groups(create_corpus_df(spark, [])).count() == 0
