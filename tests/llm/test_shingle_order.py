"""Tests for counting shingles that occur in only one document, under each bucket routing strategy."""

from collections import Counter

import pytest

from tests.llm.corpora import create_corpus_df, replace_random_words, random_text
from tests.support import table_to_tuples
from tierflow.llm import corpus
from tierflow.llm.shingle_order import (
    BucketRouting,
    Similarity,
    count_exclusive_shingles,
)


@pytest.mark.parametrize(
    "routing",
    [None, BucketRouting(50, 3), BucketRouting(50, 3, 7), BucketRouting(12, 12, 4)],
    ids=str,
)
def test_counts_are_exact_for_every_routing(spark, scattered, routing):
    rows = [
        (
            i,
            f"{replace_random_words(random_text(i % 20, 40), i, 1)} {random_text(99, 10)}",
        )
        for i in range(60)
    ]
    shingles_by_doc = {
        i: set(zip(text.split(), text.split()[1:], text.split()[2:]))
        for i, text in rows
    }
    frequencies = Counter(
        shingle for shingles in shingles_by_doc.values() for shingle in shingles
    )
    expected = {
        i: sum(frequencies[shingle] == 1 for shingle in shingles)
        for i, shingles in shingles_by_doc.items()
    }

    docs = corpus.with_row_key(create_corpus_df(spark, [*rows, (100, None), (101, "")]))
    counts_df = count_exclusive_shingles(docs, Similarity(shingle_words=3), routing)
    assert dict(table_to_tuples(counts_df.toArrow())) == expected | {
        100: None,
        101: None,
    }


@pytest.mark.parametrize("n_bytes", [0, 10**6, 10**9, 10**11, 10**12, 10**14])
def test_buckets_tasks_and_fanout_stay_bounded(n_bytes):
    routing = BucketRouting.for_text(n_bytes)
    assert n_bytes / routing.buckets <= 16 * 2**20
    assert routing.tasks <= 2**17 and routing.buckets % routing.tasks == 0
    assert max(routing.lane_width, routing.buckets / routing.lane_width) <= 2**13
