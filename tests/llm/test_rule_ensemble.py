"""Tests for text statistics against hand-computed values, and for the rule ensemble on held-out texts."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    create_corpus_df,
    create_labels_df,
    edge_case_rows,
    random_text,
)
from tests.support import values
from tierflow.llm.rule_ensemble import (
    Condition,
    EnsembleSettings,
    RuleEnsemble,
    fit_rule_ensemble,
)
from tierflow.llm.text_statistics import STATISTICS, text_statistics


def sample_text(seed: int) -> str:
    """Return prose for odd seeds and synthetic low-quality text (corrupted prose) for even seeds."""
    words = random_text(seed, 40 + seed % 90).split()
    if seed % 2:
        return " ".join(words)
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:4] * 20)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    docs = create_corpus_df(
        spark, [(i, sample_text(i)) for i in range(300)] + [(300, None)]
    )
    return fit_rule_ensemble(
        docs,
        create_labels_df(spark, [(i, i % 2) for i in range(301)]),
        EnsembleSettings(trees=10),
    )


def test_statistics_match_hand_computed_values(spark):
    docs = create_corpus_df(
        spark, [(1, "Go go go, 42!\né #\né #"), (2, None), (3, " \n")]
    )
    text_stats, *blank_stats = (
        row[0].asDict()
        for row in docs.orderBy("doc_id").select(text_statistics(col("text"))).collect()
    )
    assert text_stats == pytest.approx(
        {
            "n_words": 8,
            "words_per_line": 8 / 3,
            "mean_word_length": 14 / 8,
            "short_word_share": 1,
            "distinct_word_share": 6 / 8,
            "top_word_share": 2 / 8,
            "doubled_word_share": 0,
            "repeated_pair_share": 1 / 8,
            "repeated_line_share": 1 / 3,
            "capital_share": 1 / 14,
            "digit_share": 2 / 14,
            "punctuation_share": 1 / 14,
            "exclamation_share": 1 / 14,
            "symbol_share": 2 / 14,
        }
    )
    assert blank_stats == [dict.fromkeys(STATISTICS, 0)] * 2


def test_classifies_held_out_texts_with_few_short_rules(spark, model):
    scored = model.score(
        create_corpus_df(spark, [(i, sample_text(i)) for i in range(1000, 1200)])
    ).collect()
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in scored) >= 196
    assert 0 < len(model.weights) <= 30 and all(
        1 <= len(rule) <= 3 for rule in model.weights
    )


def test_compiled_expression_sums_weights_of_matching_rules(spark):
    is_long = Condition("n_words", True, 2)
    no_exclamations = Condition("exclamation_share", False, 0)
    model = RuleEnsemble(-1.0, {(is_long,): 0.5, (is_long, no_exclamations): 2.0})
    scores = values(
        model.score(create_corpus_df(spark, [(1, "a b"), (2, "a b c!"), (3, "a b c")])),
        "score",
    )
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in (-1, -0.5, 1.5)]
    )
    assert str(model).splitlines()[:2] == [
        "-1.000 always",
        "+2.000 if n_words > 2 and exclamation_share <= 0",
    ]


def test_scores_every_edge_case_row(spark, model):
    scored = model.score(create_corpus_df(spark, edge_case_rows())).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(0 < row.score < 1 for row in scored)


def test_single_class_labels_give_constant_score(spark):
    docs = create_corpus_df(spark, edge_case_rows())
    model = fit_rule_ensemble(
        docs, create_labels_df(spark, [(1, 1), (4, 1), (9, None), (None, 0)])
    )
    assert values(model.score(docs), "score") == pytest.approx(
        [3 / 4] * len(edge_case_rows())
    )


def test_empty_input(spark):
    docs = create_corpus_df(spark, [])
    assert (
        not fit_rule_ensemble(docs, create_labels_df(spark, [])).score(docs).collect()
    )
