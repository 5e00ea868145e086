"""Quality rules for repetition within a document, based on a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array, so the longest common prefix (LCP) values give the
longest repeated sequence starting at each word. Those not contained in an earlier one are the maximal repeats.
The rules limit the fraction of the text covered by their union, and the length of the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tierflow.llm import corpus
from tierflow.llm.arrays import (
    RaggedArray,
    to_byte_strings,
    isin_bytes,
    run_start_mask,
    singleton_run_mask,
)
from tierflow.llm.tasks import apply_arrow_udf, struct_array
from tierflow.llm.words import count_lines, split_words

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_chars long, longest_repeat long, repeated_spans array<struct<start: long, stop: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter.

    The base rules require at least `min_words` words, with at most `max_short_repeat_percent` of them in repeated
    trigrams. In addition, repeats of `min_repeat_words` or more may cover at most `max_covered_fraction` of the
    characters in words, and none may exceed `max_repeat_words`. Occurrences may overlap, and the first counts too.
    """

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200

    def measure(self, text: Column) -> Column:
        """Compute a struct of repetition metrics; see `evaluate_repetition` for the fields."""
        return apply_arrow_udf(
            partial(_compute_metrics, min_repeat_words=self.min_repeat_words),
            _METRICS_SCHEMA,
            text,
        )

    def fails_base(self, metrics: Column) -> Column:
        """Return whether a document is too short or exceeds the limit on short repeats."""
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_short_repeat_percent * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | is_repetitive

    def keeps(self, metrics: Column) -> Column:
        """Return whether a document passes all rules."""
        return (
            ~self.fails_base(metrics)
            & (_covered_fraction(metrics) <= self.max_covered_fraction)
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return doc_id, the metrics below, `base_failed` and `kept` for each row.

    n_words and word_chars count whitespace-delimited words and their code points, n_symbols counts SYMBOLS, and
    n_dup_lines counts lines that contain a word and duplicate an earlier line. n_repeat_words counts words in short
    repeats. repeated_spans is the union of the long repeats, as word index ranges; covered_chars counts its characters,
    and covered_fraction is that count divided by word_chars. longest_repeat is measured in words.

    Each row is evaluated on its full text alone, so ids may be null or duplicated. Null or empty text has all metrics 0
    and fails as too short. Thresholds are inclusive. Other columns are ignored, and empty input yields empty output.
    """
    metrics = col("measures")
    return docs.select(
        corpus.doc_id(), rules.measure(corpus.text()).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        _covered_fraction(metrics).alias("covered_fraction"),
        rules.fails_base(metrics).alias("base_failed"),
        rules.keeps(metrics).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that pass `evaluate_repetition`, preserving all columns."""
    return docs.filter(rules.keeps(rules.measure(corpus.text())))


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last token must be unique."""
    size = len(tokens)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(slots):
        sort_indices = np.argsort(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        run_starts = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(slots * run_starts)
        is_tied = ~singleton_run_mask(run_starts)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def repeat_lengths(tokens: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated sequence starting at each position. The last token must be unique."""
    order = suffix_array(tokens)
    positions = np.arange(len(tokens))
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    matches = (tokens == tokens[predecessor]) & (positions != order[0])

    # A match that continues the one at the previous position has the same end, so it needs no comparison.
    is_continuation = np.append(False, matches[:-1] & (np.diff(predecessor) == 1))
    match_starts = np.flatnonzero(matches & ~is_continuation)
    match_ends = positions.copy()
    match_ends[match_starts] += _common_prefix_lengths(
        tokens, match_starts, predecessor[match_starts]
    )
    predecessor_lcp = np.maximum.accumulate(match_ends) - positions

    successor_lcp = np.empty_like(predecessor_lcp)
    successor_lcp[predecessor] = predecessor_lcp
    return np.maximum(predecessor_lcp, successor_lcp)


def _common_prefix_lengths(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes by comparing windows of doubling width."""
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left_tokens, right_tokens = (
            tokens.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_tokens == right_tokens, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active, width = active[n_matched == width], 2 * width
    return lengths


def _repeat_coverage_mask(lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the positions covered by any repeat of at least `min_words` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate((positions + lengths) * (lengths >= min_words))
        > positions
    )


def _covered_spans(tokens: RaggedArray, covered: np.ndarray) -> pa.Array:
    """Return the covered spans of each row. Spans never cross rows because end sentinels are never covered."""
    starts, stops = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    offsets = np.searchsorted(starts, tokens.offsets)
    row_starts = np.repeat(tokens.offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets, struct_array(start=starts - row_starts, stop=stops - row_starts)
    )


def _compute_metrics(column: pa.Array, min_repeat_words: int) -> pa.Array:
    strings = to_byte_strings(column)
    texts = RaggedArray.of_bytes(strings)
    words = split_words(texts)

    # Build one suffix array per batch: each text gets a disjoint token id range, with local id 0 as its end sentinel.
    ends = words.ids.offsets[1:]
    tokens = RaggedArray.of_lengths(
        np.insert(words.ids.values + 1, ends, 0), words.ids.lengths + 1
    )
    lengths = repeat_lengths(
        tokens.owners() * (len(words.vocabulary) + 1) + tokens.values
    )
    char_counts = np.insert(words.code_points(), ends, 0)
    covered = _repeat_coverage_mask(lengths, min_repeat_words)
    return struct_array(
        n_words=words.ids.lengths,
        word_chars=tokens.reduce(np.add, char_counts),
        n_symbols=texts.reduce(np.add, isin_bytes(texts.values, SYMBOLS)),
        n_dup_lines=[count_lines(text)[1] for text in strings],
        n_repeat_words=tokens.reduce(
            np.add, _repeat_coverage_mask(lengths, SHORT_REPEAT_WORDS)
        ),
        covered_chars=tokens.reduce(np.add, char_counts * covered),
        longest_repeat=tokens.reduce(np.maximum, lengths),
        repeated_spans=_covered_spans(tokens, covered),
    )


def _covered_fraction(metrics: Column) -> Column:
    return metrics["covered_chars"] / greatest(metrics["word_chars"], lit(1))
