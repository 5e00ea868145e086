"""Document-level text statistics for quality filtering in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tierflow.llm.arrays import (
    RaggedArray,
    to_byte_strings,
    isin_bytes,
    run_start_mask,
    run_lengths,
)
from tierflow.llm.tasks import apply_arrow_udf, struct_array
from tierflow.llm.words import count_lines, split_words

# ASCII character classes, each measured as a fraction of all characters in words.
CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@[\\]^_{|}~",
}
SHORT_WORD_CHARS = 3

STATISTICS = (
    "n_words",
    "words_per_line",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    *CHARACTER_CLASSES,
)


def text_statistics(text: Column) -> Column:
    """Compute STATISTICS as a struct of doubles. All fields are 0 if the text is null or has no words."""
    return apply_arrow_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _compute_statistics(column: pa.Array) -> pa.Array:
    strings = to_byte_strings(column)
    texts = RaggedArray.of_bytes(strings)
    words = split_words(texts)
    word_ids = words.ids
    word_lengths = words.code_points()
    n_words = words.ids.lengths
    n_chars = word_ids.reduce(np.add, word_lengths)
    n_lines, n_repeated_lines = np.reshape(
        [count_lines(text) for text in strings], (-1, 2)
    ).T

    # Prefix each key with its row index so that sorting groups identical words and preserves row boundaries.
    keys = word_ids.owners() * len(words.vocabulary) + word_ids.values
    is_new_word = run_start_mask(np.sort(keys))
    frequencies = np.zeros(len(keys), np.int64)
    frequencies[is_new_word] = run_lengths(is_new_word)
    predecessors = np.where(
        run_start_mask(word_ids.owners()), 0, np.roll(word_ids.values, 1) + 1
    )
    is_new_bigram = run_start_mask(
        np.sort(keys * (len(words.vocabulary) + 1) + predecessors)
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return _ratio(word_ids.reduce(np.add, mask), n_words)

    return struct_array(
        n_words=n_words.astype(float),
        words_per_line=_ratio(n_words, n_lines),
        mean_word_length=_ratio(n_chars, n_words),
        short_word_share=word_fraction(word_lengths <= SHORT_WORD_CHARS),
        distinct_word_share=word_fraction(is_new_word),
        top_word_share=_ratio(word_ids.reduce(np.maximum, frequencies), n_words),
        doubled_word_share=word_fraction(~run_start_mask(keys)),
        repeated_pair_share=word_fraction(~is_new_bigram),
        repeated_line_share=_ratio(n_repeated_lines, n_lines),
        **{
            name: _ratio(_count_bytes(texts, chars.encode()), n_chars)
            for name, chars in CHARACTER_CLASSES.items()
        },
    )


def _count_bytes(texts: RaggedArray, byte_values: bytes) -> np.ndarray:
    return np.diff(
        np.searchsorted(
            np.flatnonzero(isin_bytes(texts.values, byte_values)), texts.offsets
        )
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
