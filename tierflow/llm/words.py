"""Word tokenization and shingling for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tierflow.llm.arrays import (
    RaggedArray,
    to_byte_strings,
    isin_bytes,
    concat_ranges,
    run_start_mask,
    mix_hash64,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as rows of `ids` into a `vocabulary`, with each word's byte range in the batch."""

    ids: RaggedArray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray

    def code_points(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return RaggedArray.of_texts(self.vocabulary).code_points()[self.ids.values]


def split_words(texts: RaggedArray, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Tokenize UTF-8 texts into maximal runs of bytes other than the ASCII `separators`."""
    is_separator = isin_bytes(texts.values, separators)
    in_word = ~is_separator
    gap_before = np.append(True, is_separator)
    gap_after = np.append(is_separator, True)
    gap_before[texts.offsets] = gap_after[texts.offsets] = True
    starts = np.flatnonzero(in_word & gap_before[:-1])
    stops = np.flatnonzero(in_word & gap_after[1:]) + 1
    ids, vocabulary = RaggedArray.of_lengths(
        texts.values[in_word], stops - starts
    ).distinct()
    return TokenizedTexts(
        RaggedArray(ids, np.searchsorted(starts, texts.offsets)),
        vocabulary,
        starts,
        stops,
    )


def shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles, after ASCII lowercasing.

    A text with fewer than `size` words yields one shingle of all its words. A text without words yields none.
    """
    words = split_words(
        RaggedArray.of_bytes([text.lower() for text in to_byte_strings(texts)])
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(words.vocabulary)), np.uint64
    )

    # Right-pad each text with zeros so that short texts still form a full shingle.
    padded = np.insert(
        word_hashes[words.ids.values], np.repeat(words.ids.offsets[1:], size), 0
    )
    hashes = padded
    for step in range(1, size):
        hashes = mix_hash64(hashes[:-1]) + padded[step:]

    n_words = words.ids.lengths
    counts = np.maximum(n_words - size + 1, n_words > 0)
    starts = words.ids.offsets[:-1] + size * np.arange(len(n_words))
    shingles = RaggedArray.of_lengths(
        mix_hash64(hashes[concat_ranges(starts, counts)]).view(np.int64), counts
    )
    for row in shingles:
        row.sort()
    is_first = run_start_mask(shingles.values, shingles.owners())
    return RaggedArray.of_lengths(
        shingles.values[is_first], shingles.reduce(np.add, is_first)
    )


def count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
