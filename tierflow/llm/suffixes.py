"""Task-local steps of suffix-array deduplication: computing window anchors (minimizers) and radix-sorting windows."""

from dataclasses import dataclass

import numpy as np

from tierflow.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_start_mask,
    run_lengths,
    mix_hash64,
    singleton_run_mask,
)

DIGIT_BYTES = 8

# Anchors are computed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 2**15
# In periodic text, any number of windows can share an anchor. Such runs are split at roughly this length.
_MAX_WINDOW_RUN = 512


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows in a text that share an anchor, as [start, stop) ranges of window start offsets.

    `occurrences` counts the positions where the anchor was selected. A run can only contain duplicates if it exceeds 1.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def group_windows_by_anchor(
    texts: RaggedArray, window: int, seed_length: int
) -> WindowRuns:
    """Group all windows into runs by anchor: the minimum hash over a window's substrings of `seed_length` bytes.

    An anchor depends only on the window's bytes, so identical windows have the same anchor.
    """
    change_offsets, anchors = _anchor_changes(texts.values, window, seed_length)
    eligible_rows = np.flatnonzero(texts.lengths >= window)
    first_change = (
        np.searchsorted(change_offsets, texts.offsets[eligible_rows], "right") - 1
    )
    change_counts = (
        np.searchsorted(
            change_offsets, texts.offsets[eligible_rows + 1] - window, "right"
        )
        - first_change
    )
    row = np.repeat(eligible_rows, change_counts)
    change_index = concat_ranges(first_change, change_counts)
    row_offset = texts.offsets[row]
    start = np.maximum(change_offsets[change_index] - row_offset, 0)
    stop = (
        np.minimum(
            np.append(change_offsets, len(texts.values))[change_index + 1],
            texts.offsets[row + 1] - window + 1,
        )
        - row_offset
    )

    is_first = run_start_mask(row, anchors[change_index], start // _MAX_WINDOW_RUN)
    return WindowRuns(
        row[is_first],
        start[is_first],
        stop[np.roll(is_first, -1)],
        anchors[change_index][is_first],
        run_lengths(is_first),
    )


def unique_window_mask(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    is_candidate: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the candidate windows that are unique in their bucket. `starts` must be grouped by bucket.

    Uses a most-significant-digit (MSD) radix sort of the suffixes, limited to a depth of `window` bytes. Each pass
    sorts only the groups that the next digit splits. A suffix in a singleton group is unique, and the groups
    remaining after the last pass are exactly the repeated windows.
    """
    digits_at = _radix_digits(data)
    is_unique = np.zeros(len(starts), bool)
    indices = np.arange(len(starts))
    starts = starts.copy()
    is_group_start = run_start_mask(buckets)
    for depth in range(0, window, DIGIT_BYTES):
        digits = _truncate_digits(digits_at[starts + depth], window - depth)
        splits_group = run_start_mask(digits) & ~is_group_start
        if depth and not splits_group.any():
            continue
        group_ids = np.cumsum(is_group_start) - 1
        to_sort = np.flatnonzero(_any_in_group(splits_group, group_ids))
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        for column in (indices, starts, digits):
            column[to_sort] = column[order]

        is_group_start |= run_start_mask(digits)
        is_singleton = singleton_run_mask(is_group_start)
        is_unique[indices[is_singleton]] = True
        is_active = ~is_singleton & _any_in_group(
            is_candidate[indices], np.cumsum(is_group_start) - 1
        )
        indices = indices[is_active]
        starts = starts[is_active]
        is_group_start = is_group_start[is_active]
    return is_unique & is_candidate


def _any_in_group(mask: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return, for each element, whether `mask` is true for any element of its group."""
    group_mask = np.zeros(len(group_ids), bool)
    group_mask[group_ids[mask]] = True
    return group_mask[group_ids]


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Read DIGIT_BYTES bytes at each offset as a big-endian integer, zero-padding past the end."""
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def _truncate_digits(digits: np.ndarray, size: int) -> np.ndarray:
    """Truncate digits to their first `size` bytes."""
    return (
        digits if size >= DIGIT_BYTES else digits >> np.uint64(8 * (DIGIT_BYTES - size))
    )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes by combining the hashes of its halves."""
    hashes = mix_hash64(_truncate_digits(_radix_digits(data), size))
    covered = DIGIT_BYTES
    while (step := min(covered, size - covered)) > 0:
        hashes = mix_hash64(hashes[:-step] * np.uint64(3) + hashes[step:])
        covered = covered + step
    return hashes[: len(data) - size + 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_changes(
    data: np.ndarray, window: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the leftmost minimizer changes position, and the new anchor at each."""
    position_mask = np.uint64(2 ** (_BLOCK_SIZE + window).bit_length() - 1)
    block_results = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        hashes = _substring_hashes(
            data[block_start : block_start + _BLOCK_SIZE + window - 1], seed_length
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed_keys, window - seed_length + 1)
        change_offsets = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[change_offsets] & position_mask).view(np.int64)
        block_results.append(
            np.stack(
                [
                    block_start + change_offsets,
                    block_start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    change_offsets, positions, anchors = np.concatenate(block_results, axis=1)
    is_new_position = run_start_mask(positions)
    return change_offsets[is_new_position], anchors[is_new_position]
