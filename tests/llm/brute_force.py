"""Brute-force reference implementations used to verify the deduplication operators."""

from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.corpora import Rows, lower_ascii, split_on_whitespace


def min_id(ids: list[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def remove_shared_lines(
    rows: Rows, min_chars: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Deduplicate shared lines and return (doc_id, n_lines, n_dropped, remaining text) for each row."""

    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    ranked = [
        (doc_id, float("-inf") if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ids_by_line = defaultdict(set)
    for _, rank, lines in ranked:
        for line in lines:
            ids_by_line[normalize(line)].add(rank)
    keep_ids = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    result = []
    for doc_id, rank, lines in ranked:
        retained_lines = [
            line for line in lines if keep_ids.get(normalize(line), rank) == rank
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def find_near_duplicate_groups(
    rows: Rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compare all pairs by Jaccard similarity and return (doc_id, n_shingles, component_id) for each row."""
    word_lists = [split_on_whitespace(lower_ascii(text or "")) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            left
            and groups[i] != groups[j]
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    component_ids = {
        group: min_id(
            [row[0] for row, row_group in zip(rows, groups) if row_group == group]
        )
        for group in set(groups)
    }
    return [
        (doc_id, len(shingles), component_ids[group])
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


def remove_repeated_substrings(rows: Rows, window: int) -> list[tuple]:
    """Remove repeated byte windows and return (doc_id, n_bytes, removed spans, retained segments) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = [False] * len(text)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        runs = [
            (is_removed, list(offsets))
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
        ]
        removed_spans = tuple(
            (offsets[0], offsets[-1] + 1) for is_removed, offsets in runs if is_removed
        )
        retained_segments = tuple(
            text[offsets[0] : offsets[-1] + 1]
            for is_removed, offsets in runs
            if not is_removed
        )
        result.append((doc_id, len(text), removed_spans, retained_segments))
    return result
