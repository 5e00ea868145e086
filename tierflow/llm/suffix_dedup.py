"""Exact substring deduplication: remove repeated passages from a corpus with a depth-limited radix sort of suffixes.

A window is the first `window` bytes of a suffix. Shuffling every window would move hundreds of times the corpus size,
so the sort's most significant digit is the window's anchor (its minimizer, see `suffixes`). Identical windows share
an anchor, as do long runs of consecutive windows, and each run is shuffled as a single record:

1. Count anchors without shuffling any text. If an anchor occurs only once, all windows in its run are unique.
2. Shuffle the remaining runs with their bytes, combining duplicate runs before the shuffle.
3. Radix-sort each bucket by its bytes within a task. Oversized buckets are first split on additional digits:
   anchors of progressively longer substrings, up to the whole window.

Only unique windows are joined back, each to a single document. This avoids skew: a passage shared by a third of
the corpus never becomes a join key.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    decode,
    encode,
    explode,
    flatten,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from tierflow.llm import corpus
from tierflow.llm.arrays import (
    RaggedArray,
    to_byte_strings,
    concat_ranges,
    run_start_mask,
)
from tierflow.llm.corpus import ROW_KEY
from tierflow.llm.suffixes import group_windows_by_anchor, unique_window_mask
from tierflow.llm.tasks import (
    Batches,
    Columns,
    apply_arrow_udf,
    map_batches,
    struct_array,
    rebatch_by_key,
)
from tierflow.operators.joins import broadcast_if_small
from tierflow.sources.workspace import ScratchFolder, materialize_as_table, measure

WINDOW_BYTES = 200
MAX_BUCKET_WINDOW_RUNS = 1000

# Seed (substring) lengths for the initial anchor and each subsequent one, as fractions of the window size.
_SEED_LENGTH_RATIOS = (0.25, 0.8, 0.96, 1.0)
_POSITION_SCHEMA = "row_id long, text_hash long, start long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})


def cut_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket: int = MAX_BUCKET_WINDOW_RUNS,
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that occurs more than once in the corpus.

    Returns per row: `doc_id`, `n_bytes`, the maximal removed `spans` (start, stop), the byte strings `kept` between
    them, and the `document`. All occurrences are removed, including overlapping ones and those within one document.
    Matches are found in the original input and never cross document boundaries. `max_bucket` bounds task memory and
    does not affect the result.

    Null texts, empty texts and texts shorter than the window are unchanged; long texts are processed in full. Ids do
    not affect matching and may be null, and duplicate rows count as repeats. Other columns are preserved in
    `document`. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must hold at least one byte")
    keyed_docs = corpus.with_row_key(docs)
    unique_windows = _find_unique_windows(
        keyed_docs.select(*ROW_KEY, "text"), window, max_bucket
    )
    dedup_result = apply_arrow_udf(
        partial(_remove_duplicate_spans, window=window),
        "spans array<struct<start: long, stop: long>>, kept array<binary>",
        col("text"),
        col("unique"),
    )
    return corpus.join_row_results(keyed_docs, unique_windows).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        dedup_result["spans"].alias("spans"),
        dedup_result["kept"].alias("kept"),
        "document",
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Apply `cut_repeats` to the texts, preserving all rows and columns. Partial UTF-8 characters are dropped."""
    partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
    valid_segments = transform(
        "kept",
        lambda segment: regexp_replace(
            decode(segment, "ISO-8859-1"), partial_char_pattern, ""
        ),
    )
    text = encode(concat_ws("", valid_segments), "ISO-8859-1").cast("string")
    return corpus.restore_docs_with_text(
        cut_repeats(docs, window),
        when(size("spans") > 0, text).otherwise(col("document.text")),
    )


def _find_unique_windows(texts: DataFrame, window: int, max_bucket: int) -> DataFrame:
    """Return the `unique` windows per ROW_KEY as range boundaries. Once sorted, these alternate start and stop."""
    seed_length, *longer_seed_lengths = sorted(
        {max(1, round(ratio * window)) for ratio in _SEED_LENGTH_RATIOS}
    )
    with ScratchFolder(texts.sparkSession) as scratch:
        unique_by_anchor = scratch.table(
            _group_by_document(_unique_anchor_runs(texts, window, seed_length))
        )
        candidates = corpus.join_row_results(texts, unique_by_anchor)
        runs = scratch.table(
            _dedup_window_runs(candidates, window, seed_length, whole_texts=True)
        )

        small_buckets = []
        for seed_length in longer_seed_lengths:
            skewed_anchors = measure(
                runs.groupBy("anchor")
                .count()
                .filter(col("count") > max_bucket)
                .drop("count")
            )
            if not skewed_anchors.row_count:
                break
            small_buckets.append(
                runs.join(broadcast_if_small(skewed_anchors), "anchor", "left_anti")
            )
            skewed_runs = runs.join(
                broadcast_if_small(skewed_anchors), "anchor", "left_semi"
            )
            runs = scratch.table(
                _dedup_window_runs(skewed_runs, window, seed_length, whole_texts=False)
            )

        buckets = reduce(DataFrame.unionByName, small_buckets, runs)
        sorted_runs = buckets.repartition("anchor").sortWithinPartitions("anchor")
        unique_by_sort = map_batches(
            sorted_runs,
            partial(_find_unique_ranges, window=window),
            f"{_POSITION_SCHEMA}, stop long",
        )
        all_unique = unique_by_anchor.unionByName(
            unique_by_sort.select(*ROW_KEY, array("start", "stop").alias("unique"))
        )
        return materialize_as_table(
            all_unique.groupBy(*ROW_KEY).agg(
                flatten(collect_list("unique")).alias("unique")
            )
        )


def _group_by_document(runs: DataFrame) -> DataFrame:
    """Collect run boundaries per document. Its runs are spread across partitions, so a map-side combine won't help."""
    boundaries = runs.repartition(*ROW_KEY).select(
        *ROW_KEY, explode(array("start", "stop")).alias("border")
    )
    return boundaries.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("border")).alias("unique")
    )


def _unique_anchor_runs(texts: DataFrame, window: int, seed_length: int) -> DataFrame:
    """Return the window runs whose anchor is selected only once in the corpus."""

    def compute_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            runs = group_windows_by_anchor(
                RaggedArray.of_texts(batch["text"]), window, seed_length
            )
            yield vars(runs) | {name: batch[name].take(runs.row) for name in ROW_KEY}

    buckets = map_batches(
        texts,
        compute_anchors,
        f"{_POSITION_SCHEMA}, stop long, anchor long, occurrences long",
    ).groupBy("anchor")
    position_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start", "stop")]
    return buckets.agg(
        F.sum("occurrences").alias("occurrences"), *position_aggs
    ).filter(col("occurrences") == 1)


def _dedup_window_runs(
    df: DataFrame, window: int, seed_length: int, whole_texts: bool
) -> DataFrame:
    """Split excerpts, or the unresolved parts of whole texts, into window runs with their bytes in `text`.

    Identical runs are merged into one row with a `copies` count. The position is only valid when `copies` is 1.
    """

    def extract_runs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            excerpts = (
                _extract_unresolved_excerpts(batch, window) if whole_texts else batch
            )
            texts = to_byte_strings(excerpts["text"])
            runs = group_windows_by_anchor(
                RaggedArray.of_bytes(texts), window, seed_length
            )
            positions = zip(runs.row.tolist(), runs.start.tolist(), runs.stop.tolist())
            yield {
                name: excerpts[name].take(runs.row) for name in (*ROW_KEY, "copies")
            } | {
                "start": np.asarray(excerpts["start"], np.int64)[runs.row] + runs.start,
                "anchor": runs.anchor,
                "text": [
                    texts[row][start : stop + window - 1]
                    for row, start, stop in positions
                ],
            }

    grouped = map_batches(
        df, extract_runs, f"{_POSITION_SCHEMA}, copies long, anchor long, text binary"
    ).groupBy("anchor", "text")
    return grouped.agg(
        F.sum("copies").alias("copies"),
        *[F.min(name).alias(name) for name in (*ROW_KEY, "start")],
    )


def _extract_unresolved_excerpts(batch: pa.RecordBatch, window: int) -> Columns:
    """Extract the parts of each text that cover the windows not yet marked `unique`."""
    rows, starts, excerpts = [], [], []
    for row, (text, boundaries) in enumerate(
        zip(to_byte_strings(batch["text"]), RaggedArray.of_lists(batch["unique"]))
    ):
        for start, stop in _non_unique_ranges(boundaries, len(text), window):
            rows.append(row)
            starts.append(start)
            excerpts.append(text[start:stop])
    keys = {name: batch[name].take(np.array(rows, np.int64)) for name in ROW_KEY}
    copies = np.ones(len(rows), np.int64)
    return keys | {
        "start": starts,
        "copies": copies,
        "text": pa.array(excerpts, pa.large_binary()),
    }


def _find_unique_ranges(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the ranges of unique windows in each bucket. Duplicated runs have none, but other runs may match them."""
    for batch in rebatch_by_key(batches, "anchor"):
        texts = RaggedArray.of_texts(batch["text"])
        anchors = batch["anchor"].to_numpy()
        is_singleton = batch["copies"].to_numpy() == 1
        window_counts = (texts.lengths - window + 1) * np.isin(
            anchors, anchors[is_singleton]
        )
        starts, rows = concat_ranges(texts.offsets[:-1], window_counts), np.repeat(
            np.arange(len(texts)), window_counts
        )
        is_unique = unique_window_mask(
            texts.values, starts, anchors[rows], is_singleton[rows], window
        )

        rows = rows[is_unique]
        doc_offsets = (
            starts[is_unique] - texts.offsets[rows] + batch["start"].to_numpy()[rows]
        )
        is_range_start = run_start_mask(rows, doc_offsets - np.arange(len(rows)))
        keys = {name: batch[name].take(rows[is_range_start]) for name in ROW_KEY}
        yield keys | {
            "start": doc_offsets[is_range_start],
            "stop": doc_offsets[np.roll(is_range_start, -1)] + 1,
        }


def _remove_duplicate_spans(texts: pa.Array, unique: pa.Array, window: int) -> pa.Array:
    all_spans, all_kept = [], []
    for text, boundaries in zip(to_byte_strings(texts), RaggedArray.of_lists(unique)):
        spans = []
        for start, stop in _non_unique_ranges(boundaries, len(text), window):
            spans.append(
                (spans.pop()[0] if spans and start <= spans[-1][1] else start, stop)
            )
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        all_spans.append(spans)
        all_kept.append(
            [
                text[start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2])
                if start < stop
            ]
        )
    return struct_array(
        spans=pa.array(all_spans, pa.list_(_SPAN_TYPE)),
        kept=pa.array(all_kept, pa.list_(pa.binary())),
    )


def _non_unique_ranges(
    unique: np.ndarray, n_bytes: int, window: int
) -> list[list[int]]:
    """Return the byte ranges covered by the runs of windows between the `unique` ones, in a text of `n_bytes` bytes."""
    gaps = np.concatenate([[0], np.sort(unique), [n_bytes - window + 1]]).reshape(-1, 2)
    return (gaps[gaps[:, 0] < gaps[:, 1]] + [0, window - 1]).tolist()
