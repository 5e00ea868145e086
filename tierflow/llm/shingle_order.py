"""Build shingle sets from documents and sort them by ascending frequency for the Jaccard similarity join."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
)

from tierflow.llm.arrays import (
    RaggedArray,
    to_byte_strings,
    concat_ranges,
    run_start_mask,
    run_lengths,
    singleton_run_mask,
)
from tierflow.llm.corpus import ROW_KEY, join_row_results
from tierflow.llm.tasks import Batches, Columns, map_batches, rebatch_by_key
from tierflow.llm.words import shingle_sets
from tierflow.operators.joins import with_group_aggregates

# Size of a set's parity bitmap, in 64-bit words.
PARITY_WORDS = 8

# Shingles are counted per bucket, and each bucket is held in memory. This caps the input text per bucket.
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_MIN_BUCKETS = 128
_MAX_TASKS = 2**17

# A batch has about 300,000 shingles. With a higher fan-out, the arrays would be too short to be worth packing.
_MAX_FANOUT = 2**13

# Shingle keys (bucket in the high bits, hash in the low 32 bits) and the source row_id of each key.
_Shingles = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def min_shared(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set must share with any matching set."""
        return -(-self.percent * size // 100)

    def min_overlap(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        return -(-self.percent * combined_size // (100 + self.percent))

    def reach(self, size: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given an overlap of at most `remaining` shingles."""
        return remaining * (100 + self.percent) // self.percent - size


@dataclass(frozen=True)
class BucketRouting:
    """Shuffle plan for counting shingles in `buckets` that are distributed across `tasks`.

    A `lane_width` above 1 enables a two-stage shuffle: first to a lane (a group of that many buckets), then to the
    final bucket. Each stage then has a fan-out of only sqrt(buckets) and combines frequent shingles map-side.
    """

    buckets: int
    tasks: int
    lane_width: int = 1

    @classmethod
    def for_text(cls, n_bytes: int) -> Self:
        """Choose a routing for a corpus of `n_bytes` bytes. The choice does not affect which documents match."""
        required_buckets = max(1, math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))
        tasks = min(required_buckets, _MAX_TASKS)
        buckets = tasks * math.ceil(max(required_buckets, _MIN_BUCKETS) / tasks)
        return cls(buckets, tasks, math.isqrt(buckets) if buckets > _MAX_FANOUT else 1)

    def send(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        """Return all shingles and their source row ids as packed arrays, partitioned and sorted by `bucket`."""
        packed = _pack_shingles(
            texts,
            partial(
                _shingles_from_texts, shingle_words=shingle_words, buckets=self.buckets
            ),
            self.lane_width,
        )
        if self.lane_width > 1:
            tasks_per_lane = max(1, self.tasks * self.lane_width // self.buckets)
            # Salt by source partition id so that routing is deterministic if a task is retried with different batches.
            salted_lane = (
                col("bucket") * tasks_per_lane + spark_partition_id() % tasks_per_lane
            )
            lanes = packed.withColumn("relay", salted_lane.cast("int")).repartitionById(
                self.tasks, col("relay")
            )
            packed = _pack_shingles(lanes, _shingles_from_lanes, 1)
        return packed.repartitionById(
            self.tasks, col("bucket").cast("int")
        ).sortWithinPartitions("bucket")


def count_exclusive_shingles(
    texts: DataFrame, similarity: Similarity, routing: BucketRouting | None = None
) -> DataFrame:
    """Return `n_own`, a close lower bound on the shingles exclusive to each row. Non-unique `row_id`s are omitted.

    This is the only step that shuffles every shingle, so shingles are packed into arrays and truncated to 32 bits plus
    their bucket. A hash collision makes a shingle look shared, which adds work downstream but never loses a match.
    """
    routing = routing or BucketRouting.for_text(
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    bucketed = routing.send(texts.select("row_id", "text"), similarity.shingle_words)
    counts = map_batches(bucketed, _count_singleton_shingles, "row_id long, n_own long")
    return (
        counts.unionByName(
            texts.select("row_id", lit(1).alias("n_rows")), allowMissingColumns=True
        )
        .groupBy("row_id")
        .agg(F.sum("n_own").alias("n_own"), F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") == 1)
        .drop("n_rows")
    )


def build_shingled_rows(
    texts: DataFrame, exclusive_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute `n_shingles` per row, plus `shingles` and their 128-bit `digest` for rows that share enough to match."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            sizes = sets.lengths
            is_candidate = (sizes > 0) & (
                sizes - batch["n_own"].fill_null(0).to_numpy()
                >= similarity.min_shared(sizes)
            )
            candidate_sets = RaggedArray.of_lengths(
                sets.values[np.repeat(is_candidate, sizes)], sizes * is_candidate
            )
            yield {name: batch[name] for name in ("doc_id", *ROW_KEY)} | {
                "n_shingles": sizes,
                "shingles": candidate_sets.to_lists(),
                "digest": [
                    xxhash.xxh3_128_digest(row) if len(row) else None
                    for row in candidate_sets
                ],
            }

    schema = "doc_id long, row_id long, text_hash long, n_shingles long, shingles array<long>, digest binary"
    return map_batches(
        join_row_results(texts, exclusive_counts, on=["row_id"]),
        shingle_batches,
        schema,
    )


def dedup_shingle_sets(shingled_rows: DataFrame) -> DataFrame:
    """Deduplicate sets by `digest` and assign each a `set_id`. Duplicates are combined before the shuffle."""
    return (
        shingled_rows.filter(col("digest").isNotNull())
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("smallest_id"), first("shingles").alias("shingles"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def sort_shingles_by_frequency(
    sets: DataFrame, total_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return each set's `size`, its `prefix`, and the `shingles` it shares with other sets, by ascending frequency.

    Each shingle's top byte holds its log frequency, so numeric order follows frequency order. Each prefix entry
    includes the set's `Similarity.reach` from that position. `parities` has a bitmap with one bit per hash bin, set
    if that bin has an odd number of shingles. `total_shingles` is the sum of all set sizes.
    """

    def add_prefix_and_parities(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            shared = RaggedArray.of_lists(batch["shingles"])
            prefix_lengths = shared.lengths - similarity.min_shared(sizes) + 1
            prefix = RaggedArray.of_lengths(
                concat_ranges(shared.offsets[:-1], prefix_lengths), prefix_lengths
            )
            rows = prefix.owners()
            max_match_sizes = similarity.reach(
                sizes[rows], shared.offsets[rows + 1] - prefix.values
            )
            entries = pa.StructArray.from_arrays(
                [shared.values[prefix.values], max_match_sizes], ["shingle", "reach"]
            )
            parities = np.zeros((len(shared), PARITY_WORDS), np.int64)
            word_indices = (shared.values >> 6) % PARITY_WORDS
            np.bitwise_xor.at(
                parities, (shared.owners(), word_indices), 1 << (shared.values & 63)
            )
            yield {
                "set_id": batch["set_id"],
                "size": sizes,
                "shingles": shared.to_binary(),
                "prefix": pa.ListArray.from_arrays(prefix.offsets, entries),
                "parities": list(
                    zip((sizes - shared.lengths).tolist(), parities.tolist())
                ),
            }

    exploded = sets.select("set_id", "size", explode("shingles").alias("hash"))
    rank = shiftleft(floor(3 * log2("count")), 56) + shiftrightunsigned("hash", 8)
    ranked = (
        with_group_aggregates(
            exploded, "hash", "set_id", total_shingles, count=count("*")
        )
        .filter(col("count") > 1)
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(rank)).alias("shingles"))
        .filter(
            100 * F.size("shingles").cast("long") >= similarity.percent * col("size")
        )
    )
    schema = """set_id long, size long, shingles binary, prefix array<struct<shingle: long, reach: long>>,
        parities struct<n_own: long, bits: array<long>>"""
    return map_batches(ranked, add_prefix_and_parities, schema)


def _shingles_from_texts(
    batch: pa.RecordBatch, shingle_words: int, buckets: int
) -> _Shingles:
    sets = shingle_sets(batch["text"], shingle_words)
    keys = (((sets.values >> 32) % buckets) << 32) | (sets.values & 0xFFFFFFFE)
    return keys, batch["row_id"].to_numpy()[sets.owners()]


def _shingles_from_lanes(batch: pa.RecordBatch) -> _Shingles:
    keys = RaggedArray.of_bytes(to_byte_strings(batch["shingles"]), "<i8")
    return keys.values, _from_byte_planes(to_byte_strings(batch["owners"]))


def _pack_shingles(
    df: DataFrame,
    extract_shingles: Callable[[pa.RecordBatch], _Shingles],
    lane_width: int,
) -> DataFrame:
    """Pack each batch into one row per lane of buckets. Single-bucket lanes need only the low 32 bits of each key.

    Shingles are deduplicated within each batch. A key's lowest bit flags a shingle that occurs in multiple rows.
    """
    key_type = "<u4" if lane_width == 1 else "<i8"

    def pack(batches: Batches) -> Iterator[Columns]:
        for keys, row_ids in map(extract_shingles, batches):
            order = np.argsort(keys)
            is_run_start = run_start_mask(keys[order] >> 1)
            distinct_indices = order[is_run_start]
            flagged_keys = (
                keys[distinct_indices] | ~singleton_run_mask(is_run_start)[is_run_start]
            )
            lanes = (flagged_keys >> 32) // lane_width
            is_lane_start = run_start_mask(lanes)
            yield {
                "bucket": lanes[is_lane_start],
                "shingles": RaggedArray.of_lengths(
                    flagged_keys.astype(key_type), run_lengths(is_lane_start)
                ).to_binary(),
                "owners": [
                    _to_byte_planes(row)
                    for row in RaggedArray.of_lengths(
                        row_ids[distinct_indices], run_lengths(is_lane_start)
                    )
                ],
            }

    return map_batches(df, pack, "bucket long, shingles binary, owners binary")


def _count_singleton_shingles(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "bucket"):
        shingles = RaggedArray.of_bytes(to_byte_strings(batch["shingles"]), "<u4")
        keys = (batch["bucket"].to_numpy()[shingles.owners()] << 32) | shingles.values
        order = np.argsort(keys)
        keys = keys[order]
        singletons = order[
            singleton_run_mask(run_start_mask(keys >> 1)) & (keys & 1 == 0)
        ]
        row_ids, counts = np.unique(
            _from_byte_planes(to_byte_strings(batch["owners"]))[singletons],
            return_counts=True,
        )
        yield {"row_id": row_ids, "n_own": counts}


def _to_byte_planes(ids: np.ndarray) -> bytes:
    """Transpose ids into byte planes (all first bytes, then all second bytes, etc.) so the high bytes compress well."""
    return ids.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_byte_planes(buffers: list[bytes]) -> np.ndarray:
    planes = np.concatenate(
        [np.frombuffer(buffer, np.uint8).reshape(8, -1) for buffer in buffers], axis=1
    )
    return np.frombuffer(planes.T.tobytes(), "<i8")
