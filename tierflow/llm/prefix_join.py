"""Candidate generation and verification for a set-similarity self-join with prefix filtering.

A posting is one prefix shingle of one set. A match pairs two postings of the same shingle in the struct columns
`one` and `other`.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tierflow.llm.arrays import RaggedArray, to_byte_strings
from tierflow.llm.shingle_order import PARITY_WORDS, Similarity
from tierflow.llm.tasks import apply_arrow_udf
from tierflow.operators.joins import join_lookup, with_group_aggregates
from tierflow.sources.workspace import MaterializedTable, materialize

_SUFFIX_PIVOTS = 16


@dataclass(frozen=True)
class PrefixJoin:
    """The stages of a prefix-filtered self-join of `sets`.

    `sets` is the output of `sort_shingles_by_frequency` and has about `n_postings` postings. The postings of each
    shingle are joined in tiles of about `tile_size` by `tile_size`.
    """

    sets: MaterializedTable
    n_postings: int
    similarity: Similarity
    tile_size: int

    def postings(self) -> DataFrame:
        """Return one row per posting: shingle, set_id and the struct `one` with the fields the filters need."""
        exploded_df = self.sets.rows.select(
            "set_id", "size", "parities", inline("prefix")
        )
        return exploded_df.select(
            "shingle",
            "set_id",
            struct("set_id", "size", "reach", "parities").alias("one"),
        )

    def pairs_with_centres(self) -> DataFrame:
        """Return candidate pairs between each set and the most central set of each of its prefix shingles."""
        matches_df = self._per_shingle(
            self.postings(), other=max_by("one", _centrality())
        )
        return self._candidates(matches_df.filter(col("set_id") != col("other.set_id")))

    def pairs_across_groups(self, postings_df: DataFrame) -> DataFrame:
        """Return all candidate pairs whose postings have different `group` values.

        Every such pair has a member outside the group of the shingle's central set, so only those postings are joined
        against all postings. Both sides are tiled to spread a skewed shingle over many tasks.
        """
        bound_aggs = {"min_size": F.min("one.size"), "max_reach": F.max("one.reach")}
        group_aggs = {
            "low": F.min("group"),
            "high": F.max("group"),
            "central": max_by("group", _centrality()),
        }
        within_bounds = (col("one.reach") >= col("min_size")) & (
            col("one.size") <= col("max_reach")
        )
        eligible_df = materialize(
            self._per_shingle(postings_df, **bound_aggs, **group_aggs)
            .filter(within_bounds & (col("low") < col("high")))
            .select(
                *postings_df.columns, (col("group") != col("central")).alias("outside")
            )
        )
        counts_df = self._per_shingle(
            eligible_df, rows=count_if("outside"), columns=count("*")
        )

        left_df = self._tiled(counts_df.filter("outside"), "rows", "columns").drop(
            "outside"
        )
        right_df = self._tiled(counts_df, "columns", "rows").withColumnsRenamed(
            {"one": "other", "group": "other_group"}
        )
        is_canonical_pair = ~col("outside") | (col("group") < col("other_group"))
        return self._candidates(
            left_df.join(right_df, ["shingle", "rows", "columns"]).filter(
                is_canonical_pair
            )
        )

    def verify(self, pairs_df: DataFrame) -> DataFrame:
        """Return the candidate pairs (a, b) that meet the similarity threshold."""
        similarity = self.similarity

        def check_overlap(
            left_sets: pa.Array, right_sets: pa.Array, combined_sizes: pa.Array
        ) -> pa.Array:
            sides = [
                RaggedArray.of_bytes(to_byte_strings(column), "i8")
                for column in (left_sets, right_sets)
            ]
            return pa.array(
                map(
                    shares_at_least,
                    *sides,
                    similarity.min_overlap(combined_sizes.to_numpy()),
                ),
                pa.bool_(),
            )

        for side in ("a", "b"):
            lookup_df = self.sets.rows.select(
                col("set_id").alias(side), col("shingles").alias(f"shingles_{side}")
            )
            pairs_df = join_lookup(pairs_df, replace(self.sets, rows=lookup_df), [side])
        is_similar = apply_arrow_udf(
            check_overlap,
            "boolean",
            col("shingles_a"),
            col("shingles_b"),
            col("combined_size"),
        )
        return pairs_df.filter(is_similar).select("a", "b")

    def _per_shingle(
        self, postings_df: DataFrame, /, **aggregates: Column
    ) -> DataFrame:
        return with_group_aggregates(
            postings_df, "shingle", "set_id", self.n_postings, **aggregates
        )

    def _tiled(self, postings_df: DataFrame, salt_col: str, every: str) -> DataFrame:
        """Replace two posting-count columns with tile indices.

        Each posting is hashed to one tile along `salt_col` and replicated to all tiles along `every`.
        """
        tile_counts = {
            axis: ceil(col(axis) / self.tile_size) for axis in (salt_col, every)
        }
        salted_df = postings_df.withColumn(
            salt_col, pmod(xxhash64("set_id"), tile_counts[salt_col])
        )
        return salted_df.withColumn(
            every, explode(sequence(lit(0), greatest(tile_counts[every] - 1, lit(0))))
        )

    def _candidates(self, matches_df: DataFrame) -> DataFrame:
        """Return the distinct set pairs `a` < `b` that may meet the similarity threshold, with their `combined_size`.

        A posting's `reach` acts as the length filter at the first position and as the positional filter at later ones.
        Each differing parity bit implies at least one shingle that belongs to only one of the two sets.
        """
        left = col("one")
        right = col("other")
        percent = self.similarity.percent
        combined_size = left["size"] + right["size"]
        ids = (left["set_id"], right["set_id"])
        hamming_distances = (
            bit_count(
                left["parities"]["bits"][word].bitwiseXOR(
                    right["parities"]["bits"][word]
                )
            )
            for word in range(PARITY_WORDS)
        )
        min_symmetric_diff = sum(
            hamming_distances, left["parities"]["n_own"] + right["parities"]["n_own"]
        )
        within_bounds = (left["size"] <= right["reach"]) & (
            right["size"] <= left["reach"]
        )
        pairs_df = matches_df.filter(
            within_bounds
            & ((100 + percent) * min_symmetric_diff <= (100 - percent) * combined_size)
        )
        return (
            pairs_df.select(least(*ids), greatest(*ids), combined_size)
            .toDF("a", "b", "combined_size")
            .distinct()
        )


def shares_at_least(left: np.ndarray, right: np.ndarray, overlap: int) -> bool:
    """Return whether two sorted sets have at least `overlap` elements in common.

    The suffix filter runs first: pivots from `left`, located in `right` by binary search, split both sets into the
    same value ranges. The overlap within a range is bounded by the size of its smaller side.
    """
    pivots = np.arange(0, len(left), max(1, len(left) // _SUFFIX_PIVOTS))
    range_sizes = np.diff(pivots, append=len(left)), np.diff(
        np.searchsorted(right, left[pivots]), append=len(right)
    )
    if np.minimum(*range_sizes).sum() < overlap:
        return False
    return len(np.intersect1d(left, right, assume_unique=True)) >= overlap


def _centrality() -> Column:
    """Return a sort key that is highest for the posting whose set has the smallest fraction of rarer shingles."""
    return struct(col("one.reach") / col("one.size"), "set_id")
