"""Sort-based exact deduplication.

Normalized texts are range-partitioned on sampled boundaries and sorted externally, so duplicates are adjacent with
the smallest id first. Adjacent texts are then compared in full, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from tierflow.llm import corpus
from tierflow.llm.arrays import run_lengths
from tierflow.llm.tasks import Batches, Columns, map_batches
from tierflow.operators.joins import join_group_stats, broadcast_if_small, join_on_keys
from tierflow.sources.workspace import materialize_as_table, measure

# The range partition key is a text prefix of this length, then the digest and id. This keeps the sample small for any
# text length and lets a boundary fall between texts with a common prefix, or within a large duplicate group.
SPLITTER_BYTES = 16


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space and encode as UTF-8. Single spaces need no replacement."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "
    ).cast("binary")


def find_duplicate_groups(docs_df: DataFrame) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the normalized text's SHA-256 `digest` for each input row.

    Rows with equal text after `normalize_whitespace` form a group, whose smallest id is kept as `keep_id`. Null and
    empty texts form one group. Null ids sort last, so they are kept only if the group has no other id. Identical rows
    each count toward `group_size` and share a `kept` value. Other columns are ignored. Empty input returns no rows.
    """
    content_df = docs_df.select(
        corpus.doc_id(), normalize_whitespace(corpus.text()).alias("content")
    )
    content_df = content_df.withColumn("digest", _digest(col("content")))
    prefix = substring("content", 1, SPLITTER_BYTES)
    id_order = asc_nulls_last("doc_id")
    sorted_df = content_df.repartitionByRange(
        prefix, "digest", id_order
    ).sortWithinPartitions(prefix, "digest", "content", id_order)
    runs_df = materialize_as_table(
        map_batches(
            sorted_df.withColumn("place", monotonically_increasing_id()),
            _find_duplicate_runs,
            "doc_id long, digest binary, run long, run_keep_id long, run_size long, edge_content binary",
        )
    )

    keep_id = coalesce("keep_id", "run_keep_id")
    return runs_df.join(
        broadcast_if_small(measure(_merge_boundary_runs(runs_df))), "run", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows kept by `find_duplicate_groups`, with all their columns. Identical rows are returned once."""
    join_keys = ["doc_id", "digest"]
    keyed_df = corpus.with_row_key(docs_df).withColumn(
        "digest", _digest(normalize_whitespace(col("text")))
    )
    canonical_keys_df = find_duplicate_groups(docs_df).filter("kept").select(*join_keys)
    return (
        join_on_keys(keyed_df, canonical_keys_df, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("document.*")
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _find_duplicate_runs(batches: Batches) -> Iterator[Columns]:
    """Find runs of equal texts in each sorted batch.

    A boundary run may continue in another batch or partition, so its first row retains the text in `edge_content`.
    """
    for batch in batches:
        content = batch["content"]
        digest = batch["digest"]
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_sizes = run_lengths(is_run_start)
        run_start_indices = np.repeat(np.flatnonzero(is_run_start), run_sizes)
        is_boundary_run_start = pc.and_(
            pa.array(is_run_start), pc.is_in(digest, digest.take([0, len(digest) - 1]))
        )
        yield {
            "doc_id": batch["doc_id"],
            "digest": digest,
            "run": batch["place"].take(run_start_indices),
            "run_keep_id": batch["doc_id"].take(run_start_indices),
            "run_size": np.repeat(run_sizes, run_sizes),
            "edge_content": pc.if_else(is_boundary_run_start, content, None),
        }


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return keep_id and group_size for each `run` at a batch boundary, aggregated over runs with the same text."""
    boundary_runs_df = runs_df.filter(col("edge_content").isNotNull())
    group_stats_df = boundary_runs_df.groupBy("edge_content").agg(
        F.min("run_keep_id").alias("keep_id"),
        F.sum("run_size").alias("group_size"),
        count("*").alias("n_runs"),
    )
    joined_df = join_group_stats(
        boundary_runs_df.select("run", "edge_content"),
        group_stats_df,
        ["edge_content"],
        "n_runs",
    )
    return joined_df.select("run", "keep_id", "group_size")
