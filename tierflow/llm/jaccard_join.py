"""Find near duplicates with an exact, prefix-filtered Jaccard self-join on word shingles (Xiao et al., WWW 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short prefixes.

1. Count shingles across the corpus. A document whose prefix contains only shingles exclusive to it cannot match.
2. Deduplicate the shingle sets of the remaining documents and sort each set by ascending frequency.
3. Join the sets on prefix shingles, apply the length, positional and suffix filters, and verify each pair once.

When only the groups are needed, rather than every similar pair, each set is first compared with one centre set per
prefix shingle. This connects a large cluster of near duplicates in a linear number of comparisons, so the full join
only has to pair sets that are still in different components. Shingles are compared by hashes of at least 56 bits.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    size,
)

from tierflow.llm import corpus
from tierflow.llm.corpus import ROW_KEY
from tierflow.llm.prefix_join import PrefixJoin
from tierflow.llm.shingle_order import (
    Similarity,
    count_exclusive_shingles,
    dedup_shingle_sets,
    sort_shingles_by_frequency,
    build_shingled_rows,
)
from tierflow.operators.components import connected_components
from tierflow.operators.dedup import top_per_key
from tierflow.operators.joins import join_lookup, with_group_aggregates
from tierflow.sources.workspace import ScratchFolder, materialize_as_table, measure

TILE_SIZE = 500


class SimilarPairs(NamedTuple):
    """Edges (doc_a, doc_b) between representatives in `links`; each row's doc_id and `representative` in `members`."""

    links: DataFrame
    members: DataFrame


def similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each row's doc_id, n_shingles and `component_id`, the smallest id in its connected component.

    See `words.shingle_sets` for how documents are shingled. Null, empty or blank text has an empty set and matches
    nothing; long texts are not truncated. The threshold is inclusive. Every row is a separate document, even if ids or
    entire rows are duplicated. `component_id` is null only if every id in the group is null. Other columns are ignored,
    and empty input produces empty output. `tile_size` limits the work per task and does not affect the result.
    """
    component_id = coalesce("smallest_id", "doc_id").alias("component_id")
    return _cluster_rows(docs, similarity, tile_size).select(
        "doc_id", "n_shingles", component_id
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_size: int = TILE_SIZE
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Documents with the same set are represented by their smallest id.

    Edge cases are handled as in `similar_groups`, which is much cheaper for large clusters of near duplicates because
    it does not enumerate every pair.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        rows, shingle_sets, prefix_join = _prepare_join(
            docs, similarity, tile_size, scratch
        )
        edges = prefix_join.verify(
            prefix_join.pairs_across_groups(
                prefix_join.postings().withColumn("group", col("set_id"))
            )
        )
        for side in ("a", "b"):
            edges = join_lookup(
                edges,
                measure(
                    shingle_sets.select("set_id", "smallest_id").toDF(
                        side, f"doc_{side}"
                    )
                ),
                [side],
            )
        edges = edges.select(
            least("doc_a", "doc_b").alias("doc_a"),
            greatest("doc_a", "doc_b").alias("doc_b"),
        )
        members = join_lookup(rows, measure(shingle_sets), ["digest"]).select(
            "doc_id", coalesce("smallest_id", "doc_id")
        )
        return SimilarPairs(
            materialize_as_table(edges),
            materialize_as_table(members.toDF("doc_id", "representative")),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest id from each group found by `similar_groups`, preserving all columns."""
    clustered = _cluster_rows(docs, similarity, TILE_SIZE).filter(
        col("group").isNotNull()
    )
    members = clustered.groupBy("group", "doc_id", *ROW_KEY).agg(
        count("*").alias("copies")
    )
    representatives = top_per_key(
        members, ["group"], [asc_nulls_last("doc_id"), asc("text_hash")], 1
    )
    representatives = measure(
        representatives, materialize_as_table, repeated=count_if(col("copies") > 1)
    )
    keys_to_drop = members.join(
        representatives.rows.filter(col("copies") == 1), list(ROW_KEY), "left_anti"
    )

    rows = corpus.with_row_key(docs)
    deduplicated = corpus.join_row_results(rows, keys_to_drop, "left_anti")
    if representatives.figures["repeated"]:
        representative_copies = corpus.join_row_results(
            rows, representatives.rows.filter(col("copies") > 1), "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            representative_copies.dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("document.*")


def _prepare_join(
    docs: DataFrame, similarity: Similarity, tile_size: int, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame, PrefixJoin]:
    """Return the `build_shingled_rows` and `dedup_shingle_sets` results without shingles, and the sets' self-join."""
    texts = corpus.with_row_key(docs).drop("document")
    rows = scratch.table(
        build_shingled_rows(
            texts,
            scratch.table(count_exclusive_shingles(texts, similarity)),
            similarity,
        )
    )
    shingle_sets = measure(
        dedup_shingle_sets(rows), scratch.table, n_shingles=F.sum("size")
    )
    sorted_sets = sort_shingles_by_frequency(
        shingle_sets.rows, shingle_sets.figures["n_shingles"] or 0, similarity
    )
    measured_sets = measure(
        sorted_sets, scratch.table, n_postings=F.sum(size("prefix"))
    )
    prefix_join = PrefixJoin(
        measured_sets, measured_sets.figures["n_postings"] or 0, similarity, tile_size
    )
    return (
        rows.drop("shingles"),
        shingle_sets.rows.select("digest", "set_id", "smallest_id"),
        prefix_join,
    )


def _cluster_rows(docs: DataFrame, similarity: Similarity, tile_size: int) -> DataFrame:
    """Return each row's doc_id, ROW_KEY and n_shingles, plus `group` and `smallest_id` (null if it cannot match)."""
    with ScratchFolder(docs.sparkSession) as scratch:
        rows, shingle_sets, prefix_join = _prepare_join(
            docs, similarity, tile_size, scratch
        )
        centre_pairs = scratch.table(prefix_join.pairs_with_centres())
        centre_edges = scratch.table(prefix_join.verify(centre_pairs))
        cross_group_pairs = prefix_join.pairs_across_groups(
            _with_connected_components(prefix_join.postings(), centre_edges)
        )
        edges = centre_edges.union(
            prefix_join.verify(
                cross_group_pairs.join(centre_pairs, ["a", "b"], "left_anti")
            )
        )

        members = measure(_with_connected_components(shingle_sets, edges))
        labelled_sets = with_group_aggregates(
            members.rows,
            "group",
            "set_id",
            members.row_count,
            name=F.min("smallest_id"),
        )
        groups = measure(
            labelled_sets.select("digest", "group", col("name").alias("smallest_id"))
        )
        return materialize_as_table(
            join_lookup(rows, groups, ["digest"]).drop("digest")
        )


def _with_connected_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `group` column with the connected component of each set_id, or the set_id itself if it has no edges."""
    components = measure(connected_components(edges).toDF("set_id", "group"))
    return join_lookup(rows, components, ["set_id"]).withColumn(
        "group", coalesce("group", "set_id")
    )
