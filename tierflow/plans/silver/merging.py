"""Upsert and delete Silver order lines. Each commit writes only the affected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tierflow.operators.dedup import first_per_key, split_unique_and_deduplicated
from tierflow.operators.joins import broadcast_if_small, join_on_keys
from tierflow.plans.silver.cleaning import normalize_for_storage
from tierflow.schema import ARRIVAL_ORDER, LINE_KEY
from tierflow.sources.layouts import Layout
from tierflow.sources.versions import Version, VersionedTable
from tierflow.sources.workspace import materialize_as_table, measure


def apply_upserts(
    target_df: DataFrame,
    updates_df: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    layout: Layout | None = None,
) -> DataFrame:
    """Upsert the updates into the target and return the latest row for each order line.

    Ties keep the target row, so the upsert is idempotent and independent of update order and batching.

    Pass the `layout` of the snapshot behind `target_df` to preserve it in the result. Target rows with a unique key
    keep their partitioning. The rest are repartitioned once and materialized, so neither writing the result nor
    retrying that write needs a shuffle.
    """
    candidates_df = target_df.withColumn("_stored", lit(True)).unionByName(
        updates_df.withColumn("_stored", lit(False))
    )
    latest_first = [desc(name) for name in (*order_by, "_stored")]
    if layout is None:
        return first_per_key(candidates_df, LINE_KEY, latest_first).drop("_stored")
    unique_df, deduped_df = split_unique_and_deduplicated(
        candidates_df, LINE_KEY, latest_first
    )
    unchanged_df = unique_df.filter("_stored")
    upserted_df = unique_df.filter(~col("_stored")).unionByName(deduped_df)
    return unchanged_df.unionByName(
        materialize_as_table(layout.arrange(upserted_df))
    ).drop("_stored")


def merge_lines(silver: VersionedTable, updates_df: DataFrame) -> Version:
    """Atomically commit the updates with `apply_upserts` semantics. Rejects updates with a mismatched schema."""
    silver.version().require_schema(updates_df)
    return silver.merge(normalize_for_storage(updates_df))


def merge_and_purge(
    silver: VersionedTable, updates_df: DataFrame, purge_condition: Column
) -> Version:
    """Upsert like `merge_lines` and delete the merged lines matching `purge_condition` in the same commit."""
    base_version = silver.version()
    base_version.require_schema(updates_df)
    lines_df = silver.scan(base_version)
    affected_keys = measure(
        updates_df.unionByName(lines_df.filter(purge_condition))
        .select(*LINE_KEY)
        .distinct()
    )
    affected_df = join_on_keys(
        lines_df, broadcast_if_small(affected_keys), LINE_KEY, "left_semi"
    )
    retained_df = apply_upserts(
        affected_df, normalize_for_storage(updates_df), base_version.order
    ).filter(~purge_condition.eqNullSafe(True))
    return silver.replace_keys(
        base_version, affected_keys.rows, retained_df, "merge and purge"
    )


def delete_lines(silver: VersionedTable, condition: Column) -> Version:
    """Delete the lines matching `condition` in a new version. Earlier versions still contain them."""
    base_version = silver.version()
    lines_df = silver.scan(base_version)
    return silver.replace_keys(
        base_version, lines_df.filter(condition), lines_df.limit(0), "delete"
    )
