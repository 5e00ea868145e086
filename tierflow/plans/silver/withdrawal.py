"""Roll back faulty source files from Silver after later files have been loaded. Bronze is not modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tierflow.operators.joins import broadcast_if_small, join_on_keys, semi_join_on_keys
from tierflow.plans.silver.rebuild import (
    current_lines,
    exclude_withdrawn_rows,
    get_withdrawn_files_table,
)
from tierflow.schema import LINE_KEY
from tierflow.sources.versions import TOMBSTONE_COLUMN, VersionedTable
from tierflow.sources.workspace import held_on_disk, measure

_REPORT_COLUMNS = ("source_file", "status", "amount", "date")


def withdraw_files(
    bronze: DataFrame, silver: VersionedTable, files: DataFrame
) -> DataFrame:
    """Revert each line loaded from `files` (source_file) to its latest row in other files, or delete it if none exists.

    Only the affected lines are written, in a single commit. The withdrawn files are recorded alongside Silver so that
    later withdrawals and rebuilds do not restore their rows. Returns one row per affected line with the action
    ('reverted' or 'removed'), its old values, and its new values read back from the table.
    """
    withdrawn_table = get_withdrawn_files_table(silver)
    file_names_df = files.select("source_file")
    withdrawn_table.overwrite(
        (
            file_names_df.union(withdrawn_table.read())
            if withdrawn_table.exists()
            else file_names_df
        ).distinct()
    )

    base_version = silver.version()
    withdrawn_lines_df = silver.scan(base_version).join(
        broadcast_if_small(measure(withdrawn_table.read())), "source_file", "left_semi"
    )
    affected = measure(
        withdrawn_lines_df.select(
            *LINE_KEY, *[col(name).alias(f"old_{name}") for name in _REPORT_COLUMNS]
        )
    )
    # Persist the candidates: deduplication takes up to three passes, and each would otherwise rescan all of Bronze.
    with held_on_disk(
        exclude_withdrawn_rows(semi_join_on_keys(bronze, affected, LINE_KEY), silver)
    ) as candidates_df:
        replacements_df = current_lines(candidates_df, base_version.order).select(
            *base_version.schema.names
        )
        if affected.row_count:
            version = silver.replace_keys(
                base_version, affected.rows, replacements_df, "withdraw"
            )
            replacements_df = silver.stored_rows(version, [version.number]).filter(
                isnull(TOMBSTONE_COLUMN)
            )

    new_df = replacements_df.select(
        *LINE_KEY,
        *[col(name).alias(f"new_{name}") for name in ("index", *_REPORT_COLUMNS)],
    )
    changes_df = join_on_keys(affected.rows, new_df, LINE_KEY, "left")
    action = (
        when(isnull("new_source_file"), "removed").otherwise("reverted").alias("action")
    )
    return changes_df.select(*LINE_KEY, action, *changes_df.columns[len(LINE_KEY) :])
