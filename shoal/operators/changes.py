"""Apply change data capture (CDC) feeds with late, out-of-order and duplicate events.

Each change has a `change_id`, a `changed_at` timestamp and an `op`. Only the latest change per key is
applied, ordered by `changed_at` and then `change_id`. A `delete` removes the key, and any other
operation is an upsert.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.functions.sql import aliased_columns, quote, quote_all
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized

DELETE = "delete"


def get_latest_changes(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    value_cols = [column for column in changes.columns if column not in key_cols]
    latest_expr = (
        f"max_by(struct({quote_all(value_cols)}), struct(changed_at, change_id))"
    )
    return (
        changes.groupBy(*map(quote, key_cols))
        .agg(*aliased_columns(_latest=latest_expr))
        .select(*map(quote, key_cols), "_latest.*")
    )


def apply_changes(
    df: DataFrame, latest_changes: Sized, key_cols: Sequence[str]
) -> DataFrame:
    """Apply the output of `get_latest_changes` to `df`. Each change replaces or deletes all rows with its key."""
    unchanged_df = lookup_join(
        df, latest_changes.select(*map(quote, key_cols)), key_cols, "anti"
    )
    return unchanged_df.unionByName(
        latest_changes.frame.filter(f"op != '{DELETE}'").select(*map(quote, df.columns))
    )


def to_tracked_table(df: DataFrame) -> DataFrame:
    """Convert an extract to a tracked table, which records the last change per key, including soft deletes.

    This metadata prevents a late or duplicate change from overwriting a newer one.
    """
    tracking_exprs = (
        "bigint(null) AS last_change_id",
        "CAST(null AS timestamp_ntz) AS last_changed_at",
    )
    return df.selectExpr("*", *tracking_exprs, "false AS is_deleted")


def get_rows_to_upsert(
    tracked_df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row to upsert for each key whose latest change is newer than any recorded in the tracked table."""
    last_applied_df = tracked_df.select(
        *map(quote, key_cols), "last_changed_at", "last_change_id"
    ).filter("last_change_id IS NOT NULL")
    is_newer = "last_change_id IS NULL OR (changed_at, change_id) > (last_changed_at, last_change_id)"
    new_changes = (
        get_latest_changes(changes, key_cols)
        .join(last_applied_df, list(key_cols), "left")
        .filter(is_newer)
    )
    tracking_exprs = {
        "last_change_id": "change_id",
        "last_changed_at": "changed_at",
        "is_deleted": f"op = '{DELETE}'",
    }
    return new_changes.select(
        *aliased_columns(
            **{
                column: tracking_exprs.get(column, quote(column))
                for column in tracked_df.columns
            }
        )
    )


def get_active_rows(tracked_df: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a tracked table, keeping their `last_change_id`."""
    return tracked_df.filter("NOT is_deleted").drop("last_changed_at", "is_deleted")
