"""Ranks, running aggregates and exact quantiles that avoid shuffling a large group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.sql import double, aliased_columns, quote, quote_all
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.session import task_count

_OFFSET_TEMPLATES = {
    "sum": "{own} + coalesce({carry}, 0)",
    "max": "greatest({own}, {carry})",
}


def with_running_aggregates(
    table: Sized,
    order_by: Sequence[str],
    exprs: Mapping[str, str],
    by: Sequence[str] = (),
    how: str = "sum",
) -> DataFrame:
    """Append a column with the running `sum` or `max` of each named expression in `exprs`.

    Values accumulate row by row, ascending by the `order_by` columns within each `by` group. The table
    is range-partitioned and scanned in parallel, and each partition's results are then combined with
    the aggregate of the preceding partitions.
    """
    num_partitions = task_count(table.frame.sparkSession, table.rows)
    partitioned = table.frame.repartitionByRange(
        num_partitions, *map(quote, [*by, *order_by])
    )
    partitioned = partitioned.selectExpr(
        "*", "spark_partition_id() AS _range", "0 AS _whole"
    )
    keys = ["_range", *by]
    running_window = f"PARTITION BY {quote_all(keys)} ORDER BY {quote_all(order_by)} ROWS UNBOUNDED PRECEDING"
    local_aggs = aliased_columns(
        **{
            name: f"{how}({expr}) OVER ({running_window})"
            for name, expr in exprs.items()
        }
    )
    columns = [quote(column) for column in table.frame.columns]
    if num_partitions == 1:
        return partitioned.select(*columns, *local_aggs)

    partitioned = checkpoint(partitioned)
    offsets = Sized(
        _partition_offsets(partitioned, exprs, by, how),
        num_partitions,
        table.text_bytes,
    )
    local_results = partitioned.repartitionById(num_partitions, "_range").select(
        "*", *local_aggs
    )
    result_exprs = {
        name: _OFFSET_TEMPLATES[how].format(own=name, carry=f"_carry_{name}")
        for name in exprs
    }
    return lookup_join(
        local_results, offsets, keys, "left", null_safe=True, like=partitioned
    ).select(*columns, *aliased_columns(**result_exprs))


def _partition_offsets(
    partitioned: DataFrame, exprs: Mapping[str, str], by: Sequence[str], how: str
) -> DataFrame:
    """Return at most one row of offsets per partition, since only its first group can start in an earlier one."""
    aggs = {f"_carry_{name}": f"{how}({expr})" for name, expr in exprs.items()}
    group_window = f"PARTITION BY {quote_all(['_whole', *by])} ORDER BY _range"
    preceding_window = (
        f"OVER ({group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offset_columns = aliased_columns(
        **{name: f"{how}({name}) {preceding_window}" for name in aggs},
        _earlier=f"count(*) {preceding_window}",
    )
    partition_totals = partitioned.groupBy("_whole", "_range", *map(quote, by)).agg(
        *aliased_columns(**aggs)
    )
    return (
        partition_totals.select("_range", *map(quote, by), *offset_columns)
        .filter("_earlier > 0")
        .drop("_earlier")
    )


def with_row_numbers(
    table: Sized,
    order_by: Sequence[str],
    name: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Append consecutive row numbers within each `by` group, ordered by the `order_by` columns."""
    return with_running_aggregates(table, order_by, {name: "1L"}, by).withColumn(
        name, F.expr(f"{name} + {start - 1}")
    )


def top_rows(
    frame: DataFrame, by: Sequence[str], order: str, count: int, name: str = "rank"
) -> DataFrame:
    """Return the top `count` rows per group in the given SQL order, with their one-based rank as `name`.

    Spark also pushes limits of up to 1000 below the shuffle, so a large group does not end up in one task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {quote_all(by)} ORDER BY {order}) AS {name}"
    )
    return frame.selectExpr("*", rank_expr).filter(f"{name} <= {count}")


def exact_quantiles(
    frame: DataFrame,
    by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the named quantiles of a column, using linear interpolation."""
    group_keys = [quote(column) for column in by]
    value_counts = materialize(
        frame.groupBy(*group_keys, *aliased_columns(_value=quote(value_column))).agg(
            *aliased_columns(_copies="count(*)")
        )
    )
    last_positions = materialize(
        value_counts.frame.groupBy(*group_keys).agg(
            *aliased_columns(_last="sum(_copies) - 1")
        )
    )
    cumulative_counts = with_running_aggregates(
        value_counts, ["_value"], {"_through": "_copies"}, by
    )
    joined = lookup_join(
        cumulative_counts, last_positions, by, null_safe=True, like=value_counts.frame
    )

    def quantile_expr(quantile: float) -> str:
        position = f"{double(quantile)} * _last"
        lower = f"min(_value) FILTER (WHERE _through > floor({position}))"
        upper = f"min(_value) FILTER (WHERE _through > ceil({position}))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return joined.groupBy(*group_keys).agg(
        *aliased_columns(**{name: quantile_expr(q) for name, q in quantiles.items()})
    )
