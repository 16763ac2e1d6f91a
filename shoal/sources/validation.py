"""Data quality checks for source rows that the feature joins would drop, skip or double-count."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from shoal.functions.sql import is_finite, aliased_columns, quote, quote_all
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.session import run_concurrently
from shoal.sources.schemas import ALL_COLUMNS
from shoal.sources.tables import Tables


@dataclass(frozen=True)
class ValidationRules:
    """Constraints on a table: a `unique` key, non-null columns (`filled`), `positive` columns and foreign keys (`known`)."""

    unique: str
    filled: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    known: tuple[str, ...] = ()


RULES = {
    "products": ValidationRules(
        unique="product_id",
        filled=("supplier_id", "unit_price"),
        positive=("unit_price",),
        known=("supplier_id",),
    ),
    "suppliers": ValidationRules(unique="supplier_id"),
    "customers": ValidationRules(unique="customer_id", filled=("country",)),
    "order_headers": ValidationRules(
        unique="order_id", filled=("customer_id",), known=("customer_id",)
    ),
    "order_details": ValidationRules(
        unique=ALL_COLUMNS,
        filled=("unit_price", "quantity"),
        positive=("unit_price", "quantity"),
        known=("order_id", "product_id"),
    ),
}


def validate(tables: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return a validation report with one row per check, and the invalid rows of each table.

    Invalid rows are deduplicated. `copies` holds the number of occurrences, and `failed_checks`
    lists the column, the problem and the number of failing occurrences for each failed check.
    """
    for table in RULES:
        tables.check(table)
    frames = {table: tables.read(table, ALL_COLUMNS) for table in RULES}
    frames_by_key = {
        rules.unique: frames[table]
        for table, rules in RULES.items()
        if rules.unique != ALL_COLUMNS
    }
    key_counts = run_concurrently(
        tables.spark,
        *(partial(_count_keys, frame, key) for key, frame in frames_by_key.items()),
    )
    keys = dict(zip(frames_by_key, key_counts, strict=True))
    results = run_concurrently(
        tables.spark,
        *(
            partial(_validate_table, table, frame, keys)
            for table, frame in frames.items()
        ),
    )
    reports, invalid_frames = zip(*results, strict=True)
    return reduce(DataFrame.unionByName, reports), dict(
        zip(frames, invalid_frames, strict=True)
    )


def _count_keys(frame: DataFrame, key: str) -> Sized:
    return materialize(frame.groupBy(key).count(), repeated="count_if(count > 1)")


def _validate_table(
    table: str, frame: DataFrame, keys: Mapping[str, Sized]
) -> tuple[DataFrame, DataFrame]:
    distinct_rows, failure_count_exprs = _check_distinct_rows(frame, RULES[table], keys)
    failed_checks = f"filter({_checks_array_expr(failure_count_exprs)}, one -> one.bad_rows > 0) AS failed_checks"
    invalid_rows = distinct_rows.filter(
        " OR ".join(f"{count_expr} > 0" for count_expr in failure_count_exprs.values())
    )
    invalid_rows = checkpoint(
        invalid_rows.selectExpr(*map(quote, frame.columns), "copies", failed_checks)
    )

    total_exprs = {
        (
            column,
            problem,
        ): f"coalesce(sum(if(column_name = '{column}' AND problem = '{problem}', bad_rows, 0)), 0)"
        for column, problem in failure_count_exprs
    }
    report = invalid_rows.selectExpr("inline(failed_checks)").agg(
        *aliased_columns(checks=_checks_array_expr(total_exprs))
    )
    return (
        report.selectExpr(
            f"'{table}' AS table_name",
            "inline(checks)",
            f"{frame.count()}L AS total_rows",
        ),
        invalid_rows,
    )


def _check_distinct_rows(
    frame: DataFrame, rules: ValidationRules, keys: Mapping[str, Sized]
) -> tuple[DataFrame, dict[tuple[str, str], str]]:
    """Return the distinct rows and, per (column, problem), a SQL expression counting a row's failing occurrences."""
    distinct_rows = frame.groupBy(*map(quote, frame.columns)).agg(
        *aliased_columns(copies="count(*)")
    )
    failure_conditions = {
        (column, "null"): f"{column} IS NULL" for column in rules.filled
    }
    for column in rules.positive:
        failure_conditions[column, "out_of_range"] = (
            f"{column} IS NOT NULL AND NOT ({column} > 0 AND {is_finite(column)})"
        )
    for column in rules.known:
        distinct_rows = lookup_join(
            distinct_rows,
            keys[column].select(column, f"true AS knows_{column}"),
            [column],
            "left",
            like=frame,
        )
        failure_conditions[column, "unknown"] = (
            f"{column} IS NOT NULL AND knows_{column} IS NULL"
        )
    failure_count_exprs = {
        check: f"if({condition}, copies, 0)"
        for check, condition in failure_conditions.items()
    }

    failure_count_exprs[rules.unique, "repeated"] = "copies - 1"
    if rules.unique != ALL_COLUMNS and keys[rules.unique].totals["repeated"]:
        row_struct = f"struct({quote_all(frame.columns)})"
        first_rows = frame.groupBy(rules.unique).agg(
            *aliased_columns(first_row=f"min({row_struct})", uses="count(*)")
        )
        distinct_rows = lookup_join(
            distinct_rows,
            materialize(first_rows.filter("uses > 1")),
            [rules.unique],
            "left",
            null_safe=True,
            like=frame,
        )
        failure_count_exprs[rules.unique, "repeated"] = (
            f"copies - int(first_row IS NULL OR first_row = {row_struct})"
        )
    return distinct_rows, failure_count_exprs


def _checks_array_expr(failure_count_exprs: Mapping[tuple[str, str], str]) -> str:
    checks = [
        f"struct('{column}' AS column_name, '{problem}' AS problem, {count_expr} AS bad_rows)"
        for (column, problem), count_expr in failure_count_exprs.items()
    ]
    return f"array({', '.join(checks)})"
