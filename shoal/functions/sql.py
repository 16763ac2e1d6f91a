"""Spark SQL expression builders shared across operators."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

OUTLIER = -1
CLUSTER_LABEL = f"if(cluster = {OUTLIER}, 'Outliers', concat('Cluster ', cluster))"
ORDER_MONTH = "trunc(to_date(order_date), 'month')"
ORDER_YEAR = "year(order_date)"
LINE_AMOUNT = "unit_price * quantity"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, names))


def double(value: float) -> str:
    """Format a finite number as a full-precision double literal."""
    return f"({float(value)!r}D)"


def timestamp_literal(timestamp: str | datetime) -> str:
    """Format a date, datetime or ISO string as a `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(timestamp))}'"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using each keyword as the alias."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, NaN and positive or negative infinity."""
    return f"coalesce(abs({value}) < double('infinity'), false)"


def nan_to_null(value: str) -> str:
    """Cast the value to double and replace NaN with null so that aggregates skip it."""
    return f"nanvl(double({value}), null)"


def round_half_even(value: str, decimals: int) -> str:
    """Round the scaled floating-point value half to even, matching NumPy and pandas."""
    return f"rint(({value}) * {10**decimals}D) / {10**decimals}D"


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Build an expression for the squared Euclidean distance between two lists of coordinates."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )


def in_sample(key: str, fraction: float) -> str:
    """Build a predicate that deterministically samples about `fraction` of the keys by hash."""
    return f"xxhash64({key}) <= {double((2 * fraction - 1) * 2.0**63)}"
