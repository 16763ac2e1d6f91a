"""Sums and counts used to compute means. Unlike means, they are additive and can be re-aggregated."""

from collections.abc import Iterable

from pyspark.sql import Column

from shoal.functions.sql import LINE_AMOUNT, aliased_columns

PRICE_TOTALS = {"price_sum": "sum(unit_price)", "price_count": "count(unit_price)"}
QUANTITY_TOTALS = {"quantity_sum": "sum(quantity)", "quantity_count": "count(quantity)"}
AMOUNT_TOTALS = {
    "amount_sum": f"sum({LINE_AMOUNT})",
    "amount_count": f"count({LINE_AMOUNT})",
}

MEAN_PRICE = "try_divide(price_sum, price_count)"
MEAN_QUANTITY = "try_divide(quantity_sum, quantity_count)"
MEAN_AMOUNT = "try_divide(amount_sum, amount_count)"


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return aliased_columns(**{column: f"sum({column})" for column in columns})
