"""Input table schemas, with schema validation and type casting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from shoal.errors import SchemaError
from shoal.functions.sql import quote

ID = "bigint"
MEASURE = "double"
TEXT = "string"
TIME = "timestamp_ntz"

# Default columns for each table. A job may request a subset.
COLUMNS = {
    "products": {
        "product_id": ID,
        "product_name": TEXT,
        "supplier_id": ID,
        "unit_price": MEASURE,
    },
    "suppliers": {"supplier_id": ID, "company_name": TEXT},
    "customers": {"customer_id": TEXT, "country": TEXT},
    "categories": {"category_id": ID, "category_name": TEXT},
    "order_headers": {"order_id": ID, "customer_id": TEXT},
    "order_details": {
        "order_id": ID,
        "product_id": ID,
        "unit_price": MEASURE,
        "quantity": MEASURE,
    },
    "product_changes": {
        "change_id": ID,
        "product_id": ID,
        "op": TEXT,
        "product_name": TEXT,
        "supplier_id": ID,
        "unit_price": MEASURE,
        "category_id": ID,
        "changed_at": TIME,
    },
    "order_detail_changes": {
        "change_id": ID,
        "order_id": ID,
        "product_id": ID,
        "op": TEXT,
        "unit_price": MEASURE,
        "quantity": MEASURE,
        "changed_at": TIME,
    },
}

# An order line change applies to all lines that match this key.
LINE_KEY = ("order_id", "product_id")

# Optional columns, required only when a job requests them.
EXTRA_COLUMNS = {
    "category_id": ID,
    "company_name": TEXT,
    "order_date": TIME,
    "recorded_at": TIME,
}

# These IDs are strings in some sources and integers in others. They are never cast from one to the other.
STRING_OR_NUMERIC_COLUMNS = ("customer_id",)

# Pass this as an extra column to keep all remaining columns unchanged.
ALL_COLUMNS = "*"

_ACCEPTED_TYPES = {
    ID: (IntegralType,),
    MEASURE: (NumericType,),
    TEXT: (StringType, CharType, VarcharType),
    TIME: (TimestampNTZType, TimestampType, DateType),
}


def get_column_types(
    table: str, *extra_columns: str, only: Sequence[str] | None = None
) -> dict[str, str]:
    """Return the types of a table's default columns (or the subset in `only`) and any extra columns."""
    base_types = {name: COLUMNS[table][name] for name in only or COLUMNS[table]}
    return base_types | {
        name: EXTRA_COLUMNS[name] for name in extra_columns if name != ALL_COLUMNS
    }


def get_schema(table: str, *extra_columns: str, **type_overrides: str) -> str:
    """Return a DDL schema string for a table's default and extra columns, applying `type_overrides`."""
    return ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in (
            get_column_types(table, *extra_columns) | type_overrides
        ).items()
    )


def conform_to_schema(
    df: DataFrame,
    table: str,
    column_types: Mapping[str, str],
    keep_others: bool = False,
) -> DataFrame:
    """Select and cast the given columns. Raises `SchemaError` listing every missing or incompatible column."""
    fields = {field.name.lower(): field for field in df.schema}
    numeric_id_columns = {
        name
        for name in STRING_OR_NUMERIC_COLUMNS
        if name in fields and _is_compatible_type(fields[name].dataType, ID)
    }
    column_types = {
        name: ID if name in numeric_id_columns else sql_type
        for name, sql_type in column_types.items()
    }
    errors = []
    for name, sql_type in column_types.items():
        if name not in fields:
            errors.append(f"{table}.{name} is missing")
        elif not _is_compatible_type(fields[name].dataType, sql_type):
            errors.append(
                f"{table}.{name} is {fields[name].dataType.simpleString()}, expected {sql_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    cast_exprs = [
        f"CAST({quote(fields[name].name)} AS {sql_type}) AS {name}"
        for name, sql_type in column_types.items()
    ]
    passthrough_columns = [
        quote(field.name)
        for name, field in fields.items()
        if keep_others and name not in column_types
    ]
    return df.selectExpr(*cast_exprs, *passthrough_columns)


def _is_compatible_type(actual_type: DataType, expected_type: str) -> bool:
    is_integral_decimal = (
        isinstance(actual_type, DecimalType) and actual_type.scale == 0
    )
    return isinstance(actual_type, _ACCEPTED_TYPES[expected_type]) or (
        expected_type == ID and is_integral_decimal
    )
