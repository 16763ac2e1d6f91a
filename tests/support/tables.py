"""Build small tables, and compare results regardless of row order."""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoal.sources.schemas import get_column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
EXTRA_COLUMNS = {
    "products": ["category_id"],
    "order_headers": ["order_date", "recorded_at"],
    "order_details": ["recorded_at"],
}

# An unsold product (4), a supplier without products (3), an order without lines (14), a country without orders (Z).
SAMPLE_TABLES = {
    "suppliers": [(1, "North"), (2, "South"), (3, "Idle")],
    "products": [
        (1, "Tea", 1, 10),
        (2, "Jam", 1, 40),
        (3, "Oil", 2, 6),
        (4, "Salt", 1, 100),
    ],
    "customers": [("A", "X"), ("B", "X"), ("C", "Y"), ("D", "Z")],
    "order_headers": [(10, "A"), (11, "A"), (12, "B"), (13, "C"), (14, "B")],
    "order_details": [
        (10, 1, 8, 2),
        (10, 2, 40, 1),
        (11, 1, 10, 4),
        (12, 1, 12, 6),
        (12, 3, 6, 10),
        (13, 3, 5, 20),
    ],
}


def build_source_table(name, rows):
    """Build a source table from rows. Omitted trailing values are null, and timestamps may be ISO strings."""
    columns = {}
    for index, (column, data_type) in enumerate(
        get_column_types(name, *EXTRA_COLUMNS.get(name, [])).items()
    ):
        values = [row[index] if index < len(row) else None for row in rows]
        if data_type == "timestamp_ntz":
            values = [value and datetime.fromisoformat(value) for value in values]
        columns[column] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(data_dir, **tables):
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_source_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def create_points_df(spark, points, **columns):
    """Return a randomly ordered DataFrame with a zero-based `id`, and its coordinate column names (`x0`, `x1`, ...)."""
    points = np.asarray(points, dtype=float).reshape(len(points), -1)
    coordinates = {f"x{axis}": values for axis, values in enumerate(points.T)}
    table = pa.table({"id": np.arange(len(points)), **coordinates, **columns})
    return spark.createDataFrame(
        table.take(np.random.default_rng(0).permutation(len(table)))
    ), list(coordinates)


def generate_edge_case_points(seed, count=300, dimensions=3):
    """Generate blobs of widely varying density, a lattice with ties, and outliers; a third duplicate one point."""
    rng = np.random.default_rng(seed)
    group_size = count // 9
    blobs = [
        rng.normal(rng.uniform(-3, 3, dimensions), stddev, (group_size, dimensions))
        for stddev in (0.01, 0.1, 0.3, 1)
    ]
    lattice = rng.integers(0, 4, (group_size, dimensions)) / 4
    outliers = rng.standard_cauchy((group_size, dimensions)) * 5
    return rng.permutation(
        np.vstack(
            [
                *blobs,
                lattice,
                outliers,
                np.tile(blobs[2][0], (count - 6 * group_size, 1)),
            ]
        )
    )


def to_sorted_table(result, *sort_cols):
    """Return the result as an Arrow table sorted by `sort_cols`, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.sort_by(
        [(column, "ascending") for column in sort_cols], null_placement="at_start"
    )


def to_matrix(table, columns):
    return np.column_stack(
        [table[column].to_numpy().astype(float) for column in columns]
    )


def collect_sorted_rows(result):
    """Collect the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_result_equal(actual, expected):
    """Assert that `actual` matches a list of rows, or a table whose column names and types must also match."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, pa.Table):
        actual_schema, expected_schema = (
            [(field.name, field.type) for field in table.schema]
            for table in (actual, expected)
        )
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows = collect_sorted_rows(actual)
    expected = (
        collect_sorted_rows(expected)
        if isinstance(expected, pa.Table)
        else _sort_rows(expected)
    )
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}: {actual_rows[:9]}"
    for actual_row, expected_row in zip(actual_rows, expected, strict=True):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows):
    def to_sort_key(value):
        return (
            f"{round(value, 6) + 0:.9g}"
            if isinstance(value, (int, float))
            else repr(value)
        )

    return sorted(rows, key=lambda row: [to_sort_key(value) for value in row])


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
