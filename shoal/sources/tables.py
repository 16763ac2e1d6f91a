"""Data sources for the sales tables. Jobs get the same validated columns from every source."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoal.errors import SchemaError
from shoal.functions.sql import quote
from shoal.operators.joins import lookup_join
from shoal.operators.staging import collect_stats
from shoal.sources.folders import Folder
from shoal.sources.schemas import (
    ALL_COLUMNS,
    ID,
    MEASURE,
    TEXT,
    STRING_OR_NUMERIC_COLUMNS,
    get_column_types,
    conform_to_schema,
)


class Tables(ABC):
    """Base class for reading the sales tables from a data source."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._id_kinds: dict[str, tuple[str, str]] = {}

    @abstractmethod
    def read(
        self, table: str, *extra_columns: str, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the default columns, or the subset in `only`, plus `extra_columns`. Other columns need not exist."""

    def check(self, table: str, only: Sequence[str] | None = None) -> None:
        """Raise an error if a required column is missing or has the wrong type."""
        self.read(table, only=only)

    @abstractmethod
    def query(self, statement: str, partition_column: str) -> DataFrame:
        """Run a SQL statement on the source's native tables. `partition_column` may be used for parallel reads."""

    @abstractmethod
    def describe(self) -> str:
        """Return a source identifier for logs and metadata. It contains no secrets."""

    def _with_matching_ids(self, table: str, df: DataFrame) -> DataFrame:
        """Reject an ID that is a string in one table and numeric in another, since joins would need an implicit cast."""
        for column, dtype in df.dtypes:
            if column in STRING_OR_NUMERIC_COLUMNS:
                other_table, other_dtype = self._id_kinds.setdefault(
                    column, (table, dtype)
                )
                if other_dtype != dtype:
                    # Tables are opened concurrently, so sort to keep the error message deterministic.
                    (numeric_type, numeric_table), (string_type, string_table) = sorted(
                        [(dtype, table), (other_dtype, other_table)]
                    )
                    raise SchemaError(
                        f"{string_table}.{column} is {string_type}, but {numeric_type} in {numeric_table}"
                    )
        return df


class ParquetTables(Tables):
    """Extracts stored in one directory as `<table>.parquet`, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        super().__init__(spark)
        self.folder = os.fspath(folder).rstrip("/")
        self._schemas = {}

    def read(
        self, table: str, *extra_columns: str, only: Sequence[str] | None = None
    ) -> DataFrame:
        df = conform_to_schema(
            self.load(table),
            table,
            get_column_types(table, *extra_columns, only=only),
            ALL_COLUMNS in extra_columns,
        )
        return self._with_matching_ids(table, df)

    def query(self, statement: str, partition_column: str) -> DataFrame:
        """Run a SQL statement with the tables defined as CTEs, leaving the session's views unchanged."""
        tokens = set(re.findall(r"\w+", statement.lower()))
        files = [
            name
            for name in Folder(self.spark, self.folder).entries()
            if name.endswith(".parquet")
        ]
        tables = [
            name
            for file in files
            if (name := file.removesuffix(".parquet")).lower() in tokens
        ]
        ctes = [
            f"{name} AS (SELECT * FROM parquet.{quote(f'{self.folder}/{name}.parquet')})"
            for name in tables
        ]
        select_sql = f"SELECT * FROM ({statement.strip().rstrip(';')}\n)"
        return self.spark.sql(
            f"WITH {', '.join(ctes)} {select_sql}" if ctes else select_sql
        )

    def describe(self) -> str:
        return self.folder

    def load(self, table: str) -> DataFrame:
        """Load a table's raw Parquet files, caching the inferred schema."""
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        df = reader.parquet(f"{self.folder}/{table}.parquet")
        self._schemas[table] = df.schema
        return df


class WarehouseTables(ParquetTables):
    """A star-schema warehouse with TPC-H names, mapped to the names that the jobs use.

    A product can have multiple suppliers, so `supplier_id` is on each order line instead.
    """

    _RENAMED = {
        "products": (
            "part",
            {"p_partkey": ID, "p_name": TEXT, "p_retailprice": MEASURE},
            [
                "p_partkey AS product_id",
                "p_name AS product_name",
                "p_retailprice AS unit_price",
            ],
        ),
        "suppliers": (
            "supplier",
            {"s_suppkey": ID, "s_name": TEXT},
            ["s_suppkey AS supplier_id", "s_name AS company_name"],
        ),
        "order_headers": (
            "orders",
            {"o_orderkey": ID, "o_custkey": ID},
            ["o_orderkey AS order_id", "o_custkey AS customer_id"],
        ),
        "order_details": (
            "lineitem",
            {
                "l_orderkey": ID,
                "l_partkey": ID,
                "l_suppkey": ID,
                "l_extendedprice": MEASURE,
                "l_quantity": MEASURE,
            },
            [
                "l_orderkey AS order_id",
                "l_partkey AS product_id",
                "l_suppkey AS supplier_id",
                "try_divide(l_extendedprice, l_quantity) AS unit_price",
                "l_quantity AS quantity",
            ],
        ),
    }

    def read(
        self, table: str, *extra_columns: str, only: Sequence[str] | None = None
    ) -> DataFrame:
        if extra_columns or table not in (*self._RENAMED, "customers"):
            raise SchemaError(
                f"The warehouse has no counterpart of {' with '.join([table, *extra_columns])}"
            )
        if table == "customers":
            return self._customers()
        source_table, column_types, rename_exprs = self._RENAMED[table]
        select_exprs = [
            expr
            for expr in rename_exprs
            if only is None or expr.rpartition(" AS ")[2] in only
        ]
        required_types = {
            column: dtype
            for column, dtype in column_types.items()
            if any(column in expr for expr in select_exprs)
        }
        return conform_to_schema(
            self.load(source_table), source_table, required_types
        ).selectExpr(*select_exprs)

    def _customers(self) -> DataFrame:
        customers = conform_to_schema(
            self.load("customer"), "customer", {"c_custkey": ID, "c_nationkey": ID}
        )
        nations = conform_to_schema(
            self.load("nation"), "nation", {"n_nationkey": ID, "n_name": TEXT}
        ).toDF("nation", "country")
        return lookup_join(
            customers.toDF("customer_id", "nation"),
            collect_stats(nations),
            ["nation"],
            "left",
        ).drop("nation")


Source = Tables | str | os.PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return `source` as a `Tables` instance, treating a path as a directory of Parquet extracts."""
    return source if isinstance(source, Tables) else ParquetTables(spark, source)
