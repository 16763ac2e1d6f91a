"""Expected job results for a directory of tables, computed with DuckDB and the brute-force algorithms."""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from shoal.plans import plain_sql
from tests.support import brute_force
from tests.support.tables import to_sorted_table, to_matrix

ORDER_FEATURES_SQL = """
SELECT order_id, coalesce(sum(unit_price * quantity), 0) AS amount, coalesce(sum(quantity), 0) AS units,
       count(DISTINCT product_id) AS product_count
FROM {lines} GROUP BY order_id
"""


@dataclass(frozen=True)
class ClusteringResult:
    """A feature table sorted by key, with its standardized points and cluster labels."""

    entities: pa.Table
    values: np.ndarray
    points: np.ndarray
    eps: float
    method: str
    labels: np.ndarray
    roles: np.ndarray

    @classmethod
    def of(cls, entities, key_col, feature_count, min_samples, eps=None):
        """Run DBSCAN on the last `feature_count` columns of a table, treating missing values as 0."""
        entities = to_sorted_table(entities, key_col)
        values = np.nan_to_num(
            to_matrix(entities, entities.column_names[-feature_count:])
        )
        points = brute_force.z_scores(values)
        eps, method = (
            brute_force.choose_eps(points, min_samples)
            if eps is None
            else (eps, "given")
        )
        return cls(
            entities,
            values,
            points,
            eps,
            method,
            *brute_force.dbscan(points, eps, min_samples),
        )

    @property
    def table(self):
        return self.entities.append_column("cluster", [self.labels])

    def assign(self, values):
        is_core = self.roles == "core"
        points = brute_force.z_scores(np.nan_to_num(values), self.values)
        return brute_force.lowest_within(
            points, self.points[is_core], self.labels[is_core], self.eps
        )


def cluster_by_group(entities, group_col, key_col, feature_count, min_samples):
    """Cluster each group independently and return the table with `eps` and `cluster` columns added."""
    groups = entities[group_col].to_pylist()
    group_tables = []
    for group in set(groups):
        table = to_sorted_table(
            entities.filter([value == group for value in groups]), key_col
        )
        eps = labels = [None] * len(table)
        if (
            len(table) >= min_samples
            and (
                fit := ClusteringResult.of(table, key_col, feature_count, min_samples)
            ).eps
            >= 1e-9
        ):
            eps, labels = [fit.eps] * len(table), fit.labels
        table = table.append_column("eps", pa.array(eps, pa.float64()))
        group_tables.append(
            table.append_column("cluster", pa.array(labels, pa.int64()))
        )
    return pa.concat_tables(group_tables)


class ExpectedResults:
    def __init__(self, data_dir):
        self._database = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")

    def sql(self, statement, **tables):
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(statement).to_arrow_table()

    @cached_property
    def products(self):
        return ClusteringResult.of(
            self.sql(plain_sql.PRODUCT_FEATURES_SQL), "product_id", 4, 5
        )

    @cached_property
    def suppliers(self):
        return ClusteringResult.of(
            self.sql(plain_sql.SUPPLIER_FEATURES_SQL), "supplier_id", 4, 2
        )

    @cached_property
    def countries(self):
        return ClusteringResult.of(
            self.sql(plain_sql.COUNTRY_FEATURES_SQL), "country", 3, 3
        )

    @cached_property
    def products_by_year(self):
        return cluster_by_group(
            self.sql(plain_sql.YEARLY_PRODUCT_FEATURES_SQL),
            "order_year",
            "product_id",
            4,
            5,
        )
