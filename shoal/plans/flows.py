"""Predefined segmentation flows: source tables, features and clustering parameters."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoal.features.orders import (
    ORDER_FEATURES,
    PATTERN_FEATURES,
    WHOLE_ORDER_FEATURES,
    country_features,
    country_order_features,
    customer_features,
    order_features,
)
from shoal.features.products import PRODUCT_FEATURES, product_features
from shoal.features.suppliers import (
    SUPPLIER_FEATURES,
    SUPPLIER_SALES_FEATURES,
    supplier_features,
    supplier_features_by_line,
    supplier_sales_features,
)
from shoal.operators.dbscan import validate_parameters
from shoal.operators.segmentation import FeatureSpace, Segmentation, segment
from shoal.session import run_concurrently
from shoal.sources.store import Change, Store
from shoal.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Flow:
    """A segmentation pipeline. `build` takes the `tables` in order and returns one row per `key`.

    Only `product_columns` are read from the products table.
    """

    name: str
    tables: Sequence[str]
    build: Callable[..., DataFrame]
    key: str
    features: Sequence[str]
    min_samples: int
    fill: bool = False
    require_knee: bool = False
    product_columns: Sequence[str] = ("product_id",)

    def check(self, tables: Tables) -> None:
        """Validate the source schemas, raising if a required column is missing or has the wrong type."""
        for table in self.tables:
            tables.check(table, self._columns_of(table))

    def read(self, tables: Tables) -> list[DataFrame]:
        """Read and validate the required columns of each table. Tables are listed and opened concurrently."""
        read_tasks = [
            partial(tables.read, table, only=self._columns_of(table))
            for table in self.tables
        ]
        return run_concurrently(tables.spark, *read_tasks)

    def entities(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read and validate the source tables, then build the feature table."""
        return self.build(*self.read(open_tables(spark, source)))

    def space(self, entities: DataFrame) -> FeatureSpace:
        """Build the scaled feature space from this flow's feature table."""
        return FeatureSpace.of(entities, self.key, self.features, self.fill)

    def fit(
        self,
        entities: DataFrame,
        eps: float | None = None,
        min_samples: int | None = None,
    ) -> Segmentation:
        """Scale this flow's feature table and cluster it with DBSCAN."""
        min_samples = self.min_samples if min_samples is None else min_samples
        validate_parameters(eps, min_samples)
        segmentation = segment(
            self.space(entities), min_samples, eps, self.require_knee
        )
        log.info("Segmented %s: %s", self.name, segmentation.facts)
        return segmentation

    def run(
        self,
        spark: SparkSession,
        source: Source,
        eps: float | None = None,
        min_samples: int | None = None,
    ) -> Segmentation:
        """Build the feature table from a source and segment it."""
        return self.fit(self.entities(spark, source), eps, min_samples)

    def publish(
        self,
        segmentation: Segmentation,
        output: str | None,
        extra_tables: Mapping[str, Change | DataFrame],
    ) -> Store:
        """Publish the labelled entities as `labels`, along with `extra_tables` and the segmentation metadata."""
        store = Store.at(segmentation.points.sparkSession, output, self.name)
        store.commit(
            {"labels": segmentation.labelled, **extra_tables}, **segmentation.facts
        )
        log.info("Published %s at %s", ", ".join(store.tables), store.location)
        return store

    def _columns_of(self, table: str) -> Sequence[str] | None:
        return self.product_columns if table == "products" else None


PRODUCTS = Flow(
    name="products",
    tables=("products", "order_details", "order_headers"),
    build=product_features,
    key="product_id",
    features=PRODUCT_FEATURES,
    min_samples=5,
    fill=True,
    require_knee=True,
    product_columns=("product_id", "product_name"),
)
SUPPLIERS = Flow(
    name="suppliers",
    tables=("suppliers", "products", "order_details"),
    build=supplier_features,
    key="supplier_id",
    features=SUPPLIER_FEATURES,
    min_samples=2,
    product_columns=("product_id", "supplier_id", "unit_price"),
)
COUNTRIES = Flow(
    name="countries",
    tables=("customers", "order_headers", "order_details"),
    build=country_features,
    key="country",
    features=PATTERN_FEATURES,
    min_samples=3,
    require_knee=True,
)
ORDERS = Flow(
    name="orders",
    tables=("order_details",),
    build=order_features,
    key="order_id",
    features=ORDER_FEATURES,
    min_samples=3,
)

SUPPLIERS_BY_LINE = replace(
    SUPPLIERS, name="suppliers_by_line", build=supplier_features_by_line
)
SUPPLIERS_BY_SALES = replace(
    SUPPLIERS,
    name="suppliers_by_sales",
    tables=(*SUPPLIERS.tables, "order_headers"),
    build=supplier_sales_features,
    features=SUPPLIER_SALES_FEATURES,
    product_columns=("product_id", "supplier_id"),
)
COUNTRIES_PER_ORDER = replace(
    COUNTRIES,
    name="countries_per_order",
    build=country_order_features,
    features=WHOLE_ORDER_FEATURES,
    require_knee=False,
)
CUSTOMERS = replace(
    COUNTRIES,
    name="customers",
    build=customer_features,
    key="customer_id",
    fill=True,
    require_knee=False,
)

MAIN_FLOWS = {flow.name: flow for flow in (PRODUCTS, SUPPLIERS, COUNTRIES)}
