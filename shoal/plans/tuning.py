"""Individual segmentation steps, plus diagnostics for tuning and validating parameters."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shoal.features.products import PRODUCT_FEATURES
from shoal.functions.sql import aliased_columns
from shoal.operators.approximate import (
    SAMPLE_ROWS,
    approximate_dbscan,
    approximate_neighbor_counts,
    sampled_k_distances,
)
from shoal.operators.dbscan import validate_parameters, sweep_dbscan_parameters
from shoal.operators.distributions import describe_features
from shoal.operators.knee import find_knees, k_distance_curve
from shoal.operators.scaling import (
    prepare_features,
    require_unique,
    standardize,
    standardize_robust,
)
from shoal.operators.segmentation import FeatureSpace, choose_eps, k_distances, segment
from shoal.plans.flows import MAIN_FLOWS, PRODUCTS, SUPPLIERS, Flow
from shoal.session import run_concurrently
from shoal.sources.tables import Source, open_tables


def prepared_products(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the product features and cast them to double, filling missing values with zero."""
    return prepare_features(
        PRODUCTS.entities(spark, source), "product_id", PRODUCT_FEATURES
    )


def standardized_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the z-scores used as each product's coordinates in all distance-based jobs."""
    return standardize(prepared_products(spark, source), PRODUCT_FEATURES).drop(
        *PRODUCT_FEATURES
    )


def robustly_scaled_products(spark: SparkSession, source: Source) -> DataFrame:
    """Scale the product features by median and quartiles, so a single best seller cannot distort the scale."""
    return standardize_robust(prepared_products(spark, source), PRODUCT_FEATURES).drop(
        *PRODUCT_FEATURES
    )


def product_neighbor_distances(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return each product's exact distances to its k nearest neighbors; rank 1 is the product itself."""
    neighbors = (
        _build_feature_space(spark, source)
        .neighbors(k)
        .frame.selectExpr("product_id", "posexplode(_near) AS (place, point)")
    )
    return neighbors.selectExpr(
        "product_id", "place + 1 AS rank", "sqrt(point.dist2) AS distance"
    )


def product_distance_curve(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Build the sorted k-distance curve used to choose `eps` for products."""
    return k_distance_curve(
        k_distances(_build_feature_space(spark, source).neighbors(k), k)
    )


def product_knee(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Find the knee (density cutoff) of the product k-distance curve. Returns no rows if there is no knee."""
    return (
        choose_eps(_build_feature_space(spark, source), k)
        .filter("method = 'knee'")
        .selectExpr("position", "eps AS k_distance")
    )


def estimate_eps(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate `eps` for products, suppliers and countries from the knee, falling back to the mean k-distance."""
    tables = open_tables(spark, source)

    def estimate_flow_eps(flow: Flow) -> DataFrame:
        estimate = choose_eps(
            _build_feature_space(spark, tables, flow), flow.min_samples
        )
        return estimate.selectExpr(
            f"'{flow.name}' AS flow",
            f"{flow.min_samples} AS min_samples",
            "* EXCEPT (position)",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(estimate_flow_eps, flow) for flow in MAIN_FLOWS.values())
        ),
    )


def estimate_eps_sampled(
    spark: SparkSession, source: Source, k: int = 5, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Estimate `eps` for products from a sample's k-distance curve, searching the full dataset for neighbors."""
    space = _build_feature_space(spark, source)
    estimate = find_knees(sampled_k_distances(space, k, sample_rows)).frame
    count_exprs = (
        f"{k} AS min_samples",
        f"{space.points.rows}L AS n_entities",
        "n_entities AS n_sampled",
    )
    return estimate.selectExpr(*count_exprs, "eps", "method")


def estimate_core_radii(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    percents: tuple[int, ...] = (50, 75, 90, 95),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Use a sample to estimate the radii at which the given percentages of products are core points."""
    space = _build_feature_space(spark, source)
    percentile_structs = ", ".join(
        f"struct({percent} AS percent, {space.points.rows}L AS n_entities, "
        f"percentile_approx(k_distance, {percent / 100}) AS eps)"
        for percent in percents
    )
    sample = sampled_k_distances(space, k, sample_rows).frame
    return sample.agg(*aliased_columns(rows=f"array({percentile_structs})")).selectExpr(
        "inline(rows)"
    )


def cluster_products(
    spark: SparkSession, source: Source, eps: float = 0.05, min_samples: int = 5
) -> DataFrame:
    """Cluster products with the given `eps` and label each as a core, border or outlier point."""
    validate_parameters(eps, min_samples)
    space = _build_feature_space(spark, source)
    require_unique(space.points.frame, "product_id")
    return segment(space, min_samples, eps).points.select(
        "product_id", "cluster", "role"
    )


def cluster_products_approx(
    spark: SparkSession, source: Source, eps: float = 0.1, min_samples: int = 5
) -> DataFrame:
    """Cluster very dense product data faster with approximate DBSCAN; the radius may exceed `eps` by up to 10%."""
    return approximate_dbscan(_build_feature_space(spark, source), eps, min_samples)


def product_neighbor_counts(
    spark: SparkSession, source: Source, radius: float = 0.1
) -> DataFrame:
    """Count each product's neighbors within `radius`, with a 10% tolerance on the radius."""
    return approximate_neighbor_counts(_build_feature_space(spark, source), radius)


def supplier_parameter_sweep(
    spark: SparkSession,
    source: Source,
    radii: tuple[float, ...] = (0.05, 0.1, 0.25, 0.75),
    thresholds: tuple[int, ...] = (2, 3, 5),
) -> DataFrame:
    """Evaluate the supplier segmentation's sensitivity to the radius and the density threshold."""
    space = _build_feature_space(spark, source, SUPPLIERS)
    return sweep_dbscan_parameters(
        space.points.frame, "supplier_id", space.scale.columns, radii, thresholds
    )


def feature_diagnostics(spark: SparkSession, source: Source) -> DataFrame:
    """Report the scale of each feature and whether a single entity dominates it."""
    tables = open_tables(spark, source)
    stats_dfs = [
        describe_features(
            flow.entities(spark, tables), flow.features, flow.fill
        ).selectExpr(f"'{name}' AS flow", "*")
        for name, flow in MAIN_FLOWS.items()
    ]
    return reduce(DataFrame.union, stats_dfs)


def _build_feature_space(
    spark: SparkSession, source: Source, flow: Flow = PRODUCTS
) -> FeatureSpace:
    return flow.space(flow.entities(spark, source).select(flow.key, *flow.features))
