"""End-to-end segmentation pipeline: standardize features, select eps and assign cluster labels."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shoal.errors import DataError, SchemaError
from shoal.functions.sql import double, aliased_columns, quote
from shoal.operators.dbscan import (
    RADIUS_TOLERANCE,
    cluster_validated_points,
    label_points,
    validate_parameters,
    search_neighbors,
    with_radius,
)
from shoal.operators.joins import fits_broadcast, lookup_join
from shoal.operators.knee import find_knees
from shoal.operators.scaling import (
    Scale,
    require_numeric,
    standardize_groups,
    z_columns,
)
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.operators.tiles import with_ids

# A selected eps below this is zero up to rounding error: the k-distance curve comes from duplicate points.
MIN_EPS = 1e-9


@dataclass(frozen=True)
class FeatureSpace:
    """The input to every neighbor search: each entity's key, features and z-scores, with a stable `_id`.

    Columns the search does not use, such as names, are stored in `extras` under the same `_id`.
    """

    points: Sized
    key: str
    columns: Sequence[str]
    scale: Scale
    extras: Sized

    @classmethod
    def of(
        cls, entities: DataFrame, key: str, features: Sequence[str], fill: bool = False
    ) -> "FeatureSpace":
        """Standardize a DataFrame with one row per `key`, replacing missing feature values with 0 if `fill` is set."""
        require_numeric(entities, features)
        if key not in entities.columns:
            raise SchemaError(f"Key column {key} is missing")
        indexed = materialize(with_ids(entities))
        scale = Scale.fit(indexed.frame, features, fill)
        extra_cols = [
            column for column in entities.columns if column not in (key, *features)
        ]
        points = indexed.derive(scale.apply(indexed.frame.drop(*extra_cols)))
        return cls(
            points,
            key,
            entities.columns,
            scale,
            indexed.select("_id", *map(quote, extra_cols)),
        )

    def described(self, points: DataFrame, *result_cols: str) -> DataFrame:
        """Return the original entity columns and `result_cols` for the given points."""
        extras = self.extras.frame
        point_cols = [column for column in self.columns if column not in extras.columns]
        df = points.select("_id", *map(quote, [*point_cols, *result_cols]))
        if len(point_cols) < len(self.columns):
            df = df.join(
                broadcast(extras) if fits_broadcast(self.extras) else extras, "_id"
            )
        return df.select(*map(quote, [*self.columns, *result_cols]))

    def require_rows(self, min_rows: int) -> None:
        """Raise if there are fewer than `min_rows` entities."""
        if self.points.rows < min_rows:
            raise DataError(
                f"At least {min_rows} rows of {self.key} are needed, but there are {self.points.rows}"
            )

    def neighbors(self, k: int) -> Sized:
        """Return each point with its k nearest neighbors in `_near`, starting with itself or a duplicate."""
        validate_parameters(None, k)
        self.require_rows(k)
        return search_neighbors(self.points, self.scale.columns, k)

    def sites(self, k: int) -> Sized:
        """Return each distinct point with its minimum `_id`, row count `copies` and squared k-distance `core2`."""
        aggs = aliased_columns(
            _id="min(_id)", copies="count(*)", core2=f"min(_near[{k - 1}].dist2)"
        )
        return materialize(
            self.neighbors(k).frame.groupBy(*map(quote, self.scale.columns)).agg(*aggs)
        )


@dataclass(frozen=True)
class Segmentation:
    """A clustering result. `space.points` holds the entities with z-scores, `cluster` and `role`."""

    space: FeatureSpace
    min_samples: int
    eps: float
    method: str

    @property
    def points(self) -> DataFrame:
        """The keys and features with their z-scores, `cluster` and `role`."""
        return self.space.points.frame

    @property
    def labelled(self) -> DataFrame:
        """The entities with their original columns, plus `cluster`."""
        return self.space.described(self.points, "cluster")

    @property
    def facts(self) -> dict:
        """The run's parameters and counts, for logging and metadata."""
        parameters = {
            "min_samples": self.min_samples,
            "eps": self.eps,
            "method": self.method,
        }
        return {
            "n_entities": self.space.points.rows,
            **self.space.points.totals,
            **parameters,
        }

    def labels(self, label_col: str = "cluster") -> Sized:
        """Return a lookup table from entity key to cluster label."""
        return self.space.points.select(
            quote(self.space.key), f"cluster AS {quote(label_col)}"
        )


def k_distances(neighbors: Sized, k: int) -> Sized:
    """Return each point's `_group` and `k_distance` from a neighbor search result."""
    return neighbors.select("_group", f"sqrt(get(_near, {k - 1}).dist2) AS k_distance")


def choose_eps(space: FeatureSpace, min_samples: int) -> DataFrame:
    """Select eps using `find_knees`, returning one row with `n_entities`, `position`, `eps` and `method`."""
    return find_knees(
        k_distances(space.neighbors(min_samples), min_samples)
    ).frame.drop("_group")


def segment(
    space: FeatureSpace,
    min_samples: int,
    eps: float | None = None,
    require_knee: bool = False,
) -> Segmentation:
    """Cluster the entities with DBSCAN.

    `eps` defaults to the distance at the knee of the k-distance curve, with k equal to `min_samples`.
    If there is no knee, fall back to the mean distance, or raise if `require_knee` is set.
    """
    validate_parameters(eps, min_samples)
    if eps is None:
        neighbors = space.neighbors(min_samples)
        eps, method = (
            find_knees(k_distances(neighbors, min_samples))
            .frame.select("eps", "method")
            .first()
        )
        if require_knee and method != "knee":
            raise DataError(
                f"The k-distance curve of {space.key} has no knee; pass an eps of your own"
            )
        if eps < MIN_EPS:
            raise DataError(
                f"The chosen eps for {space.key} is 0, as too many rows are equal; pass an eps of your own"
            )
        labelled = label_points(
            with_radius(neighbors.frame, eps),
            space.key,
            space.scale.columns,
            min_samples,
        )
    else:
        method = "given"
        labelled = cluster_validated_points(
            space.points, space.key, space.scale.columns, eps, min_samples
        )
    return Segmentation(replace(space, points=labelled), min_samples, eps, method)


def segment_groups(
    entities: DataFrame,
    key: str,
    features: Sequence[str],
    group_cols: Sequence[str],
    min_samples: int,
    fill: bool = False,
) -> DataFrame:
    """Append `eps` and `cluster`, with scaling, eps selection and cluster numbering done per group.

    All groups share the same Spark jobs, regardless of group count or skew. A group with fewer than
    `min_samples` rows, or an eps of 0, gets nulls instead of failing the whole run.
    """
    validate_parameters(None, min_samples)
    indexed = materialize(with_ids(entities))
    coordinates = z_columns(features)
    scaled = indexed.derive(
        checkpoint(standardize_groups(indexed.frame, features, group_cols, fill))
    )
    neighbors = search_neighbors(scaled, coordinates, min_samples)

    distances = k_distances(neighbors, min_samples)
    knees = find_knees(
        distances.derive(distances.frame.filter("k_distance IS NOT NULL"))
    )
    valid_knees = knees.frame.filter(f"eps >= {double(MIN_EPS)}")
    radii = knees.derive(
        valid_knees.selectExpr(
            "_group", "eps", f"eps * {double(RADIUS_TOLERANCE)} AS _radius"
        )
    )
    points = lookup_join(neighbors.frame, radii, ["_group"], "left")
    if not fits_broadcast(radii):
        # Labelling reads the points several times, so checkpoint to avoid recomputing the shuffle join.
        points = checkpoint(points)

    output_cols = [*map(quote, entities.columns), "eps"]
    labelled = label_points(
        points.filter("eps IS NOT NULL"), key, coordinates, min_samples
    ).frame
    skipped = points.filter("eps IS NULL").select(*output_cols)
    return labelled.select(*output_cols, "cluster").unionByName(
        skipped, allowMissingColumns=True
    )
