"""Principal component analysis (PCA) for visualising all features in a 2D chart."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shoal.functions.sql import double, aliased_columns, quote
from shoal.operators.segmentation import FeatureSpace

# Each component's sign is chosen so that its first loading above this magnitude is positive.
SIGN_LOADING_THRESHOLD = 0.1


@dataclass(frozen=True)
class Projection:
    """The leading principal components, as unit `directions` over the coordinate columns, and their variances."""

    coordinates: list[str]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained_share: float | None

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the component scores `pc1`, `pc2`, etc. and the explained variance ratio, `explained_share`."""
        scores = {}
        for component, direction in enumerate(self.directions, start=1):
            terms = zip(direction, self.coordinates, strict=True)
            scores[f"pc{component}"] = " + ".join(
                f"{double(weight)} * {quote(column)}" for weight, column in terms
            )
        share_sql = (
            "double(null)"
            if self.explained_share is None
            else double(self.explained_share)
        )
        return df.select("*", *aliased_columns(**scores, explained_share=share_sql))


def fit_projection(space: FeatureSpace, components: int = 2) -> Projection:
    """Fit the leading principal components, computing the covariance matrix in a single aggregation."""
    columns = [quote(column) for column in space.scale.columns]
    covariance_sql = ", ".join(
        f"coalesce(covar_pop({a}, {b}), 0D)" for a in columns for b in columns
    )
    row = space.points.frame.agg(
        *aliased_columns(entries=f"array({covariance_sql})")
    ).first()
    covariance = np.reshape(row.entries, (len(columns), len(columns)))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_eigenvalues = eigenvalues[::-1][:components]
    directions = eigenvectors.T[::-1][:components]
    signs = [
        np.sign(direction[np.argmax(np.abs(direction) > SIGN_LOADING_THRESHOLD)])
        for direction in directions
    ]
    explained_share = (
        float(top_eigenvalues.sum() / np.trace(covariance))
        if covariance.any()
        else None
    )
    return Projection(
        space.scale.columns,
        directions * np.array(signs)[:, None],
        top_eigenvalues,
        explained_share,
    )
