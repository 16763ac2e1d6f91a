"""Learned 64-bit codes whose Hamming distance approximates inner product ranking of the original vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BITS = 64
ROTATION_STEPS = 30


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert numeric lists to a matrix of doubles, zero-padding or truncating each row to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as the signs of a projection rotated by iterative quantisation (Gong and Lazebnik 2011).

    Indexed vectors are first augmented with one coordinate so that all have norm `max_norm`. This reduces maximum
    inner product search to nearest neighbour search on a sphere (Neyshabur and Srebro 2015).
    """

    max_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> "BinaryCoder":
        """Compute the sample's principal components and rotate them to minimise quantisation error."""
        points = _augment_vectors(sample, max_norm)
        centre = points.sum(axis=0) / max(len(points), 1)
        points = points - centre
        directions = np.linalg.eigh(points.T @ points)[1][:, -BITS:]
        projected = points @ directions
        rotation = _nearest_orthonormal(
            np.random.default_rng(0).normal(size=(directions.shape[1], BITS))
        )
        # With far fewer components than bits, optimising the rotation would only produce duplicate bits.
        for _ in range(ROTATION_STEPS if 2 * directions.shape[1] > BITS else 0):
            rotation = _nearest_orthonormal(projected.T @ np.sign(projected @ rotation))
        return cls(max_norm, centre, directions @ rotation)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.centre) - 1

    def encode(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return a signed 64-bit code per vector. Queries are normalised, as their norm does not affect ranking."""
        norms = np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        points = _augment_vectors(vectors, norms if as_queries else self.max_norm)
        return (
            np.packbits((points - self.centre) @ self.projection > 0, axis=1)
            .view(np.int64)
            .ravel()
        )


def hamming_weight(codes: np.ndarray) -> np.ndarray:
    """Count the set bits in each signed 64-bit code."""
    return np.bitwise_count(codes.view(np.uint64)).view(np.int8)


def _augment_vectors(vectors: np.ndarray, norm: float | np.ndarray) -> np.ndarray:
    scaled = vectors / norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _nearest_orthonormal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
