"""PCA whitening of embeddings: centre them, project them onto their principal axes, and scale to unit variance.

The centred rows form a distributed ``BlockMatrix``. Its transpose times itself is the scatter matrix, which is small
enough to be decomposed on the driver. A second block multiplication projects the rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from plantlake.llm.row_blocks import BLOCK_BYTES, RowBlocks


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        mean: Mean of the training vectors.
        axes: Unit eigenvectors of the covariance matrix as columns, each with its largest-magnitude entry positive.
        variances: Eigenvalues in descending order. Values indistinguishable from rounding error are set to 0.
        total_variance: Trace of the population covariance matrix (normalised by the number of vectors).
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1.0)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred vectors. Zero-variance components map to 0."""
        return self.axes / np.sqrt(np.where(self.variances > 0, self.variances, np.inf))

    def apply(self, vectors: RowBlocks) -> RowBlocks:
        """Return the same rows with their vectors whitened."""
        return vectors.project(self.mean, self.matrix)


def fit_whitening(vectors: RowBlocks, components: int | None = None) -> WhiteningModel:
    """Fit a whitening model on all vectors, with at most ``components`` axes. Axes of equal variance are arbitrary."""
    covariance = vectors.covariance()
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:components]
    axes = axes[:, ::-1][:, :components]
    tolerance = vectors.width * np.finfo(float).eps
    noise_floor = max(
        variances[0] * tolerance, np.square(vectors.mean * tolerance).sum()
    )
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return WhiteningModel(
        vectors.mean,
        axes * signs,
        np.where(variances > noise_floor, variances, 0.0),
        covariance.trace(),
    )


def covariance_identity_error(whitened: RowBlocks) -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity matrix."""
    return float(np.abs(whitened.covariance() - np.eye(whitened.width)).max())


def whiten(
    df: DataFrame,
    components: int | None = None,
    model: WhiteningModel | None = None,
    block_bytes: int = BLOCK_BYTES,
    vector_col: str = "embedding",
) -> DataFrame:
    """Add ``whitened``: each vector whitened on the first ``components`` principal axes (all by default).

    If no ``model`` is given, one is fitted on the input, including duplicates. Vectors that are null or empty, contain
    a null or non-finite value, or have an unexpected dimension are excluded from the fit and yield null. Zero-variance
    components, as with a single vector, yield 0. ``block_bytes`` limits memory per task and doesn't affect the result.
    """
    vectors = RowBlocks.of(df, vector_col, model and len(model.mean), block_bytes)
    return (
        (model or fit_whitening(vectors, components)).apply(vectors).to_rows("whitened")
    )
