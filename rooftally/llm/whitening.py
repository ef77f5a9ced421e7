"""PCA whitening: centre embeddings, rotate them onto their principal axes and scale each axis to unit variance.

Embeddings tend to share a few high-variance directions that dominate cosine similarity. The scatter matrix of the centred
vectors is computed as a product of MLlib block matrices, and only that small square matrix is collected to the driver
for eigendecomposition. A second multiplication, by the whitening matrix, projects the rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.row_blocks import BlockSizes, RowBlocks
from rooftally.llm.tables import pack_columns, unpacked
from rooftally.llm.vectors import is_finite
from rooftally.sources.files import Folder

# Above this magnitude, summing the squares of many components could overflow.
_MAX_COMPONENT_MAGNITUDE = 1e140
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    Attributes:
        n_vectors: the number of distinct training vectors.
        sums: their element-wise sum, which is exact for integers up to 2**53.
        matrix: one column per component, holding its unit eigenvector divided by the standard deviation along it.
        explained: each component's explained variance ratio, in descending order.
        identity_error: the maximum absolute difference between the whitened training covariance and the identity.
    """

    n_vectors: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model losslessly so that new vectors can be projected into the same space. Fails if one already exists."""
        Folder(spark, model_dir).commit_json(
            _MODEL_FILE,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Whitening":
        """Load the model saved in ``model_dir``."""
        saved = Folder(spark, model_dir).read_json(_MODEL_FILE)
        sums = np.array(saved["sums"])
        explained = np.array(saved["explained"])
        matrix = np.reshape(saved["matrix"], (len(sums), len(explained)))
        return cls(saved["n_vectors"], sums, matrix, explained, saved["identity_error"])


def fit_whitening(
    embeddings: DataFrame,
    n_components: int | None = None,
    block_sizes: BlockSizes = BlockSizes(),
) -> Whitening:
    """Fit the top ``n_components`` (default: all) to the distinct ``embedding`` values, using population covariance.

    Vectors are deduplicated so that repeats cannot bias the axes. A vector is excluded if it is null or empty, or has
    a component that is null, non-finite or beyond 1e140. If dimensions differ, the most common is used, with ties going
    to the larger. Each axis is signed so that its largest-magnitude entry is positive; axes of equal variance have no
    defined order. A zero-variance axis maps everything to 0, which gives an ``identity_error`` of 1. Other columns are
    ignored. If there are no valid vectors, the model has no components.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("There must be at least one component")
    vectors = embeddings.select(_valid_embedding().alias("vector")).filter(
        F.size("vector") > 0
    )
    dimension_counts = (
        vectors.groupBy(F.size("vector").alias("dimension"))
        .count()
        .sort(F.desc("count"), F.desc("dimension"))
    )
    if (most_common := dimension_counts.first()) is None:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)

    distinct_vectors = vectors.filter(
        F.size("vector") == most_common.dimension
    ).distinct()
    blocks = RowBlocks(
        distinct_vectors.select(
            "vector", pack_columns(distinct_vectors, []).alias("row")
        ),
        most_common.dimension,
        block_sizes,
    )
    n_vectors, sums = blocks.n_vectors, blocks.sums()
    matrix, explained = _whitening_matrix(
        blocks.scatter(sums / n_vectors) / n_vectors, n_components
    )
    whitened_cov = blocks.projected_scatter(sums / n_vectors, matrix) / n_vectors
    return Whitening(
        n_vectors,
        sums,
        matrix,
        explained,
        float(np.abs(whitened_cov - np.eye(len(whitened_cov))).max()),
    )


def whiten(
    embeddings: DataFrame, model: Whitening, block_sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Replace each row's ``embedding`` with its whitened components. The input need not be the training data.

    All rows are preserved, including duplicates. Vectors that are invalid for fitting or have the wrong dimension become
    null. Other columns pass through unchanged, nulls included. Empty input gives empty output.
    """
    if not model.n_vectors:
        return embeddings.withColumn("embedding", F.lit(None).cast("ARRAY<DOUBLE>"))
    dimension = len(model.sums)
    passthrough_cols = embeddings.drop("embedding").columns
    vector = F.when(F.size("embedding") == dimension, _valid_embedding()).alias(
        "vector"
    )
    blocks = RowBlocks(
        embeddings.select(
            vector, pack_columns(embeddings, passthrough_cols).alias("row")
        ),
        dimension,
        block_sizes,
    )
    projected = blocks.projected(model.sums / model.n_vectors, model.matrix)
    return projected.select(
        *unpacked("row", passthrough_cols), F.col("vector").alias("embedding")
    )


def _valid_embedding() -> Column:
    return F.when(
        is_finite("embedding", _MAX_COMPONENT_MAGNITUDE),
        F.col("embedding").cast("ARRAY<DOUBLE>"),
    )


def _whitening_matrix(
    covariance: np.ndarray, n_components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitening matrix for the top principal components, and their explained variance ratios."""
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    # Variances below this tolerance are rounding error, which scaling would amplify into noise.
    has_variance = variances > variances[0] * len(covariance) * np.finfo(float).eps
    scales = has_variance / np.sqrt(np.where(has_variance, variances, 1))
    return axes * signs * scales, np.where(has_variance, variances, 0) / (
        np.trace(covariance) or 1
    )
