"""Multi-probe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A vector is rotated by three rounds of random sign flips and fast Hadamard transforms, and hashed to the nearest
signed axis. Several hashes and a salt identify its *home* bucket in a table. It also *probes* buckets where one hash
is replaced by the second-nearest axis. Two vectors *collide* if they share a home bucket or one probes the other's.
"""

import math
from dataclasses import dataclass

import numpy as np

SKETCH_WORDS = 8

_ROTATION_ROUNDS = 3
_MIN_DIMENSION = 64
# The odd multiplier used in Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# The Hamming distance between sketches exceeds its mean by this many standard deviations for about 1 in 100,000 pairs.
_SKETCH_DEVIATIONS = 4.5


@dataclass(frozen=True)
class CrossPolytope:
    """A cross-polytope LSH family. More hashes per table make buckets smaller; more tables improve recall."""

    n_tables: int = 10
    hashes_per_table: int = 4
    n_probes: int = 3
    seed: int = 0

    @property
    def buckets_per_table(self) -> int:
        """Number of buckets per vector in each table: the home bucket plus the probes."""
        return 1 + min(self.n_probes, self.hashes_per_table)

    @property
    def n_buckets(self) -> int:
        """Number of buckets per vector across all tables."""
        return self.n_tables * self.buckets_per_table

    def refined(self) -> "CrossPolytope":
        """Return a new family with much smaller buckets and enough tables that a pair at cosine 0.98 still collides."""
        n_tables = math.ceil(2.6 * self.n_tables)
        return CrossPolytope(
            n_tables, self.hashes_per_table + 4, self.n_probes + 2, self.seed + 1
        )

    def buckets(self, vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the home bucket, then the probed buckets, per vector and table. Only vectors with equal salts collide."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        tables = []
        for _ in range(self.n_tables):
            rotated = _apply_random_rotations(vectors, self.hashes_per_table, rng)
            # Each vertex of each polytope has a random code, and a bucket id is the sum of its vertices' codes.
            codes = rng.integers(
                2**63,
                size=(self.hashes_per_table, 2 * rotated.shape[-1]),
                dtype=np.uint64,
            )
            (best, best_score), (second, second_score) = _pop_nearest_axis(
                rotated
            ), _pop_nearest_axis(rotated)
            best, second = (
                np.take_along_axis(codes, vertices, axis=1)
                for vertices in (best, second)
            )
            probe_indices = np.argsort(best_score - second_score, axis=0)[
                : self.n_probes
            ]
            home_bucket = best.sum(axis=0) + salts.view(np.uint64) * _GOLDEN_RATIO_64
            tables.append(
                np.vstack(
                    [
                        home_bucket,
                        home_bucket
                        + np.take_along_axis(second - best, probe_indices, axis=0),
                    ]
                ).T
            )
        return np.stack(tables, axis=1).view(np.int64)


def compute_sign_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return ``64 * SKETCH_WORDS`` sign bits per rotated vector. The normalized Hamming distance estimates angle / pi."""
    signs = (
        _apply_random_rotations(
            vectors, SKETCH_WORDS, np.random.default_rng(vectors.shape[1])
        )[..., :64]
        > 0
    )
    return np.packbits(signs, axis=-1).view(np.int64)[..., 0].T


def max_hamming_distance(min_cosine: float) -> int:
    """Return the maximum Hamming distance to allow between the sign sketches of two vectors at ``min_cosine``."""
    n_bits = 64 * SKETCH_WORDS
    flip_prob = math.acos(max(-1.0, min(min_cosine, 1.0))) / math.pi
    return (
        math.ceil(
            n_bits * flip_prob
            + _SKETCH_DEVIATIONS * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
        )
        + 1
    )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = np.divide(values, np.sqrt(len(values), dtype=values.dtype), order="C")
    buffer, n_groups = np.empty_like(result), 1
    while n_groups < len(values):
        (low, high), (sums, differences) = (
            array.reshape(n_groups, 2, -1).swapaxes(0, 1) for array in (result, buffer)
        )
        np.add(low, high, out=sums)
        np.subtract(low, high, out=differences)
        result, buffer, n_groups = buffer, result, 2 * n_groups
    return result


def _apply_random_rotations(
    vectors: np.ndarray, n_rotations: int, rng: np.random.Generator
) -> np.ndarray:
    """Zero-pad vectors to a power of two and rotate them randomly. The result is indexed by rotation, vector and axis."""
    input_dim = vectors.shape[1]
    padded_dim = max(_MIN_DIMENSION, 1 << (input_dim - 1).bit_length())
    rotated = np.pad(
        vectors.T.astype(np.float32, order="C"), ((0, padded_dim - input_dim), (0, 0))
    )[:, None, :]
    for signs in rng.choice(
        np.float32([-1, 1]), (_ROTATION_ROUNDS, padded_dim, n_rotations, 1)
    ):
        rotated = hadamard_transform(rotated * signs)
    return np.ascontiguousarray(np.moveaxis(rotated, 0, -1))


def _pop_nearest_axis(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each rotated vector's nearest signed axis and the magnitude of its component along that axis.

    The component is zeroed in place, so the next call returns the second-nearest axis.
    """
    axes = np.abs(rotated).argmax(axis=-1, keepdims=True)
    components = np.take_along_axis(rotated, axes, axis=-1)
    np.put_along_axis(rotated, axes, 0, axis=-1)
    return (2 * axes + (components < 0))[..., 0], np.abs(components)[..., 0]
