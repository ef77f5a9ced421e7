"""Exact maximum inner product search (MIPS), with one sorted list per anchor cluster (Abuzaid et al., 2019).

Anchors are clustered by direction. A row at angle ``a`` from the centroid of a cluster with angular radius ``r``
scores at most ``|row| cos(a - r)`` per unit of anchor norm. Rows are sorted by this upper bound once per cluster,
and the cluster's anchors scan the list together in batched matrix multiplications. An anchor stops early once the
next bound falls below its current k-th best score, since no later row can enter its top k.

Rows are partitioned into *blocks* and anchors into *tiles*, both of bounded size. A task searches one block for
the clusters in one tile, and only each block's top k results are shuffled for the final merge.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.functions.sql import aliased_columns
from rooftally.llm.arrays import lengths_to_offsets, run_length_encode
from rooftally.llm.vectors import as_matrix, normalise_rows
from rooftally.operators.joins import null_safe_join
from rooftally.operators.partitions import get_shuffle_partitions
from rooftally.sources.scratch import stage

# Exclusive upper bound on the absolute value of any score.
SCORE_LIMIT = 2**62

_CLUSTERING_PASSES = 5
_ANCHORS_PER_PRODUCT = 512
_FIRST_STEP, _LONGEST_STEP = 32, 2_048
# Tolerance added to the bounds, well above the floating-point error in an angle or its cosine.
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class SearchSizes:
    """Block and cluster size settings. These do not affect the result.

    Attributes:
        values_per_block: maximum number of vector components a task holds, applied separately to rows and anchors.
        anchors_per_cluster: mean cluster size. Smaller clusters give tighter bounds but more lists to sort.
    """

    values_per_block: int = 1 << 22
    anchors_per_cluster: int = 128


class Items(NamedTuple):
    """Integer vectors with their ids and dictionary-encoded labels."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> "Items":
        """Return the items at the given indices."""
        return Items(*(column[indices] for column in self))


def find_top_k_in_ranges(
    anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, sizes: SearchSizes
) -> DataFrame:
    """Return the ``k`` highest-scoring rows within each score range of each anchor.

    Args:
        anchors: a subset of ``rows``, each with the same number of ranges, from ``lowest[i]`` to ``highest[i]``.
        rows: non-null columns ``row_no`` (unique), ``vec_id``, ``label``, ``vector`` and ``is_anchor``.
        same_label: if true, search rows with the anchor's label; otherwise search rows with any other label.

    Each result has the anchor's ``row_no``, the ``range_no``, and the match's one-based ``rank``, ``vec_id`` and
    ``score``. Ties go to the smaller id. Rows with the anchor's id or a different dimension are excluded.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    pool_key = F.struct(
        F.size("vector").alias("dimension"), *(["label"] if same_label else [])
    )
    counts = rows.groupBy(pool_key.alias("pool")).agg(
        *aliased_columns(n_rows="count(*)", n_anchors="count_if(is_anchor)")
    )
    rows_per_block = (
        f"greatest({sizes.values_per_block} div greatest(pool.dimension, 16), 1)"
    )
    # Split small pools further for parallelism, as long as the replicated anchors do not outnumber the rows.
    pools = counts.filter("n_anchors > 0").selectExpr(
        "pool",
        "monotonically_increasing_id() AS pool_no",
        f"ceil(n_anchors / {rows_per_block}) AS n_tiles",
        f"greatest(ceil(n_rows / {rows_per_block}), least({n_partitions}, n_rows div n_anchors)) AS n_blocks",
    )
    pools = stage(pools)

    def assign_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        joined_df = null_safe_join(
            df.withColumn("pool", pool_key), pools, ["pool"]
        ).drop("pool")
        return joined_df.withColumn(
            bucket_col, F.pmod(F.xxhash64("row_no"), f"n_{bucket_col}s")
        )

    def replicate_and_group(df: DataFrame, bucket_col: str) -> GroupedData:
        replicated_df = df.withColumn(
            bucket_col, F.expr(f"explode(sequence(0, n_{bucket_col}s - 1))")
        )
        # Each tile-block pair is compute-heavy for its size, so AQE must not coalesce these partitions.
        return replicated_df.repartition(
            n_partitions, "pool_no", "tile", "block"
        ).groupBy("pool_no", "tile", "block")

    def with_clusters(tile: pa.Table) -> pa.Table:
        clusters = cluster_by_direction(
            as_matrix(tile["vector"]), sizes.anchors_per_cluster
        )
        return tile.append_column("cluster", [clusters])

    def search_block(tile: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(tile, block, same_label, k)

    tiles = assign_buckets(anchors, "tile")
    clustered_schema = StructType(list(tiles.schema)).add("cluster", "long")
    tiles = tiles.groupBy("pool_no", "tile").applyInArrow(
        with_clusters, clustered_schema
    )
    cogrouped = replicate_and_group(tiles, "block").cogroup(
        replicate_and_group(assign_buckets(rows, "block"), "tile")
    )
    candidates_df = cogrouped.applyInArrow(
        search_block, "row_no BIGINT, range_no BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("row_no", "range_no").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def cluster_by_direction(vectors: np.ndarray, mean_cluster_size: int) -> np.ndarray:
    """Return each vector's cluster id after a few iterations of spherical k-means."""
    unit_vectors = normalise_rows(vectors).astype(np.float32)
    centroids = np.random.default_rng(0).permutation(unit_vectors)[::mean_cluster_size]
    for _ in range(_CLUSTERING_PASSES):
        nearest = [
            (batch @ centroids.T).argmax(axis=1)
            for batch in _split_anchors(unit_vectors)
        ]
        clusters = np.concatenate(nearest)
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, clusters, unit_vectors)
        centroids = normalise_rows(cluster_sums)
    return clusters


def select_top_k_candidates(rows: Items, k: int) -> Items:
    """Drop duplicates that cannot be in any anchor's top ``k``. ``rows`` must be sorted by id; order is preserved.

    Rows with the same vector and label tie for every anchor, so bounds cannot prune them. Since ties go to the smaller
    id and an anchor excludes only its own id, keeping the first ``k`` rows of each of the first ``k + 1`` ids is enough.
    """
    hash_weights = np.random.default_rng(0).integers(2**63, size=rows.vectors.shape[1])
    # Sort by a dot-product hash to make duplicates adjacent. A collision can only split a group and keep extra rows.
    order = np.lexsort((rows.vectors @ hash_weights, rows.labels))
    vectors, ids, labels = rows.take(order)
    is_group_start = np.append(
        True, (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    )
    is_id_start = is_group_start | np.append(True, ids[1:] != ids[:-1])
    id_rank = np.cumsum(is_id_start)
    positions = np.arange(len(order))
    n_earlier_ids = id_rank - np.maximum.accumulate(id_rank * is_group_start)
    n_earlier_duplicates = positions - np.maximum.accumulate(positions * is_id_start)
    return rows.take(np.sort(order[(n_earlier_ids <= k) & (n_earlier_duplicates < k)]))


class SearchBlock:
    """A block of rows sorted by id, searched one anchor cluster at a time.

    Attributes:
        n_scored: total number of inner products computed across all searches so far.
    """

    def __init__(self, rows: Items, same_label: bool, k: int):
        self._rows = rows
        self._same_label = same_label
        self._n_best = k
        self._doubles = rows.vectors.astype(np.float64)
        self._norms = np.linalg.norm(self._doubles, axis=1)
        self.n_scored = 0

    def upper_bounds(self, anchor_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's score against any anchor in a cluster, per unit of anchor norm."""
        unit_vectors = normalise_rows(anchor_vectors)
        centroid = normalise_rows(unit_vectors.sum(axis=0))
        radius = _cosines_to_angles(unit_vectors @ centroid).max()
        row_angles = _cosines_to_angles(
            self._doubles @ centroid / np.maximum(self._norms, 1)
        )
        return self._norms * (
            np.cos(np.maximum(row_angles - radius - _ROUNDING_MARGIN, 0))
            + _ROUNDING_MARGIN
        )

    def search(
        self, anchors: Items, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one cluster's top-k scores and row indices per anchor and range. Missing results have index -1."""
        bounds = self.upper_bounds(anchors.vectors)
        order = np.argsort(-bounds, kind="stable")
        batches = _split_anchors(np.arange(len(anchors.ids)))
        results = [
            self._walk(
                anchors.take(batch),
                min_scores[batch],
                max_scores[batch],
                order,
                bounds[order],
            )
            for batch in batches
        ]
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def _walk(
        self,
        anchors: Items,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        order: np.ndarray,
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        top_scores = np.full((*min_scores.shape, self._n_best), -SCORE_LIMIT)
        top_indices = np.full(top_scores.shape, -1)
        norms = np.linalg.norm(anchors.vectors, axis=1)
        upper_limits = max_scores.max(axis=1)
        # Doubles are much faster than integers, and exact as long as no sum can exceed 2**53.
        row_vectors = (
            self._doubles
            if norms.max() * self._norms.max() < 2**52
            else self._rows.vectors
        )
        active = np.arange(len(norms))
        start = 0
        step = _FIRST_STEP
        while start < len(order):
            range_thresholds = np.maximum(min_scores, top_scores[:, :, -1])
            anchor_thresholds = np.where(
                range_thresholds <= max_scores, range_thresholds, SCORE_LIMIT
            ).min(axis=1)
            active = active[norms[active] * bounds[start] >= anchor_thresholds[active]]
            if not len(active):
                break
            batch_indices = order[start : start + step]
            scores = (
                anchors.vectors[active].astype(row_vectors.dtype)
                @ row_vectors[batch_indices].T
            )
            self.n_scored += scores.size

            hits = np.nonzero(
                (scores >= anchor_thresholds[active, None])
                & (scores <= upper_limits[active, None])
            )
            anchor_idx = active[hits[0]]
            row_idx = batch_indices[hits[1]]
            hit_scores = scores[hits].astype(np.int64)
            is_eligible = (
                anchors.labels[anchor_idx] == self._rows.labels[row_idx]
            ) == self._same_label
            is_eligible &= anchors.ids[anchor_idx] != self._rows.ids[row_idx]
            in_range = (range_thresholds[anchor_idx] <= hit_scores[:, None]) & (
                hit_scores[:, None] <= max_scores[anchor_idx]
            )
            hit_idx, range_no = np.nonzero(is_eligible[:, None] & in_range)
            _merge_top_k(
                top_scores,
                top_indices,
                anchor_idx[hit_idx] * min_scores.shape[1] + range_no,
                hit_scores[hit_idx],
                row_idx[hit_idx],
            )
            # Start with small batches to raise the thresholds, so that larger batches produce few hits.
            start = start + step
            step = min(2 * step, _LONGEST_STEP)
        return top_scores, top_indices


def _merge_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    list_ids: np.ndarray,
    scores: np.ndarray,
    indices: np.ndarray,
) -> None:
    """Merge candidates in place into the top-k lists given by ``list_ids``. Ties go to the smaller row index."""
    k = top_scores.shape[-1]
    affected_ids = np.unique(list_ids)
    scores_view = top_scores.reshape(-1, k)
    indices_view = top_indices.reshape(-1, k)
    list_ids = np.concatenate([np.repeat(affected_ids, k), list_ids])
    scores = np.append(scores_view[affected_ids], scores)
    indices = np.append(indices_view[affected_ids], indices)
    order = np.lexsort((indices, -scores, list_ids))
    selected = order[
        np.searchsorted(list_ids[order], affected_ids)[:, None] + np.arange(k)
    ]
    scores_view[affected_ids], indices_view[affected_ids] = (
        scores[selected],
        indices[selected],
    )


def _search_block(
    tile: pa.Table, block: pa.Table, same_label: bool, k: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(tile) and len(block):
        tile, block = tile.sort_by("cluster"), block.sort_by("vec_id")
        labels = (
            pa.concat_arrays(tile["label"].chunks + block["label"].chunks)
            .dictionary_encode()
            .indices.to_numpy()
        )
        anchors, rows = (
            Items(as_matrix(table["vector"]), table["vec_id"].to_numpy(), label_codes)
            for table, label_codes in zip((tile, block), np.split(labels, [len(tile)]))
        )
        row_no = tile["row_no"].to_numpy()
        min_scores = as_matrix(tile["lowest"])
        max_scores = as_matrix(tile["highest"])
        rows = select_top_k_candidates(rows, k)
        searcher = SearchBlock(rows, same_label, k)
        for members in np.split(
            np.arange(len(tile)),
            lengths_to_offsets(run_length_encode(tile["cluster"].to_numpy())[1])[1:-1],
        ):
            scores, indices = searcher.search(
                anchors.take(members), min_scores[members], max_scores[members]
            )
            hits = member_idx, range_no, _ = np.nonzero(indices >= 0)
            results.append(
                np.stack(
                    [
                        row_no[members][member_idx],
                        range_no,
                        rows.ids[indices[hits]],
                        scores[hits],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["row_no", "range_no", "vec_id", "score"])


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _split_anchors(anchors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        anchors, range(_ANCHORS_PER_PRODUCT, len(anchors), _ANCHORS_PER_PRODUCT)
    )
