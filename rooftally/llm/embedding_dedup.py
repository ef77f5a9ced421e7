"""Near-duplicate detection for embeddings, using cross-polytope LSH for candidates and exact cosine to verify them.

Two techniques keep the cost manageable on skewed data.

*Dense clusters.* Identical vectors are hashed once, and vectors measured to be close to a common *leader* probe the
buckets as one cluster. Each cluster is split into *rings* by distance from its leader. Ring pairs that the triangle
inequality proves fully connected or fully disconnected are not compared, so cost is linear in the size of a large group
of near-duplicates. Other ring pairs are verified in tiles that return edge counts and a spanning forest instead of
pairs. A vector outside any cluster is its own leader.

*Bucket refinement.* Vectors with a common direction overload a few buckets without being duplicates. Vectors that probe
these hot buckets are rehashed, with more hashes per table and more tables, while that is cheaper than pairing them. No
bucket is dropped: two vectors that collided in one both advance to the next round. Collisions are then prefiltered by
the Hamming distance between their sign sketches.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    find_component_roots,
)
from rooftally.llm.cross_polytope import (
    SKETCH_WORDS,
    CrossPolytope,
    max_hamming_distance,
    compute_sign_sketches,
)
from rooftally.llm.tables import limit_arrow_batch_size
from rooftally.llm.tiles import FAMILIES_PER_BLOCK, build_tile_pairs, verify
from rooftally.llm.vectors import as_matrix, is_finite
from rooftally.operators.components import connected_components
from rooftally.operators.joins import join_in_blocks, null_safe_join
from rooftally.operators.partitions import get_shuffle_partitions
from rooftally.sources.scratch import stage
from rooftally.sources.tables import empty_table

VECTORS_PER_TILE = 1_024
# A candidate leader is chosen when more than this many vectors share the same home buckets.
DENSE_CLUSTER_SIZE = 8
# Rings within the match distance of a leader. One extra ring extends to ``DENSE_CLUSTER_RADIUS`` times that distance.
N_RINGS = 8
DENSE_CLUSTER_RADIUS = 2

# Estimated cost of one bucket probe, in number of pairs prefiltered.
_PAIRS_PER_VISIT = 4
_VECTORS_PER_ROTATION = 256
_ROUNDING_MARGIN = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    hashing: CrossPolytope = CrossPolytope(),
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest id in the connected component) and ``kept`` per row.

    Two vectors match if they have the same label, are found as LSH candidates, and have a double-precision cosine
    similarity of at least ``min_cosine``. There are no false positives; with the defaults, fewer than one in a
    thousand matches at the threshold is missed. A row never matches if its label is null, or if its vector is null,
    empty, zero or contains a null or non-finite value. Vectors of different dimensions never match. Duplicate rows
    count as separate vectors, so they match each other and get the same ``kept`` value. A null id is never chosen
    as a component id and is never kept. Other columns are ignored. Empty input returns an empty result.
    """
    is_valid = F.expr("label IS NOT NULL AND exists(vector, x -> x != 0)") & is_finite(
        "vector"
    )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS ARRAY<DOUBLE>) AS vector",
    )
    key = F.when(
        is_valid,
        F.expr(
            "concat_ws(' ', hex(xxhash64(label, vector)), hex(xxhash64(vector, label)))"
        ),
    )
    keyed = rows.withColumn("key", key)

    distinct = (
        keyed.dropna(subset="key")
        .groupBy("key", "label", "vector")
        .agg(F.count("*").alias("n_copies"))
    )
    hashed = distinct.withColumn("salt", F.xxhash64("label")).withColumn(
        "hashed", _hashed("vector", hashing)
    )
    nodes = stage(
        hashed.selectExpr(
            "key",
            "n_copies",
            "salt",
            "hashed.*",
            "monotonically_increasing_id() AS node",
        )
    )
    edges = stage(_find_edges(nodes, min_cosine, hashing, vectors_per_tile))

    degrees = edges.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    components = connected_components(
        edges.filter("node != root").select("node", "root")
    )
    by_key = (
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "key",
            "n_copies - 1 + coalesce(n_linked, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    assignments = stage(
        null_safe_join(keyed.select("vec_id", "key"), by_key, ["key"], "left").drop(
            "key"
        )
    )
    component_ids = (
        assignments.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("vec_id").alias("smallest"))
    )
    result = null_safe_join(
        assignments, component_ids, ["component"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
    )
    return result.selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")


def _hashed(vector: str, hashing: CrossPolytope) -> Column:
    """Return a struct of the ``unit`` vector, its sign ``sketch`` and the ``buckets`` it probes, salted by ``salt``."""

    @F.arrow_udf("unit ARRAY<DOUBLE>, sketch ARRAY<BIGINT>, buckets ARRAY<BIGINT>")
    def hash_vectors(vectors: pa.Array, salts: pa.Array) -> pa.Array:
        dimensions = list_lengths(vectors)
        unit_vectors = np.empty(len(vectors), object)
        sketches, buckets = (
            np.empty((len(vectors), width), np.int64)
            for width in (SKETCH_WORDS, hashing.n_buckets)
        )
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            for chunk in np.split(
                indices,
                range(_VECTORS_PER_ROTATION, len(indices), _VECTORS_PER_ROTATION),
            ):
                rows = _l2_normalize(vectors.take(chunk))
                unit_vectors[chunk], sketches[chunk] = np.fromiter(
                    rows, object
                ), compute_sign_sketches(rows)
                buckets[chunk] = hashing.buckets(rows, salts.to_numpy()[chunk]).reshape(
                    len(chunk), -1
                )
        list_arrays = (
            to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
            for values in (sketches, buckets)
        )
        return pa.StructArray.from_arrays(
            [pa.array(unit_vectors), *list_arrays], ["unit", "sketch", "buckets"]
        )

    return hash_vectors(vector, "salt")


def _find_edges(
    nodes: DataFrame, min_cosine: float, hashing: CrossPolytope, vectors_per_tile: int
) -> DataFrame:
    """Return partial edge summaries: a ``node``, a count of rows it matches, and a ``root`` it is connected to."""
    max_distance = math.sqrt(2 - 2 * min_cosine)
    followers = _build_dense_clusters(
        nodes, DENSE_CLUSTER_RADIUS * max_distance, hashing
    )
    clusters = followers.groupBy("leader").agg(F.max("n_differing").alias("spread"))
    ring_expr = f"least(coalesce(floor({N_RINGS} * try_divide(radius, {max_distance}D)), 0), {N_RINGS}) AS ring"
    members = nodes.join(followers, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    members = members.withColumn("family", F.expr(f"struct(leader, {ring_expr})"))

    leaders = nodes.withColumnRenamed("node", "leader").join(clusters, "leader", "left")
    leader_pairs = stage(
        _find_candidate_leader_pairs(
            _find_colliding_probes(members, hashing),
            leaders,
            max_hamming_distance(min_cosine),
        )
    )
    self_pairs = clusters.selectExpr("leader AS one", "leader AS other")
    ring_pairs = stage(
        _find_candidate_ring_pairs(
            leader_pairs.filter("has_crowd").select("one", "other").union(self_pairs),
            members,
            max_distance,
        )
    )
    singleton_pairs = leader_pairs.filter("NOT has_crowd").selectExpr(
        *(
            f"struct({side} AS leader, 0L AS ring) AS {side}"
            for side in ("one", "other")
        )
    )

    candidates = singleton_pairs.union(
        ring_pairs.filter("NOT all_link").select("one", "other")
    )
    tile_pairs = build_tile_pairs(
        members,
        candidates,
        F.struct("node", "n_copies", "unit"),
        F.count("*") / vectors_per_tile,
    )
    tile_edges_fn = partial(_compute_tile_edges, min_cosine=min_cosine)
    pair_edges_fn = partial(_compute_pair_edges, min_cosine=min_cosine)
    verified = verify(
        tile_pairs,
        tile_edges_fn,
        pair_edges_fn,
        "node BIGINT, n_linked BIGINT, root BIGINT",
    )
    return verified.union(
        _count_fully_connected_edges(members, ring_pairs.filter("all_link"))
    )


def _build_dense_clusters(
    nodes: DataFrame, max_radius: float, hashing: CrossPolytope
) -> DataFrame:
    """Return each ``node`` assigned to a ``leader``, with their Euclidean (``radius``) and sketch Hamming distances.

    A candidate leader is picked at random from the vectors that share home buckets. Vectors too far from it are
    regrouped by their home buckets in more tables, which better separates a dense cluster from nearby vectors.
    """
    followers = empty_table(
        nodes.sparkSession, "node BIGINT, leader BIGINT, radius DOUBLE, n_differing INT"
    )
    unassigned = nodes
    for n_tables in (2**exponent for exponent in range(hashing.n_tables.bit_length())):
        home_buckets = (
            F.col("buckets")[table * hashing.buckets_per_table]
            for table in range(n_tables)
        )
        bucketed = unassigned.withColumn("homes", F.xxhash64(*home_buckets))
        groups = bucketed.groupBy("homes").agg(
            F.expr("min_by(node, xxhash64(key)) AS node"), F.count("*").alias("size")
        )
        leaders = groups.filter(F.col("size") > DENSE_CLUSTER_SIZE).join(nodes, "node")
        leaders = stage(
            leaders.select("homes", F.struct("node", "unit", "sketch").alias("tried"))
        )
        if leaders.isEmpty():
            break
        candidates = null_safe_join(bucketed, leaders, ["homes"]).filter(
            "node != tried.node"
        )
        distances = _euclidean_distance("unit", "tried.unit"), _hamming_distance(
            "sketch", "tried.sketch"
        )
        candidates = stage(
            candidates.select("node", "tried.node", *distances).toDF(*followers.columns)
        )
        followers = followers.union(candidates.filter(F.col("radius") <= max_radius))
        unassigned = nodes.join(
            candidates.filter(F.col("radius") > max_radius), "node", "left_semi"
        )
    return followers


def _find_colliding_probes(members: DataFrame, hashing: CrossPolytope) -> DataFrame:
    """Return the probes in which a ``leader`` collides with another, refining hot buckets while that is cheaper."""
    n_partitions = get_shuffle_partitions(limit_arrow_batch_size(members.sparkSession))
    finalized_probes = []
    while True:
        probes = members.select(
            "leader", F.posexplode("buckets").alias("place", "bucket")
        )
        is_home = F.bool_or(F.col("place") % hashing.buckets_per_table == 0).alias(
            "is_home"
        )
        probes = probes.groupBy("bucket", "leader").agg(is_home)
        bucket_sizes = probes.groupBy("bucket").agg(
            F.count_if("is_home").alias("n_homes"), F.count("*").alias("n_visits")
        )
        probes = stage(
            null_safe_join(
                probes,
                bucket_sizes.filter("n_homes > 0 AND n_visits > 1").drop("n_visits"),
                ["bucket"],
            )
        )

        is_hot_bucket = F.col("n_homes") > FAMILIES_PER_BLOCK
        hashing = hashing.refined()
        hot_bucket_leaders = (
            probes.filter(is_hot_bucket)
            .groupBy("leader")
            .agg(F.sum("n_homes").alias("n_pairs"))
        )
        to_rehash = null_safe_join(members, hot_bucket_leaders, ["leader"])
        n_pairs, n_vectors = to_rehash.selectExpr(
            "sum(IF(node = leader, n_pairs, 0))", "count(*)"
        ).first()
        if not n_vectors or n_pairs <= _PAIRS_PER_VISIT * n_vectors * hashing.n_buckets:
            return reduce(DataFrame.union, finalized_probes, probes).drop("n_homes")
        finalized_probes.append(probes.filter(~is_hot_bucket))
        # Hashing is CPU-heavy relative to its input size, so AQE must not coalesce these partitions.
        to_rehash = to_rehash.select("node", "leader", "unit", "salt").repartition(
            n_partitions, "node"
        )
        members = stage(
            to_rehash.withColumn("buckets", _hashed("unit", hashing)["buckets"])
        )


def _find_candidate_leader_pairs(
    probes: DataFrame, leaders: DataFrame, max_hamming: int
) -> DataFrame:
    """Return colliding leaders ``one`` and ``other`` with sketches within ``max_hamming`` plus both cluster spreads."""
    with_sketches = stage(
        null_safe_join(probes, leaders.select("leader", "sketch", "spread"), ["leader"])
    )
    threshold = F.expr(f"{max_hamming} + coalesce(a.spread, 0) + coalesce(b.spread, 0)")
    collisions = join_in_blocks(
        with_sketches.filter("is_home"), with_sketches, "bucket", FAMILIES_PER_BLOCK
    )
    pairs = collisions.filter(
        F.expr("a.leader != b.leader")
        & (_hamming_distance("a.sketch", "b.sketch") <= threshold)
    ).selectExpr(
        "least(a.leader, b.leader) AS one",
        "greatest(a.leader, b.leader) AS other",
        "coalesce(a.spread, b.spread) IS NOT NULL AS has_crowd",
    )
    return pairs.distinct()


def _find_candidate_ring_pairs(
    leader_pairs: DataFrame, members: DataFrame, max_distance: float
) -> DataFrame:
    """Return the leaders' ring pairs (``one``, ``other``) that may match, with ring statistics in ``a`` and ``b``."""
    unit_vectors = members.select("node", "unit")
    distances = leader_pairs.join(unit_vectors.toDF("one", "a"), "one").join(
        unit_vectors.toDF("other", "b"), "other"
    )
    distances = distances.select(
        "one", "other", _euclidean_distance("a", "b").alias("distance")
    )
    ring_aggs = (
        "coalesce(max(radius), 0) AS radius, sum(n_copies) AS n_rows, min(node) AS node"
    )
    rings = (
        members.groupBy("family")
        .agg(F.expr(f"struct(family, {ring_aggs}) AS ring"))
        .select("family.leader", "ring")
    )
    pairs = distances.join(rings.toDF("one", "a"), "one").join(
        rings.toDF("other", "b"), "other"
    )
    may_match = f"a.family <= b.family AND distance - a.radius - b.radius <= {max_distance + _ROUNDING_MARGIN}D"
    all_match = f"distance + a.radius + b.radius < {max_distance - _ROUNDING_MARGIN}D AS all_link"
    return pairs.filter(may_match).selectExpr(
        "a.family AS one", "b.family AS other", "a", "b", all_match
    )


def _euclidean_distance(one: str, other: str) -> Column:
    return F.expr(
        f"sqrt(aggregate(zip_with({one}, {other}, (x, y) -> x - y), 0D, (total, gap) -> total + gap * gap))"
    )


def _hamming_distance(one: str, other: str) -> Column:
    bit_counts = (
        f"bit_count({one}[{word}] ^ {other}[{word}])" for word in range(SKETCH_WORDS)
    )
    return F.expr(" + ".join(bit_counts))


def _count_fully_connected_edges(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return partial edge summaries for ring pairs (``a``, ``b``) in which every pair of vectors matches."""
    symmetric_pairs = pairs.selectExpr(
        "one AS family", "b.n_rows", "b.node", "one = other AS is_same"
    ).union(
        pairs.filter("one != other").selectExpr("other", "a.n_rows", "a.node", "false")
    )
    ring_totals = symmetric_pairs.groupBy("family").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("node").alias("root"),
        F.bool_or("is_same").alias("counts_itself"),
    )
    edge_counts = null_safe_join(members, ring_totals, ["family"]).selectExpr(
        "node", "n_rows - IF(counts_itself, n_copies, 0)", "root"
    )
    return edge_counts.union(pairs.selectExpr("a.node", "0L", "b.node"))


def _compute_tile_edges(
    one: pa.StructArray, other: pa.StructArray, is_same: bool, min_cosine: float
) -> pa.RecordBatch:
    """Compare all vector pairs across two tiles and return partial edge summaries."""
    combined = one if is_same else pa.concat_arrays([one, other])
    nodes = combined.field("node").to_numpy()
    n_copies = combined.field("n_copies").to_numpy()
    unit_vectors = (
        combined.field("unit").flatten().to_numpy().reshape(len(combined), -1)
    )
    rows = slice(len(one))
    columns = slice(len(combined) - len(other), None)
    adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
    if is_same:
        adjacency = np.triu(adjacency, 1)

    degrees = np.zeros(len(combined), np.int64)
    degrees[rows] += np.einsum("ij,j->i", adjacency, n_copies[columns])
    degrees[columns] += np.einsum("ij,i->j", adjacency, n_copies[rows])
    roots = find_component_roots(adjacency, columns.start)
    return pa.record_batch(
        {"node": nodes, "n_linked": degrees, "root": nodes[roots]}
    ).filter(degrees > 0)


def _compute_pair_edges(
    one: pa.StructArray, other: pa.StructArray, min_cosine: float
) -> pa.RecordBatch:
    """Compare vectors row by row and return partial edge summaries. Dimensions may vary between pairs."""
    products = (
        one.field("unit").flatten().to_numpy()
        * other.field("unit").flatten().to_numpy()
    )
    is_match = (
        np.add.reduceat(
            products, lengths_to_offsets(list_lengths(one.field("unit")))[:-1]
        )
        >= min_cosine
    )

    def concat_matched(field_name: str, *sides: pa.StructArray) -> pa.Array:
        return pa.concat_arrays(
            [side.field(field_name).filter(is_match) for side in sides]
        )

    counts = {
        "node": concat_matched("node", one, other),
        "n_linked": concat_matched("n_copies", other, one),
    }
    return pa.record_batch(counts | {"root": concat_matched("node", one, one)})


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Scale equal-dimension vectors to unit L2 norm. Dividing by the largest magnitude first avoids overflow."""
    rows = as_matrix(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
