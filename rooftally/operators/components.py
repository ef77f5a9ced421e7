"""Connected components by iterative graph contraction.

In each iteration, every task computes the local components of its edges and labels each with its smallest node. A
node in several local components links their labels, which gives a smaller graph for the next iteration. Between
iterations, edges are repartitioned by a random endpoint so that even long chains shrink by a constant factor.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.sql import aliased_columns
from rooftally.sources.scratch import checkpoint

# The number of edges that a task processes at once.
EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, labelled by the smallest node in it."""
    label_mappings = []
    edges = edges.toDF("one", "other")
    while True:
        # A node has at most one local component per task that processed it.
        labels = (
            _compute_local_components(edges, edges_per_task)
            .groupBy("node")
            .agg(*aliased_columns(names="collect_set(component)"))
        )
        labels = checkpoint(
            labels.selectExpr("node", "array_min(names) AS piece", "names")
        )
        label_mappings.append(labels.drop("names"))
        edges = labels.selectExpr(
            "piece AS one", "explode(array_remove(names, piece)) AS other"
        ).distinct()
        n_tasks = math.ceil(edges.count() / edges_per_task)
        if n_tasks <= 1:
            break
        endpoint_hash = F.expr(
            f"greatest(xxhash64(one, {len(label_mappings)}), xxhash64(other, {len(label_mappings)}))"
        )
        edges = edges.repartitionByRange(n_tasks, endpoint_hash, "one", "other")

    components = _compute_local_components(edges.repartition(1), edges_per_task)
    for labels in reversed(label_mappings):
        relabelled = labels.join(
            components.withColumnRenamed("node", "piece"), "piece", "left"
        )
        components = relabelled.selectExpr(
            "node", "coalesce(component, piece) AS component"
        )
    return components


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the smallest node in the connected component of each row's ``node_col``."""
    components = connected_components(edges).toDF(node_col, "_component")
    return df.join(components, node_col, "left").selectExpr(
        *df.columns, f"coalesce(_component, {node_col}) AS {output_col}"
    )


def _compute_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Compute connected components within each partition, in chunks of about ``edges_per_task`` edges."""

    def label_components(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["one"].chunks + table["other"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in table.columns)
        root = np.arange(len(nodes))
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"node": nodes, "component": nodes.take(root)}).to_batches(
            100_000
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= edges_per_task:
                yield from label_components(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from label_components(buffer)

    node_type = edges.schema["one"].dataType.simpleString()
    # Sort so that a task retried after executor loss produces the same local components.
    sorted_edges = edges.sortWithinPartitions("one", "other")
    return sorted_edges.mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )
