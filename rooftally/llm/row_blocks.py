"""Mean-centred vectors as rows of MLlib block matrices, laid out to parallelise multiplication across all tasks.

MLlib computes each block of a product in one task and partitions the blocks over a square grid. The scatter matrix of a
tall-and-skinny matrix is a single block, so one task would receive every row. To avoid this skew, each row block is
placed in one of several block columns (*lanes*), leaving the others empty. Multiplying two such layouts gives a grid of
partial scatter matrices, one per task, which are then summed. For projection, the small matrix is replicated per lane.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rooftally.llm.arrays import to_list_array, lengths_to_offsets, slice_by_weight
from rooftally.llm.tables import limit_arrow_batch_size
from rooftally.sources.scratch import stage


@dataclass(frozen=True)
class BlockSizes:
    """Block and partition size settings. These affect the result only through floating-point rounding.

    Attributes:
        values_per_block: maximum number of vector components per block.
        blocks_per_task: number of blocks of each operand that a task multiplies and holds in memory.
        blocks_per_matrix: number of blocks above which the input is split into matrices that are multiplied
            sequentially, because MLlib plans a multiplication on the driver from the coordinates of all blocks.
    """

    values_per_block: int = 1 << 17
    blocks_per_task: int = 32
    blocks_per_matrix: int = 1 << 17


class RowBlocks:
    """Blocks of rows, each with a nullable ``vector`` of ``dimension`` doubles and a pass-through ``row`` struct."""

    def __init__(self, rows: DataFrame, dimension: int, sizes: BlockSizes):
        self._spark = limit_arrow_batch_size(rows.sparkSession)
        self._dimension = dimension
        self._sizes = sizes
        rows_per_block = max(1, sizes.values_per_block // max(dimension, 16))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _build_block(batch, dimension)
                for batch in _rebatch(batches, rows_per_block)
            )

        payload_col = F.collect_list("row").alias("rows")
        schema = StructType.fromDDL(
            "vectors BINARY, has_vector ARRAY<BOOLEAN>, n_vectors BIGINT, sums ARRAY<DOUBLE>"
        )
        blocks = rows.mapInArrow(
            build_blocks,
            schema.add(rows.select(payload_col).schema.toNullable()["rows"]),
        )
        # The id's low 33 bits are the row index in its partition. Staging keeps it and the partition id stable on reruns.
        position_expr = f"monotonically_increasing_id() % {1 << 33} AS place"
        self._blocks = stage(
            blocks.selectExpr(
                "*",
                "size(rows) AS height",
                "spark_partition_id() AS task",
                position_expr,
            )
        )
        aggregations = (
            F.count("*").alias("n_blocks"),
            F.max("height").alias("height"),
            F.sum("n_vectors").alias("n_vectors"),
        )
        self._tasks = (
            self._blocks.groupBy("task").agg(*aggregations).toArrow().sort_by("task")
        )
        self._height = max(self._tasks["height"].to_pylist(), default=1)

    @property
    def n_vectors(self) -> int:
        """The number of non-null vectors."""
        return sum(self._tasks["n_vectors"].to_pylist())

    def sums(self) -> np.ndarray:
        """Return the element-wise sum of the vectors."""
        return _added_up(self._blocks.select("sums"))

    def scatter(self, mean: np.ndarray) -> np.ndarray:
        """Return the scatter matrix ``X.T @ X``, where ``X`` holds the mean-centred rows."""
        total = np.zeros((self._dimension, self._dimension))
        for blocks, n_blocks, n_lanes in self._slabs():
            left, right = (
                self._centred(blocks, n_blocks, n_lanes, mean, stride)
                for stride in (1, n_lanes)
            )
            total += _added_up(
                _blocks_of(left.transpose().multiply(right)).select("values")
            ).reshape(total.shape)
        return total

    def projected(self, mean: np.ndarray, matrix: np.ndarray) -> DataFrame:
        """Return each ``row`` with its ``vector`` centred and multiplied by ``matrix``. Null vectors stay null."""
        products = self._products(mean, matrix)
        vector_expr = f"transform(sequence(0, {matrix.shape[1] - 1}), column -> values[column * {self._height} + n])"
        rows_expr = f"transform(rows, (row, n) -> struct(row AS row, IF(has_vector[n], {vector_expr}, NULL) AS vector))"
        empty_df = self._blocks.limit(0).selectExpr(
            "rows", "has_vector", "array(0D) AS values"
        )
        joined_dfs = (
            blocks.join(product, "index").select(empty_df.columns)
            for blocks, product in products
        )
        return reduce(DataFrame.union, joined_dfs, empty_df).selectExpr(
            f"inline({rows_expr})"
        )

    def projected_scatter(self, mean: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return the scatter matrix of the ``projected`` rows."""
        n_components = matrix.shape[1]

        def compute_block_scatters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for values in (values for batch in batches for values in batch["values"]):
                columns = values.values.to_numpy().reshape(n_components, -1)
                yield pa.record_batch({"values": [(columns @ columns.T).ravel()]})

        partial_dfs = (
            product.mapInArrow(compute_block_scatters, "values ARRAY<DOUBLE>")
            for _, product in self._products(mean, matrix)
        )
        return sum(map(_added_up, partial_dfs)).reshape(n_components, n_components)

    def _slabs(self) -> Iterator[tuple[DataFrame, int, int]]:
        """Yield each matrix's blocks (with a zero-based ``index``), block count and lane count."""
        block_counts = self._tasks["n_blocks"].to_numpy()
        n_cores = self._spark.sparkContext.defaultParallelism
        for task_slice in slice_by_weight(block_counts, self._sizes.blocks_per_matrix):
            task_ids = self._tasks["task"][task_slice].to_pylist()
            n_blocks = int(block_counts[task_slice].sum())
            n_lanes = math.ceil(
                math.sqrt(
                    max(n_blocks / self._sizes.blocks_per_task, min(n_blocks, n_cores))
                )
            )
            offsets_df = self._spark.createDataFrame(
                pa.table(
                    {
                        "task": task_ids,
                        "first": lengths_to_offsets(block_counts[task_slice])[:-1],
                    }
                )
            )
            # Safe to broadcast: one row per task, and at most ``blocks_per_matrix`` tasks.
            blocks = self._blocks.filter(
                F.col("task").between(task_ids[0], task_ids[-1])
            ).join(F.broadcast(offsets_df), "task")
            yield blocks.withColumn(
                "index", F.col("first") + F.col("place")
            ), n_blocks, n_lanes

    def _centred(
        self,
        blocks: DataFrame,
        n_blocks: int,
        n_lanes: int,
        mean: np.ndarray,
        stride: int,
    ) -> BlockMatrix:
        """Build the centred matrix, switching lanes every ``stride`` blocks. Null vectors and padding are zero rows."""
        shape = (self._height, self._dimension)

        def centre_block(block: pa.StructScalar) -> np.ndarray:
            vectors = np.frombuffer(
                zstandard.decompress(block["vectors"].as_py())
            ).reshape(-1, shape[1])
            centred = np.zeros(shape)
            centred[np.flatnonzero(block["has_vector"].values)] = vectors - mean
            return centred

        layout_df = blocks.selectExpr(
            "index", f"index div {stride} % {n_lanes} AS lane", "vectors", "has_vector"
        )
        # The operands' partition count determines the number of multiplication tasks.
        return _build_block_matrix(
            layout_df.repartition(n_lanes**2, "index"),
            centre_block,
            shape,
            (n_blocks, n_lanes),
        )

    def _products(
        self, mean: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        for blocks, n_blocks, n_lanes in self._slabs():
            diagonal_df = self._spark.range(n_lanes, numPartitions=1).selectExpr(
                "id AS index", "id AS lane"
            )
            block_diagonal = _build_block_matrix(
                diagonal_df, lambda _: matrix, matrix.shape, (n_lanes, n_lanes)
            )
            yield blocks, _blocks_of(
                self._centred(blocks, n_blocks, n_lanes, mean, 1).multiply(
                    block_diagonal
                )
            )


def _build_block_matrix(
    layout_df: DataFrame,
    block_fn: Callable[[pa.StructScalar], np.ndarray],
    shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    """Build a ``grid`` of ``shape``-sized blocks, placing ``block_fn(row)`` at each layout row's index and lane."""
    matrix_type = to_arrow_type(MatrixUDT.sqlType())

    def build_dense_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            row_major_fields = {
                "type": 1,
                "numRows": shape[0],
                "numCols": shape[1],
                "isTransposed": True,
            }
            block = pa.array(
                [row_major_fields | {"values": block_fn(row).ravel()}], matrix_type
            )
            yield pa.record_batch(
                {"index": [row["index"]], "lane": [row["lane"]], "block": block}
            )

    blocks = layout_df.mapInArrow(
        build_dense_blocks,
        StructType.fromDDL("index BIGINT, lane BIGINT").add("block", MatrixUDT()),
    )
    keyed_df = blocks.select(F.struct("index", "lane"), "block")
    n_rows = grid[0] * shape[0]
    n_columns = grid[1] * shape[1]
    # BlockMatrix makes the same call, but first pickles every value to convert an RDD to a DataFrame.
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", keyed_df, *shape, n_rows, n_columns), *shape
    )


def _blocks_of(product: BlockMatrix) -> DataFrame:
    """Return each block's row ``index`` and column-major ``values``, avoiding a round trip through Python."""
    blocks = callMLlibFunc(
        "getMatrixBlocks", product._java_matrix_wrapper._java_model
    ).toDF("place", "block")
    return blocks.select(
        F.col("place._1").alias("index"),
        F.unwrap_udt("block")["values"].alias("values"),
    )


def _added_up(lists: DataFrame) -> np.ndarray:
    """Return the element-wise sum of a single column of equal-length arrays."""
    totals = (
        lists.select(F.posexplode(lists.columns[0]))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    return totals.toArrow().sort_by("pos")["total"].to_numpy()


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        cutoff = len(rows) - len(rows) % batch_size
        yield from (
            rows[start : start + batch_size] for start in range(0, cutoff, batch_size)
        )
        remainder = [rows[cutoff:]] if cutoff < len(rows) else []
    yield from remainder


def _build_block(rows: pa.RecordBatch, dimension: int) -> pa.RecordBatch:
    vectors = rows["vector"].flatten().to_numpy().reshape(-1, dimension)
    return pa.record_batch(
        {
            "vectors": [zstandard.compress(vectors.tobytes(), 1)],
            "has_vector": to_list_array(rows["vector"].is_valid(), [len(rows)]),
            "n_vectors": [len(vectors)],
            "sums": [vectors.sum(axis=0)],
            "rows": to_list_array(rows["row"], [len(rows)]),
        }
    )
