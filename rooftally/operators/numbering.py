"""Row numbers and running totals for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: a consecutive, zero-based row number within each group of equal ``keys``.

    Null keys form a group, and rows that tie in ``order_by`` get adjacent numbers. A ``row_number`` window
    would sort a whole group in one task. Instead, rows are range-partitioned and numbered per partition, and
    only the per-partition counts are combined to compute offsets.
    """
    keyed = df.drop(output_col).select(
        F.struct(F.lit(0), *keys).alias("key"),
        F.struct(*order_by).alias("order"),
        F.monotonically_increasing_id().alias("tie"),
        F.struct("*").alias("row"),
    )
    # Tie-breakers and range boundaries are nondeterministic, so checkpoint both before using them.
    sorted_df = (
        checkpoint(keyed)
        .repartitionByRange("key", "order", "tie")
        .sortWithinPartitions("key", "order", "tie")
    )
    numbered = checkpoint(
        sorted_df.select(
            "key",
            "row",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    partition_stats = numbered.groupBy("key", "range").agg(
        F.min("serial").alias("first"), F.count("*").alias("n_rows")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("key").orderBy("range")
    ) - F.col("n_rows")
    offsets = partition_stats.select(
        "key", "range", (n_preceding - F.col("first")).alias("shift")
    )
    if not keys:
        # Without keys there is only one offset per partition, so broadcast them to avoid shuffling the rows.
        offsets = offsets.hint("broadcast")
    return numbered.join(offsets, ["key", "range"]).select(
        "row.*", (F.col("serial") + F.col("shift")).alias(output_col)
    )


def with_exclusive_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over the preceding rows with equal ``keys``, sorted by ``order_by``.

    ``order_by`` must be unique within a group. As in ``with_row_number``, groups are split across range partitions.
    """
    keyed = df.select(
        F.struct(F.lit(0), *keys).alias("key"),
        F.col(order_by).alias("order"),
        F.struct("*").alias("row"),
    )
    partitioned = checkpoint(
        keyed.repartitionByRange("key", "order").withColumn(
            "range", F.spark_partition_id()
        )
    )
    value = F.col("row")[value_col]
    partition_totals = partitioned.groupBy("key", "range").agg(
        F.sum(value).alias("total")
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy("key").orderBy("range")
    ) - F.col("total")
    local_running_total = (
        F.sum(value).over(Window.partitionBy("key", "range").orderBy("order")) - value
    )
    with_offsets = partitioned.join(
        partition_totals.select("key", "range", partition_offset.alias("shift")),
        ["key", "range"],
    )
    return with_offsets.select(
        "row.*", (F.col("shift") + local_running_total).alias(output_col)
    )
