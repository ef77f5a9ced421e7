"""A skew-resistant ``lag`` for comparing consecutive rows within a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.functions.sql import comma_separated, with_columns
from rooftally.sources.scratch import checkpoint


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add a ``previous`` column with ``value`` from the key's preceding row, or null for its first row.

    ``order_by`` must be unique within a key. A plain ``lag`` would sort all rows of a key in one task.
    Instead, rows are range-partitioned evenly regardless of key skew and ``lag`` runs within each partition.
    A second window combines only each key's first and last row per partition to fill in the boundaries.
    """
    # Checkpoint first, because sampling the range boundaries takes an extra pass over the input.
    partitioned = (
        checkpoint(df)
        .repartitionByRange(*keys, *order_by)
        .selectExpr("*", "spark_partition_id() AS _range")
    )
    local_window = f"OVER (PARTITION BY {comma_separated(keys)}, _range ORDER BY {comma_separated(order_by)})"
    with_local_lag = with_columns(
        partitioned,
        _is_first=f"isnull(lag(true) {local_window})",
        _is_last=f"isnull(lead(true) {local_window})",
        _within=f"lag({value}) {local_window}",
    )
    boundary_key = (
        f"IF(_is_first OR _is_last, NULL, struct({comma_separated(order_by)}))"
    )
    boundary_lag = f"lag({value}) OVER (PARTITION BY {comma_separated(keys)}, {boundary_key} ORDER BY {comma_separated(order_by)})"
    return with_local_lag.selectExpr(
        *df.columns, f"IF(_is_first, {boundary_lag}, _within) AS previous"
    )
