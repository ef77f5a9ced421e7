"""Deduplicate to one row per key.

These use aggregations rather than window functions: partial aggregation reduces each key to one row per
task before the shuffle, so skewed keys add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.functions.sql import comma_separated, aliased_columns


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: str
) -> DataFrame:
    """Return the last row per key by ``order``, plus the ``totals`` aggregates over all rows of that key."""
    return _pick_per_key("max", rows, keys, order, totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: str
) -> DataFrame:
    """Return the first row per key by ``order``, plus the ``totals`` aggregates over all rows of that key."""
    return _pick_per_key("min", rows, keys, order, totals)


def _pick_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_columns = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    # Structs are compared field by field, so the sort fields must come first.
    sort_fields = [
        expr if expr in value_columns else f"{expr} AS _order_{index}"
        for index, expr in enumerate(order_by)
    ]
    row_struct = (
        f"struct({comma_separated(dict.fromkeys([*sort_fields, *value_columns]))})"
    )
    aggregated = df.groupBy(*keys).agg(
        *aliased_columns(_picked=f"{agg_func}({row_struct})", **aggregates)
    )
    return aggregated.selectExpr(
        *keys, *(f"_picked.{column}" for column in value_columns), *aggregates
    )
