"""Exact medians and quantiles for groups of any size.

Spark's exact ``percentile`` buffers all distinct values of a group in one task. For large groups, a
histogram first locates the narrow ranges that contain the target ranks. Values outside those ranges are
clamped to a range boundary, which preserves the requested quantiles and leaves few distinct values to buffer.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.sql import (
    case_when,
    comma_separated,
    aliased_columns,
    with_columns,
)
from rooftally.operators.joins import null_safe_join

# Values are clamped in groups above this size. A trillion rows contain at most a million such groups, so a
# table with one narrow row per large group can always be broadcast.
LARGE_GROUP_ROWS = 1_000_000

# Gives each histogram bin a relative width of about 0.01%.
BINS_PER_LOG_UNIT = 10_000


class Quantile(NamedTuple):
    """The quantile at ``fraction`` of a column's non-null values, using linear interpolation."""

    column: str
    fraction: float


def median(column: str) -> Quantile:
    """Return the ``Quantile`` for the median: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Quantile | str],
    weight: str = "1",
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Group by ``keys`` and compute ``metrics``, each a ``Quantile`` or a SQL aggregate expression.

    ``weight`` is the frequency of each row and applies only to quantiles.
    """
    fractions_by_column = defaultdict(list)
    for column, fraction in sorted(
        {metric for metric in metrics.values() if isinstance(metric, Quantile)}
    ):
        fractions_by_column[column].append(fraction)

    large_groups = (
        df.groupBy(*keys).count().filter(f"count > {large_group_rows}").drop("count")
    )
    rows_in_large_groups = null_safe_join(df, F.broadcast(large_groups), keys)
    for column, fractions in fractions_by_column.items():
        df = null_safe_join(
            df,
            F.broadcast(
                _rank_ranges(rows_in_large_groups, keys, column, fractions, weight)
            ),
            keys,
            "left",
        )

    def build_agg_expr(metric: Quantile | str) -> str:
        if not isinstance(metric, Quantile):
            return metric
        fractions = fractions_by_column[metric.column]
        clamped = _clamp_to_ranges(metric.column, len(fractions))
        percentiles = f"percentile({clamped}, array({comma_separated(f'{fraction}D' for fraction in fractions)}), {weight})"
        return f"{percentiles}[{fractions.index(metric.fraction)}]"

    return df.groupBy(*keys).agg(
        *aliased_columns(
            **{name: build_agg_expr(metric) for name, metric in metrics.items()}
        )
    )


def _rank_ranges(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Sequence[float],
    weight: str,
) -> DataFrame:
    """Return, per group, the min and max values of the histogram bins containing each fraction's ranks."""
    bins = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(
            *keys, *aliased_columns(_bin=f"rint(asinh({column}) * {BINS_PER_LOG_UNIT})")
        )
        .agg(
            *aliased_columns(
                _n=f"sum({weight})", _least=f"min({column})", _greatest=f"max({column})"
            )
        )
    )
    cumulative_bins = with_columns(
        bins,
        _end=f"sum(_n) OVER (PARTITION BY {comma_separated(keys)} ORDER BY _bin)",
        _total=f"sum(_n) OVER (PARTITION BY {comma_separated(keys)})",
    )
    ranges = []
    for fraction in fractions:
        rank = f"{fraction}D * (_total - 1)"
        contains_rank = f"_end > floor({rank}) AND _end - _n <= ceil({rank})"
        ranges.append(
            f"struct(min(_least) FILTER (WHERE {contains_rank}) AS low, "
            f"max(_greatest) FILTER (WHERE {contains_rank}) AS high)"
        )
    return cumulative_bins.groupBy(*keys).agg(
        *aliased_columns(**{f"_{column}_ranges": f"array({comma_separated(ranges)})"})
    )


def _clamp_to_ranges(column: str, n_ranges: int) -> str:
    """Build an expression that clamps values outside their group's ranges to an adjacent range boundary.

    Nulls and values in groups without ranges are left unchanged.
    """
    ranges = [f"_{column}_ranges[{index}]" for index in range(n_ranges)]
    passthrough_branch = (f"{column} IS NULL OR _{column}_ranges IS NULL", column)
    clamp_branches = [
        (f"{column} >= {bounds}.low", f"least({column}, {bounds}.high)")
        for bounds in reversed(ranges)
    ]
    return case_when(
        [passthrough_branch, *clamp_branches], otherwise=f"{ranges[0]}.low"
    )
