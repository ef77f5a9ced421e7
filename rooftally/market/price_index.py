"""A weekly price index, adjusted for changes in the mix of listed properties.

The fixed-effects model is ln(amount) = cell effect + week effect, where a cell is a district and bedroom count. Spark
eliminates the many cell effects by demeaning within each cell, which leaves one exact normal equation per week.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import week_start
from rooftally.functions.sql import aliased_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.market.prices import PEER_KEY, compare_to_peers
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive


def build_weekly_equations(listings: DataFrame) -> DataFrame:
    """Compute the shared-cell weight (``tie``) per deal type and week pair. Output size depends only on the number of weeks.

    Diagonal rows also hold the week's ``n_listings`` and ``excess``, the sum of log amount deviations from the cell means.
    """
    cell_stats = (
        listings.groupBy(*PEER_KEY, "week_start")
        .agg(*aliased_columns(n="count(*)", total="sum(ln(amount))"))
        .groupBy(*PEER_KEY)
        .agg(
            *aliased_columns(
                weeks="collect_list(struct(week_start, n, total))",
                cell_n="sum(n)",
                mean="sum(total) / sum(n)",
            )
        )
    )
    return (
        cell_stats.selectExpr("*", "inline(weeks)")
        .selectExpr("*", "explode(weeks) AS other")
        .groupBy("deal", "week_start", *aliased_columns(other_week="other.week_start"))
        .agg(
            *aliased_columns(
                tie="sum(n / cell_n * other.n)",
                n_listings="sum(n)",
                excess="sum(total - n * mean)",
            )
        )
    )


def compute_price_index(listings: DataFrame) -> DataFrame:
    """Compute the index per deal type and ``week_start``: 100 in the first week, null in weeks not connected to it by shared cells."""

    def solve_index(equations: pd.DataFrame) -> pd.DataFrame:
        weeks = equations[equations.week_start == equations.other_week].sort_values(
            "week_start"
        )
        adjacency = (
            equations.pivot(index="week_start", columns="other_week", values="tie")
            .fillna(0)
            .to_numpy()
        )
        is_connected = np.arange(len(weeks)) == 0
        while (
            is_reachable := adjacency[is_connected].any(axis=0)
        ).sum() > is_connected.sum():
            is_connected = is_reachable
        unknown_idx = np.flatnonzero(is_connected)[1:]
        laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
        week_effects = np.where(is_connected, 0.0, np.nan)
        week_effects[unknown_idx] = np.linalg.solve(
            laplacian[np.ix_(unknown_idx, unknown_idx)],
            weeks.excess.to_numpy()[unknown_idx],
        )
        return weeks[["deal", "week_start", "n_listings"]].assign(
            price_index=100 * np.exp(week_effects)
        )

    schema = "deal STRING, week_start DATE, n_listings BIGINT, price_index DOUBLE"
    return (
        build_weekly_equations(listings)
        .groupBy("deal")
        .applyInPandas(solve_index, schema)
    )


def adjusted_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly price and rent indexes for new listings, excluding outliers."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), *PEER_KEY, "amount"
    )
    weekly_listings = checkpoint(
        listings.selectExpr(
            *PEER_KEY, "amount", f"{week_start('first_seen')} AS week_start"
        )
    )
    return compute_price_index(
        compare_to_peers(weekly_listings).filter("direction IS NULL")
    )
